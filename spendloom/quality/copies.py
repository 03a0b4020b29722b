"""Duplicate-row audits for the two raw ad exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.duplicates import find_duplicate_candidates
from spendloom.sources.schemas import GOOGLE_ADS

META_GRAIN = (
    "report_date",
    "campaign_id",
    "adset_id",
    "ad_id",
    "objective",
    "placement",
)
META_METRICS = (
    "impressions",
    "clicks",
    "spend_usd",
    "conversions",
    "conversion_value_usd",
)


def _has_multiple_values_sql(column: str) -> str:
    """Return a SQL aggregate that checks for multiple distinct values, counting null as a value."""
    partially_null = f"count({column}) BETWEEN 1 AND count(*) - 1"
    return f"({partially_null} OR min({column}) < max({column})) IS TRUE"


def find_google_duplicates(google_raw: DataFrame) -> DataFrame:
    """Find duplicate campaign-days, with conflict flags and the cost dropped in staging."""
    key_columns = ("campaign_id", "report_date")
    return (
        find_duplicate_candidates(google_raw.selectExpr(*GOOGLE_ADS.names), key_columns)
        .groupBy(*key_columns)
        .agg(
            F.expr("sum(count) AS copies"),
            F.expr("count(*) AS distinct_rows"),
            F.expr(f"{_has_multiple_values_sql('cost_micros')} AS cost_differs"),
            F.expr(f"{_has_multiple_values_sql('conversions')} AS conversions_differ"),
            F.expr(
                "max(struct(impressions, cost_micros)).cost_micros AS kept_cost_micros"
            ),
            F.expr("sum(count * zeroifnull(cost_micros)) AS all_cost_micros"),
        )
        .where("copies > 1")
        .selectExpr(
            "* EXCEPT (all_cost_micros)",
            "all_cost_micros - zeroifnull(kept_cost_micros) AS dropped_cost_micros",
        )
    )


def find_meta_duplicates(meta_raw: DataFrame) -> DataFrame:
    """Find duplicates at the export's grain. Staging keeps them, so they are double-counted."""
    normalized = meta_raw.withColumn("objective", F.upper("objective"))
    impressions = "zeroifnull(impressions)"
    return (
        find_duplicate_candidates(
            normalized.selectExpr(*META_GRAIN, *META_METRICS), META_GRAIN
        )
        .groupBy(*META_GRAIN)
        .agg(
            F.expr("sum(count) AS copies"),
            F.expr("count(*) AS versions"),
            F.expr(
                f"sum(count * {impressions}) - max({impressions}) AS excess_impressions"
            ),
        )
        .where("copies > 1")
    )
