"""Reconciliation of metrics across pipeline layers and across deliveries."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import as_decimal, sum_amounts, sum_cents, sum_dollars
from spendloom.functions.dates import month_start
from spendloom.plans.marts import FACT_GRAIN, join_dimension_with_fanout, drop_null_keys
from spendloom.plans.star import Star

LAYERS = ("raw", "staging", "fact", "mart")


def reconcile_spend_by_layer(star: Star) -> DataFrame:
    """Return row count, spend and change from the previous layer per platform, month and layer.

    Each layer is aggregated independently. Staging differs from raw due to currency conversion,
    rounding and deduplication. The fact table should match staging exactly, and the wide table
    adds the join fan-out from duplicate campaign metadata.
    """
    meta_raw, google_raw = (
        star.tables[f"{platform}_ads_daily"].selectExpr(
            "*", "report_date AS date_day", f"'{platform}' AS platform"
        )
        for platform in ("meta", "google")
    )
    google_cost = F.expr(
        "sum(cost_micros DIV 1000000) + sum(cost_micros % 1000000) * 0.000001"
    )
    spend_usd = sum_cents("spend_usd") * F.expr("0.01")
    layer_specs = [
        ("raw", meta_raw, sum_amounts("spend_usd")),
        ("raw", google_raw, google_cost),
        ("staging", star.meta, spend_usd),
        ("staging", star.google, spend_usd),
        ("fact", star.ad_fact, spend_usd),
        ("mart", _get_weighted_wide_rows(star), spend_usd),
    ]
    layer_totals = (
        df.groupBy("platform", month_start())
        .agg(F.expr(f"'{layer}' AS layer"), _row_count(df), spend.alias("spend"))
        .withColumn("spend", as_decimal("zeroifnull(spend)"))
        .selectExpr("*", f"{LAYERS.index(layer)} AS position")
        for layer, df, spend in layer_specs
    )
    layer_window = Window.partitionBy("platform", "month_start").orderBy("position")
    return (
        reduce(DataFrame.unionByName, layer_totals)
        .withColumn("spend_before", F.lag("spend").over(layer_window))
        .selectExpr(
            "platform",
            "month_start",
            "layer",
            "row_count",
            "double(spend) AS spend",
            "double(spend - spend_before) AS spend_change",
        )
    )


def _get_weighted_wide_rows(star: Star) -> DataFrame:
    """Return the wide table if stored, else fact rows weighted by their fan-out (``copies``)."""
    if star.has_wide:
        return star.wide
    fact = star.ad_fact.selectExpr("*", "1L AS copies")
    return join_dimension_with_fanout(
        fact, star.listings, [], measures=["spend_usd", "copies"]
    )


def _row_count(df: DataFrame) -> Column:
    return (F.sum("copies") if "copies" in df.columns else F.count("*")).alias(
        "row_count"
    )


def restatement_impact(fact: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    """Measure the frequency and size of campaign-day restatements by platform and age at delivery.

    ``delivery_fact`` holds fact rows per ``landed_on``. Each is compared with its previous version,
    starting from the row in ``fact``. The lookback window need not cover ages with little change.
    """
    metrics = (
        "zeroifnull(spend_usd) AS spend",
        "zeroifnull(conversions) AS conversions",
    )
    first_day = delivery_fact.agg(F.min("date_day")).scalar()
    versions = (
        fact.where(F.col("date_day") >= first_day)
        .selectExpr(*FACT_GRAIN, *metrics, "date(NULL) AS landed_on")
        .unionByName(delivery_fact.selectExpr(*FACT_GRAIN, *metrics, "landed_on"))
    )
    window = Window.partitionBy(*FACT_GRAIN).orderBy(F.asc_nulls_first("landed_on"))
    lag_columns = {
        f"old_{name}": F.lag(name).over(window) for name in ("spend", "conversions")
    }
    return (
        drop_null_keys(versions)
        .withColumns(lag_columns)
        .where("landed_on IS NOT NULL")
        .groupBy("platform", F.expr("datediff(landed_on, date_day) AS age_days"))
        .agg(
            F.expr("count_if(old_spend IS NULL) AS new_versions"),
            F.expr("count(old_spend) AS restated_versions"),
            F.expr(
                "count_if(spend != old_spend OR conversions != old_conversions) AS changed_versions"
            ),
            sum_dollars("zeroifnull(spend - old_spend)").alias("spend_change_usd"),
            sum_amounts("zeroifnull(conversions - old_conversions)").alias(
                "conversions_change"
            ),
        )
    )
