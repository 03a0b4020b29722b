"""Audits of campaign and market coverage between the feeds and the reference tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.measures import sum_measures


def find_campaign_gaps(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Find campaigns with missing metadata, duplicate metadata or no activity."""
    metadata_counts = campaigns.groupBy("campaign_id").agg(
        F.expr("count(*) AS metadata_rows")
    )
    activity = fact.groupBy("campaign_id").agg(
        F.expr("count(*) AS fact_rows"),
        *sum_measures("spend_usd"),
        F.expr("min(date_day) AS first_day"),
        F.expr("max(date_day) AS last_day"),
    )
    return (
        metadata_counts.join(activity, "campaign_id", "full")
        .fillna(0, ["metadata_rows", "fact_rows", "spend_usd"])
        .selectExpr(
            "campaign_id",
            """CASE WHEN metadata_rows = 0 THEN 'no_metadata'
                    WHEN metadata_rows > 1 THEN 'repeated_metadata'
                    WHEN fact_rows = 0 THEN 'no_activity' END AS problem""",
            "* EXCEPT (campaign_id)",
        )
        .where("campaign_id IS NOT NULL AND problem IS NOT NULL")
    )


def audit_markets(visits: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Compare the visit feed with the crosswalk for every market present in either."""
    daily_counts = (
        visits.groupBy("dma_code", "date_day")
        .agg(
            F.expr("count(*) AS visit_rows"), F.expr("sum(attributed_visits) AS visits")
        )
        .selectExpr(
            "*", "int(visit_rows > 1 AND date_day IS NOT NULL) AS repeated_days"
        )
    )
    name_counts = (
        visits.groupBy("dma_code", F.col("dma_name").alias("reported_name"))
        .count()
        .join(dma_region_map, "dma_code", "right")
        .selectExpr(
            "dma_code",
            "region",
            "if(reported_name != dma_name, count, 0) AS mismatches",
        )
    )
    count_columns = ("visit_rows", "visits", "repeated_days")
    return (
        daily_counts.groupBy("dma_code")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .join(
            name_counts.groupBy("dma_code", "region").agg(
                F.sum("mismatches").alias("mismatches")
            ),
            "dma_code",
            "full",
        )
        .selectExpr(
            "dma_code",
            "region",
            "nvl2(region, nvl2(visit_rows, 'mapped', 'unmeasured'), 'unmapped') AS status",
            *(f"zeroifnull({name}) AS {name}" for name in count_columns),
            "zeroifnull(mismatches) AS name_mismatches",
        )
    )
