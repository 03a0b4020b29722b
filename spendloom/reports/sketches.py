"""One-pass summaries of the staged ad rows: distinct counts, percentiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import month_start
from spendloom.operators.ranking import top_n_per_group
from spendloom.plans.marts import drop_null_keys

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Bounds the rank error of each percentile to 1/2000 of the row count.
PERCENTILE_ACCURACY = 2000

# Spark's default falls back to sort-based aggregation at 128 sketches per task; 4096 take 64 MB.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def build_daily_ad_sketches(meta: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ads with impressions per day and lowercased placement."""
    return (
        meta.where(
            "date_day IS NOT NULL AND ad_id IS NOT NULL AND impressions > 0"
        ).groupBy("date_day", F.expr("lower(placement) AS placement"))
        # Hash the ID first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("ad_id"), HLL_LG_CONFIG_K).alias("sketch"))
    )


def active_ads(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct ads per placement by day, week, month and overall."""
    periods_expr = """stack(4,
        'day', date_day,
        'week', trunc(date_day, 'WEEK'),
        'month', trunc(date_day, 'MONTH'),
        'all', NULL) AS (period, period_start)"""
    return (
        daily_sketches.selectExpr("placement", "sketch", periods_expr)
        .groupBy("placement", "period", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_ads"))
    )


def compute_cpc_percentiles(
    meta: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate cost-per-click percentiles by month and placement, over rows with clicks and spend."""
    quantiles = F.percentile_approx(
        F.expr("spend_usd / clicks"),
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        meta.where("date_day IS NOT NULL AND clicks > 0 AND spend_local > 0")
        .groupBy(month_start(), F.expr("lower(placement) AS placement"))
        .agg(F.expr("count(*) AS row_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(
                f"quantiles[{index}] AS cpc_p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_dominant_campaigns(meta: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find campaigns that account for at least ``1 / share_denominator`` of a month's ad rows.

    Counts are partially aggregated before the shuffle and cost no more than a sketch, so
    ``estimated_rows`` is exact. At most ``share_denominator`` campaigns can qualify per month, so
    only that many top campaigns are joined to the monthly total.
    """
    campaign_counts = (
        drop_null_keys(meta)
        .groupBy(month_start(), "campaign_id")
        .agg(F.expr("count(*) AS estimated_rows"))
    )
    monthly_totals = campaign_counts.groupBy("month_start").agg(
        F.expr("sum(estimated_rows) AS month_rows")
    )
    sort_order = [F.desc("estimated_rows"), "campaign_id"]
    return (
        top_n_per_group(
            campaign_counts, ["month_start"], sort_order, share_denominator, "place"
        )
        .join(monthly_totals, "month_start")
        .where(f"estimated_rows * {share_denominator} >= month_rows")
        .drop("place")
    )
