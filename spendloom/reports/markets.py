"""Store visits by market and region, and how spend relates to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_cents
from spendloom.functions.dates import week_start, weekday_bitmask
from spendloom.functions.regression import correlation, slope
from spendloom.operators.apportion import apportion
from spendloom.plans.answers import SALES_REGIONS, RegionScope
from spendloom.plans.marts import drop_null_keys
from spendloom.storage.scratch import scratch_table


def spend_visit_correlation(spend_vs_visits: DataFrame) -> DataFrame:
    """Compute the correlation of weekly spend and visits, and the spend-per-visit trend, by region."""
    time_in_weeks = "unix_date(week_start) / 7"
    return (
        spend_vs_visits.where(
            "weekly_spend_usd IS NOT NULL AND weekly_visits IS NOT NULL"
        )
        .groupBy("region")
        .agg(
            F.expr("count(*) AS weeks"),
            correlation("weekly_visits", "weekly_spend_usd").alias("correlation"),
            slope("spend_per_visit_usd", time_in_weeks).alias("spend_per_visit_trend"),
        )
    )


def visits_by_window(
    visits: DataFrame,
    dma_region_map: DataFrame,
    window_days: Sequence[int] = (7, 14, 28),
) -> DataFrame:
    """Pivot each market's weekly visits by attribution window, flagging weeks that mix windows.

    Visits counted over different windows are not comparable, and are never rescaled.
    """
    window_col = "attribution_window_days"
    buckets = {f"visits_{days}d": f"{window_col} = {days}" for days in window_days}
    buckets["visits_other"] = f"({' OR '.join(buckets.values())}) IS NOT TRUE"
    measured_days_mask = weekday_bitmask(where="attributed_visits IS NOT NULL")
    return (
        visits.where("date_day IS NOT NULL AND dma_code IS NOT NULL")
        .groupBy("dma_code", week_start())
        .agg(
            *(
                F.expr(
                    f"sum(if({condition}, zeroifnull(attributed_visits), 0)) AS {name}"
                )
                for name, condition in buckets.items()
            ),
            F.bit_count(measured_days_mask).cast("bigint").alias("measured_days"),
            F.expr(f"(min({window_col}) < max({window_col})) IS TRUE AS mixed_windows"),
        )
        .join(dma_region_map, "dma_code", "left")
        .selectExpr(
            "dma_code",
            "week_start",
            "region",
            *buckets,
            "measured_days",
            "mixed_windows",
        )
    )


def allocate_national_spend(
    fact: DataFrame,
    campaigns: DataFrame,
    visit_fact: DataFrame,
    regions: RegionScope = SALES_REGIONS,
) -> DataFrame:
    """Allocate national campaigns' weekly spend to regions, weighted by that week's visits.

    Allocations are exact to the cent. If no region has visits in a week, the spend stays on a
    single row with a null region.
    """
    national_ids = (
        campaigns.where(F.col("region") == regions.national)
        .select("campaign_id")
        .distinct()
    )
    weights = (
        visit_fact.where("region IS NOT NULL")
        .groupBy(week_start(), "region")
        .agg(F.sum("attributed_visits").alias("visits"))
        .where("visits > 0")
    )
    spend_with_weights = (
        drop_null_keys(fact)
        .groupBy("campaign_id", week_start())
        .agg(sum_cents("zeroifnull(spend_usd)").alias("cents"))
        .join(national_ids, "campaign_id", "left_semi")
        .join(scratch_table(weights), "week_start", "left")
        .fillna(1, "visits")
    )
    return apportion(
        spend_with_weights, ["campaign_id", "week_start"], "cents", "visits", "region"
    ).selectExpr(
        "campaign_id", "week_start", "region", "share / 100 AS allocated_spend_usd"
    )
