"""The four standard business reports, computed from the marts.

``fact`` and ``wide`` are only ever summed, so any input that aggregates to the same totals works.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.dates import week_start, weekday_bitmask
from spendloom.functions.measures import sum_measures
from spendloom.operators.joins import salted_lookup_join
from spendloom.plans.marts import join_dimension_with_fanout

BUDGET_STATUSES = ("OVER_BUDGET", "WITHIN_BUDGET", "NO_BUDGET_ON_RECORD")

_WEEKLY_SPEND_COLUMNS = ("prev_week_spend_usd", "this_week_spend_usd")


@dataclass(frozen=True)
class RegionScope:
    """The campaign regions attributed to a market's region: always ``national``, plus the
    market's own region if it is in ``local``."""

    national: str = "National"
    local: tuple[str, ...] = ("East", "West")


SALES_REGIONS = RegionScope()


def blended_cpa(
    wide: DataFrame, group_cols: Sequence[str] = ("brand", "month_start")
) -> DataFrame:
    """Compute spend, conversions and CPA across both platforms, rounded to two decimal places."""
    return (
        wide.groupBy(*group_cols)
        .agg(*sum_measures("spend_usd", "conversions"))
        .select(
            *group_cols,
            F.col("spend_usd").alias("total_spend_usd"),
            amounts.round_amount("conversions").alias("total_conversions"),
            amounts.rounded_ratio("spend_usd", "conversions").alias("blended_cpa_usd"),
        )
        .orderBy(*group_cols)
    )


def aggregate_campaign_weeks(fact: DataFrame) -> DataFrame:
    """Aggregate ``spend_usd`` and a ``weekdays`` bitmask per campaign-week, skipping null dates."""
    return (
        fact.where("date_day IS NOT NULL")
        .groupBy("campaign_id", week_start())
        .agg(*sum_measures("spend_usd"), weekday_bitmask().alias("weekdays"))
    )


def compute_spend_growth(
    campaign_weeks: DataFrame,
    recent: int = 4,
    whole_weeks: bool = False,
    adjacent_only: bool = False,
) -> DataFrame:
    """Compute spend growth between each campaign's successive complete (seven-day) weeks.

    Takes the output of :func:`aggregate_campaign_weeks` and keeps the latest ``recent`` qualifying
    weeks. By default a week qualifies with at least seven campaign-days across all campaigns, so a
    partial week can count towards the limit; ``whole_weeks`` requires all seven dates instead. The
    previous complete week can be any earlier week unless ``adjacent_only`` is set.
    """
    day_count_expr = (
        "bit_count(bit_or(weekdays))" if whole_weeks else "sum(bit_count(weekdays))"
    )
    recent_weeks = (
        campaign_weeks.groupBy("week_start")
        .agg(F.expr(f"{day_count_expr} >= 7 AS qualifies"))
        .where("qualifies")
        .orderBy(F.desc("week_start"))
        .limit(recent)
    )
    window = Window.partitionBy("campaign_id").orderBy("week_start")
    week_pairs = campaign_weeks.where("bit_count(weekdays) = 7").withColumns(
        {
            "days_apart": F.datediff("week_start", F.lag("week_start").over(window)),
            "prev_week_spend_usd": F.lag("spend_usd").over(window),
            "this_week_spend_usd": F.col("spend_usd"),
        }
    )
    growth = amounts.percent_change("this_week_spend_usd", "prev_week_spend_usd")
    return (
        (week_pairs.where("days_apart = 7") if adjacent_only else week_pairs)
        .where("prev_week_spend_usd > 0")
        .join(F.broadcast(recent_weeks), "week_start", "left_semi")
        .select(
            "campaign_id",
            "week_start",
            *_WEEKLY_SPEND_COLUMNS,
            growth.alias("wow_growth_pct"),
        )
    )


def growth_sort_order() -> list[Column | str]:
    """Return the total ordering used to rank the output of :func:`compute_spend_growth`."""
    return [
        F.desc_nulls_last("wow_growth_pct"),
        F.asc_nulls_last("campaign_id"),
        "week_start",
    ]


def select_top_growth(growth: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` rows from :func:`compute_spend_growth` with the highest growth."""
    return growth.orderBy(*growth_sort_order()).limit(n)


def enrich_top_growth(top_growth: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add campaign names to :func:`select_top_growth` rows and scale spend to match the wide table.

    Duplicate dimension rows scale both weeks equally and cannot change the ranking, so only the
    top rows need to be joined to the dimension.
    """
    return (
        join_dimension_with_fanout(
            top_growth, dimension, ["campaign_name"], measures=_WEEKLY_SPEND_COLUMNS
        )
        .select(
            "campaign_id",
            "campaign_name",
            "week_start",
            *_WEEKLY_SPEND_COLUMNS,
            "wow_growth_pct",
        )
        .orderBy(*growth_sort_order())
    )


def add_regional_spend(
    wide: DataFrame,
    region_periods: DataFrame,
    period_col: str,
    regions: RegionScope = SALES_REGIONS,
) -> DataFrame:
    """Add attributed spend to ``region_periods``, which has one row per region and period.

    The new columns are ``spend_usd``, ``meta_spend_usd``, ``google_spend_usd`` and
    ``has_spend_rows``. National campaigns count in full for every region. Spend is pre-aggregated,
    so attribution is an equi-join between two tables keyed by region and period.
    """
    spend = (
        wide.where(F.col("region").isin(regions.national, *regions.local))
        .groupBy(F.col("region").alias("source"), period_col, "platform")
        .agg(*sum_measures("spend_usd"))
    )
    local_region = F.when(F.col("region").isin(*regions.local), F.col("region"))
    source_regions = F.array_distinct(F.array(F.lit(regions.national), local_region))
    return (
        region_periods.withColumn("source", F.explode(source_regions))
        .join(spend, ["source", period_col], "left")
        .groupBy(*region_periods.columns)
        .agg(
            *sum_measures("spend_usd"),
            amounts.sum_dollars("spend_usd", "platform = 'meta'").alias(
                "meta_spend_usd"
            ),
            amounts.sum_dollars("spend_usd", "platform = 'google'").alias(
                "google_spend_usd"
            ),
            F.expr("count(platform) > 0 AS has_spend_rows"),
        )
    )


def spend_vs_visits(
    wide: DataFrame, visit_fact: DataFrame, regions: RegionScope = SALES_REGIONS
) -> DataFrame:
    """Compare weekly spend with attributed store visits for region-weeks that have both.

    Visits have no campaign key, so region and week is the finest grain the data supports. Because
    national spend counts in every region, regional totals can exceed total spend.
    """
    weekly_visits = (
        visit_fact.where("region IS NOT NULL AND date_day IS NOT NULL")
        .groupBy("region", week_start())
        .agg(F.sum("attributed_visits").alias("weekly_visits"))
    )
    return (
        add_regional_spend(wide, weekly_visits, "week_start", regions)
        .where("has_spend_rows")
        .select(
            "region",
            "week_start",
            F.col("spend_usd").alias("weekly_spend_usd"),
            "weekly_visits",
            amounts.rounded_ratio("spend_usd", "weekly_visits").alias(
                "spend_per_visit_usd"
            ),
        )
        .orderBy("region", "week_start")
    )


def budget_flags(
    dimension: DataFrame, fact: DataFrame, canonical_names: DataFrame | None = None
) -> DataFrame:
    """Compare lifetime spend with budget for each dimension row, largest overspend first.

    A missing budget gets its own status rather than being treated as 0 or unlimited. If
    ``canonical_names`` (from ``marts.resolve_canonical_names``) is given, ``dimension`` can be the
    staged campaign metadata; names and spend are then added to it in a single join.
    """
    over_budget, within_budget, no_budget = BUDGET_STATUSES
    status = F.expr(
        f"""CASE total_spend_usd > budget_usd
            WHEN true THEN '{over_budget}' WHEN false THEN '{within_budget}' ELSE '{no_budget}' END"""
    )
    lifetime_spend = fact.groupBy("campaign_id").agg(*sum_measures("spend_usd"))
    if canonical_names is not None:
        lifetime_spend = lifetime_spend.join(canonical_names, "campaign_id", "left")
    return (
        salted_lookup_join(dimension, lifetime_spend, "campaign_id")
        .selectExpr(
            "campaign_id",
            "campaign_name",
            "product_line",
            "region",
            "budget_usd",
            "zeroifnull(spend_usd) AS total_spend_usd",
        )
        .withColumns(
            {
                "spend_over_budget_usd": amounts.subtract_amounts(
                    "total_spend_usd", "budget_usd", 2
                ),
                "pct_of_budget": amounts.percent_of("total_spend_usd", "budget_usd"),
                "budget_status": status,
            }
        )
        .orderBy(
            F.array_position(F.lit(list(BUDGET_STATUSES)), F.col("budget_status")),
            F.desc("spend_over_budget_usd"),
            F.asc_nulls_last("campaign_id"),
        )
    )
