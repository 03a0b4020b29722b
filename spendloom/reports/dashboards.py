"""Totals and ratios for the dashboard tiles. Ratios are computed from sums and not rounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import as_decimal, safe_divide
from spendloom.functions.dates import month_start
from spendloom.functions.measures import MEASURES, sum_measures

CUBE_DIMENSIONS = ("brand", "product_line", "platform", "month_start")


def cpa_by(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute total spend, total conversions and cost per acquisition (CPA) grouped by ``keys``."""
    return (
        wide.groupBy(*keys)
        .agg(*sum_measures("spend_usd", "conversions", prefix="total_"))
        .withColumn("cpa_usd", safe_divide("total_spend_usd", "total_conversions"))
    )


def compare_cpa_to_monthly_average(wide: DataFrame, attribute: str) -> DataFrame:
    """Compute monthly CPA per value of a campaign attribute, alongside the month's blended CPA."""
    month_window = Window.partitionBy("month_start")
    month_totals = {
        "month_spend": F.sum(as_decimal("total_spend_usd")).over(month_window),
        "month_conversions": F.sum(as_decimal("total_conversions")).over(month_window),
    }
    return (
        cpa_by(wide, [attribute, "month_start"])
        .withColumns(month_totals)
        .withColumn("month_cpa_usd", safe_divide("month_spend", "month_conversions"))
        .drop(*month_totals)
    )


def cpa_change_breakdown(wide: DataFrame, attribute: str) -> DataFrame:
    """Split the month-over-month change in blended CPA into rate and mix effects by ``attribute``.

    ``rate_effect_usd`` is the segment's CPA change, weighted by its mean conversion share over the
    two months; it is 0 unless the segment has conversions in both. ``mix_effect_usd`` is the
    remainder, caused by conversions shifting between segments. Summed over a month, the two equal
    the total change. A month is included only if both it and the previous month have conversions.
    """
    month_window = Window.partitionBy("month_start")
    contributions = (
        cpa_by(wide.where("month_start IS NOT NULL"), [attribute, "month_start"])
        .withColumn(
            "month_conversions",
            F.sum(as_decimal("total_conversions")).over(month_window),
        )
        .where("month_conversions != 0")
        .withColumns(
            {
                "share": safe_divide("total_conversions", "month_conversions"),
                "part": safe_divide("zeroifnull(total_spend_usd)", "month_conversions"),
            }
        )
    )
    # Each contribution is added to its own month's change and subtracted from the next month's.
    signed_contributions = contributions.selectExpr(
        "* EXCEPT (month_start)",
        "stack(2, month_start, 1, add_months(month_start, 1), -1) AS (month_start, side)",
    )
    rate_effect = "if(count(cpa_usd) = 2, sum(side * cpa_usd) * avg(share), 0)"
    return (
        signed_contributions.groupBy("month_start", attribute)
        .agg(
            F.expr("sum(side * part) AS cpa_change_usd"),
            F.expr(f"{rate_effect} AS rate_effect_usd"),
            F.expr("bit_or(if(side = 1, 1, 2)) AS sides"),
        )
        .withColumn("sides", F.bit_or("sides").over(month_window))
        .where("bit_count(sides) = 2")
        .selectExpr(
            "* EXCEPT (sides)", "cpa_change_usd - rate_effect_usd AS mix_effect_usd"
        )
    )


def spend_by_campaign(wide: DataFrame) -> DataFrame:
    """Sum spend per campaign and ``platform_filter``, which is a platform name or 'all'."""
    return (
        wide.selectExpr("*", "explode(array(platform, 'all')) AS platform_filter")
        .groupBy("platform_filter", "campaign_id", "campaign_name")
        .agg(*sum_measures("spend_usd"))
    )


def build_campaign_scorecard(fact: DataFrame) -> DataFrame:
    """Compute totals, CTR, CPC, CPA and ROAS per campaign and platform.

    ROAS uses conversion value as reported, without currency conversion.
    """
    ratios = {
        "ctr": safe_divide("clicks", "impressions"),
        "cpc_usd": safe_divide("spend_usd", "clicks"),
        "cpa_usd": safe_divide("spend_usd", "conversions"),
        "roas": safe_divide("conversion_value_usd", "spend_usd"),
    }
    return (
        fact.groupBy("campaign_id", "platform")
        .agg(*sum_measures(*MEASURES))
        .withColumns(ratios)
    )


def performance_cube(wide: DataFrame) -> DataFrame:
    """Compute totals and exact campaign counts for every combination of dashboard filters.

    ``rolled_up`` has a bit set for each filter that is not applied (brand is the highest bit),
    which distinguishes subtotals from real nulls. Rows are pre-aggregated by campaign and month
    before the cube expands them 16x.
    """
    measures = ("impressions", "clicks", "spend_usd", "conversions")
    sums = sum_measures(*measures)
    return (
        wide.groupBy("campaign_id", *CUBE_DIMENSIONS)
        .agg(*sums)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("count(DISTINCT campaign_id) AS campaigns"),
            *sums,
        )
        .selectExpr("rolled_up", *CUBE_DIMENSIONS, "campaigns", *measures)
        .withColumn("cpa_usd", safe_divide("spend_usd", "conversions"))
    )


def compute_channel_mix(meta: DataFrame, google: DataFrame) -> DataFrame:
    """Aggregate staged rows into monthly spend by platform, objective and channel.

    A channel is a lowercased placement or channel type. ``spend_share`` is the fraction of the
    month's total spend across both platforms.
    """
    common_cols = ("date_day", "platform", "spend_usd", "conversions")
    ads = meta.selectExpr(
        *common_cols, "objective", "lower(placement) AS channel"
    ).unionByName(
        google.selectExpr(*common_cols, "lower(channel_type) AS channel"),
        allowMissingColumns=True,
    )
    month_spend = F.sum(as_decimal("spend_usd")).over(Window.partitionBy("month_start"))
    return (
        ads.where("date_day IS NOT NULL")
        .groupBy(month_start(), "platform", "objective", "channel")
        .agg(*sum_measures("spend_usd", "conversions"))
        .withColumns(
            {
                "cpa_usd": safe_divide("spend_usd", "conversions"),
                "month_spend": month_spend,
            }
        )
        .withColumn("spend_share", safe_divide("spend_usd", "month_spend"))
        .drop("month_spend")
    )
