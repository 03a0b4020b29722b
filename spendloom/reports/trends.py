"""Campaign trend reports. All of them exclude rows with a null date or campaign ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.dates import week_start, weekday_bitmask
from spendloom.functions.measures import sum_measures
from spendloom.operators.ranking import add_global_rank
from spendloom.operators.timelines import forward_fill, add_decayed_sum
from spendloom.plans import answers
from spendloom.plans.marts import FACT_GRAIN, drop_null_keys
from spendloom.storage.scratch import checkpoint


def rank_calendar_week_growth(fact: DataFrame, recent_weeks: int = 4) -> DataFrame:
    """Rank campaigns by spend growth between consecutive full weeks, for the latest complete weeks."""
    campaign_weeks = checkpoint(
        answers.aggregate_campaign_weeks(drop_null_keys(fact)).fillna(0, "spend_usd")
    )
    growth = answers.compute_spend_growth(
        campaign_weeks, recent_weeks, whole_weeks=True, adjacent_only=True
    )
    return add_global_rank(growth, answers.growth_sort_order(), "growth_rank")


def compute_rolling_cpa(
    fact: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute trailing spend, conversions and cost per acquisition for each day a campaign has rows.

    Windows span calendar days, so days without rows add nothing and do not extend the window.
    """
    daily_totals = (
        drop_null_keys(fact)
        .groupBy("date_day", "campaign_id")
        .agg(
            amounts.sum_cents("zeroifnull(spend_usd)").alias("cents"),
            F.sum(amounts.to_micros("zeroifnull(conversions)")).alias("millionths"),
        )
        .selectExpr("*", "unix_date(date_day) AS day_number")
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("day_number")
    rolling_sums, output_cols = {}, []
    for days in window_days:
        trailing_window = campaign_window.rangeBetween(1 - days, 0)
        spend_col = f"spend_{days}d"
        conversions_col = f"conversions_{days}d"
        rolling_sums[spend_col] = F.sum("cents").over(trailing_window) / 100
        rolling_sums[conversions_col] = (
            F.sum("millionths").over(trailing_window) / 10**6
        )
        output_cols += [
            spend_col,
            conversions_col,
            amounts.safe_divide(spend_col, conversions_col).alias(f"cpa_{days}d"),
        ]
    return daily_totals.withColumns(rolling_sums).select(
        "campaign_id", "date_day", *output_cols
    )


def detect_spend_spikes(
    fact: DataFrame, multiplier: int = 3, baseline_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Return fact rows whose spend exceeds ``multiplier`` times the campaign's platform baseline.

    The baseline is the mean over days with positive spend in the preceding ``baseline_days``. At
    least ``min_days`` such days are required, so launching or resuming a campaign is not a spike.
    """
    baseline_window = (
        Window.partitionBy("campaign_id", "platform")
        .orderBy(F.unix_date("date_day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        drop_null_keys(fact)
        .where("spend_usd > 0")
        .withColumn("cents", amounts.to_cents("spend_usd"))
        .withColumns(
            {
                "earlier": F.sum("cents").over(baseline_window),
                "days": F.count("*").over(baseline_window),
            }
        )
        .where(f"days >= {min_days} AND cents * days > {multiplier} * earlier")
        .selectExpr(
            *FACT_GRAIN,
            "spend_usd",
            "earlier / days / 100 AS usual_spend_usd",
            "cents * days / earlier AS times_usual",
        )
    )


def compare_platforms(fact: DataFrame) -> DataFrame:
    """Compare Meta and Google active days, spend and cost per acquisition per campaign and week."""
    agg_exprs = []
    for platform in ("meta", "google"):
        platform_filter = f"platform = '{platform}'"
        agg_exprs += [
            weekday_bitmask(where=platform_filter).alias(f"{platform}_days"),
            amounts.sum_dollars("spend_usd", platform_filter).alias(
                f"{platform}_spend_usd"
            ),
            amounts.sum_amounts("conversions", platform_filter).alias(
                f"{platform}_conversions"
            ),
        ]
    return (
        drop_null_keys(fact)
        .groupBy("campaign_id", week_start())
        .agg(*agg_exprs)
        .selectExpr(
            "campaign_id",
            "week_start",
            "bigint(bit_count(meta_days & google_days)) AS shared_days",
            "bigint(bit_count(meta_days & ~google_days)) AS meta_only_days",
            "bigint(bit_count(google_days & ~meta_days)) AS google_only_days",
            "meta_spend_usd",
            "google_spend_usd",
            "try_divide(meta_spend_usd, meta_conversions) AS meta_cpa_usd",
            "try_divide(google_spend_usd, google_conversions) AS google_cpa_usd",
        )
    )


def spend_carryover(
    fact: DataFrame, decay: float = 0.8, tail_days: int = 28
) -> DataFrame:
    """Compute each campaign's adstock: daily spend plus ``decay`` times the previous day's adstock.

    The output covers days with positive spend and ``tail_days`` after each; credits are excluded.
    Adstock resets to zero after a longer gap.
    """
    daily_spend = (
        drop_null_keys(fact)
        .where("spend_usd > 0")
        .groupBy("date_day", "campaign_id")
        .agg(*sum_measures("spend_usd"))
    )
    adstock = add_decayed_sum(
        daily_spend, ["campaign_id"], "date_day", "spend_usd", decay, tail_days
    )
    return forward_fill(adstock, ["campaign_id"], "date_day", tail_days).selectExpr(
        "campaign_id",
        "as_of AS date_day",
        "if(age = 0, spend_usd, 0) AS spend_usd",
        f"decayed_spend_usd * power({decay}D, age) AS carryover_usd",
    )
