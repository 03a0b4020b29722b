"""Impact of staging assumptions: fixed FX rates, default currencies and mixed time zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import convert_to_dollars, sum_amounts, sum_dollars
from spendloom.functions.dates import month_start, to_utc_date
from spendloom.functions.measures import sum_measures
from spendloom.operators.timelines import forward_fill
from spendloom.plans import staging
from spendloom.plans.marts import drop_null_keys

META_TIME_ZONE = "America/Los_Angeles"


def currency_exposure(meta_raw: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Aggregate monthly spend by billing currency and ``rate_source``.

    'defaulted' (no currency) and 'unlisted' (no rate) mark spend that is assumed to be in USD.
    """
    source_sql = "nvl2(currency, nvl2(usd_per_unit, 'listed', 'unlisted'), 'defaulted') AS rate_source"
    return (
        staging.stage_meta_ads(meta_raw, fx_rates, keep=["currency", "usd_per_unit"])
        .groupBy(month_start(), "reported_currency", F.expr(source_sql))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT campaign_id) AS campaigns"),
            sum_amounts("spend_local").alias("spend_local"),
            *sum_measures("spend_usd"),
        )
    )


def convert_spend_at_daily_rates(
    meta_raw: DataFrame,
    fx_rates_daily: DataFrame,
    fx_rates: DataFrame,
    max_age_days: int = 7,
) -> DataFrame:
    """Convert spend per day, campaign and currency at the latest rate within ``max_age_days``.

    Falls back to the fixed rate, then to a rate of 1. ``rate_source`` records which was used.
    """
    valid_rates = fx_rates_daily.where("usd_per_unit IS NOT NULL")
    filled_rates = forward_fill(
        valid_rates, ["currency"], "rate_date", max_age_days
    ).selectExpr(
        "currency AS reported_currency",
        "as_of AS date_day",
        "rate_date",
        "usd_per_unit AS daily",
    )
    keys = ("date_day", "campaign_id", "reported_currency")
    return (
        staging.stage_meta_ads(meta_raw, fx_rates, keep=["usd_per_unit"])
        # Safe to broadcast: the rates have at most one row per currency and date.
        .join(F.broadcast(filled_rates), ["reported_currency", "date_day"], "left")
        .selectExpr(
            *keys,
            "nvl2(daily, 'daily', nvl2(usd_per_unit, 'fixed', 'none')) AS rate_source",
            "rate_date",
            "coalesce(daily, usd_per_unit, 1) AS usd_per_unit",
            "spend_local",
        )
        .withColumn("spend_usd", convert_to_dollars("spend_local", "usd_per_unit"))
        .groupBy(*keys, "rate_source", "rate_date", "usd_per_unit")
        .agg(
            sum_amounts("spend_local").alias("spend_local"), *sum_measures("spend_usd")
        )
    )


def utc_aligned_spend(meta_raw: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Aggregate each campaign's daily spend by both the reported Pacific date and the UTC date.

    Rows without a timestamp keep their reported date.
    """
    spend = "zeroifnull(spend_usd)"
    distinct_dates = "if(utc = reported, array(utc), array(utc, reported))"
    return (
        drop_null_keys(
            staging.stage_meta_ads(meta_raw, fx_rates, keep=["timestamp_pst"])
        )
        .withColumnRenamed("date_day", "reported")
        .withColumn(
            "utc", F.coalesce(to_utc_date("timestamp_pst", META_TIME_ZONE), "reported")
        )
        .selectExpr("*", f"explode({distinct_dates}) AS date_day")
        .groupBy("campaign_id", "date_day")
        .agg(
            sum_dollars(f"if(date_day = reported, {spend}, 0)").alias(
                "reported_spend_usd"
            ),
            sum_dollars(f"if(date_day = utc, {spend}, 0)").alias("utc_spend_usd"),
            F.expr("count_if(date_day != reported) AS rows_moved_in"),
        )
    )
