"""Live tables at the grain of a campaign-day or an ad. Arguments are streams of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import micros_to_dollars
from spendloom.functions.measures import sum_measures
from spendloom.operators.timelines import merge_intervals
from spendloom.plans import staging
from spendloom.plans.marts import drop_null_keys
from spendloom.streaming.live_tables import (
    AggregateTable,
    DerivedTable,
    MergedTable,
    LiveTable,
)

CAMPAIGN_DAY_KEY = ("date_day", "campaign_id")


def meta_daily_rollup(meta: DataFrame, fx_rates: DataFrame) -> LiveTable:
    """Aggregate Meta metrics per campaign and day, with spend in US dollars."""
    daily_df = (
        staging.stage_meta_ads(meta, fx_rates)
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(
            F.expr("count(*) AS ad_rows"),
            *sum_measures("impressions", "clicks", "spend_usd", "conversions"),
        )
    )
    return AggregateTable(daily_df, CAMPAIGN_DAY_KEY)


def google_best_copies(google: DataFrame) -> LiveTable:
    """Deduplicate to the top-ranked row per campaign-day and count the copies received."""
    daily_df = (
        google.withColumnRenamed("report_date", "date_day")
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(
            F.max(F.struct(*staging.GOOGLE_METRICS)).alias("best"),
            F.expr("count(*) AS copies"),
        )
        .withColumn("spend_usd", micros_to_dollars("best.cost_micros"))
    )
    metric_columns = (
        "best.impressions",
        "best.clicks",
        "spend_usd",
        "best.conversions",
        "copies",
    )
    return AggregateTable(
        daily_df.selectExpr(*CAMPAIGN_DAY_KEY, *metric_columns), CAMPAIGN_DAY_KEY
    )


def newest_deliveries(delivered: DataFrame) -> LiveTable:
    """Track each campaign-day's delivery count and the totals from its latest delivery.

    Totals are kept per delivery, since one may span batches or be superseded by a newer one.
    """
    measures = ("impressions", "clicks", "conversions")
    key = (*CAMPAIGN_DAY_KEY, "landed_on")
    delivery_totals_df = (
        drop_null_keys(delivered.withColumnRenamed("report_date", "date_day"))
        .fillna(0, measures)
        .groupBy(*key)
        .agg(F.expr("count(*) AS ad_rows"), *sum_measures(*measures))
    )

    def select_latest_delivery(df: DataFrame) -> DataFrame:
        return df.groupBy(*CAMPAIGN_DAY_KEY).agg(
            F.max("landed_on").alias("landed_on"),
            F.expr("count(*) AS deliveries"),
            *(
                F.max_by(name, "landed_on").alias(name)
                for name in ("ad_rows", *measures)
            ),
        )

    return DerivedTable(
        delivery_totals_df,
        key,
        CAMPAIGN_DAY_KEY,
        select_latest_delivery,
        partition_by=CAMPAIGN_DAY_KEY,
    )


def ad_delivery_runs(meta: DataFrame) -> LiveTable:
    """Track each ad's runs of consecutive days with impressions (gaps and islands).

    Each new row is a one-day run. Merging it with the ad's stored runs can extend one of them, or
    combine two if it fills the gap between them.
    """
    ad_key = ("campaign_id", "ad_id")
    measures = ("impressions", "clicks")
    single_day_runs_df = (
        meta.dropna(subset=[*ad_key, "report_date"])
        .where("impressions > 0")
        .fillna(0, "clicks")
        .selectExpr(
            *ad_key, "report_date AS run_start", "report_date AS run_end", *measures
        )
    )

    def merge_runs(runs_df: DataFrame) -> DataFrame:
        max_run_end = F.max("run_end").alias("run_end")
        intervals_df = runs_df.groupBy(*ad_key, "run_start").agg(
            max_run_end, *sum_measures(*measures)
        )
        return merge_intervals(intervals_df, ad_key, "run_start", "run_end", measures)

    return MergedTable(single_day_runs_df, ad_key, merge_runs)
