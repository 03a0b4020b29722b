"""Queries that backfill a streaming job from a folder of raw tables and return its output."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.streaming.jobs import STREAM_JOBS


def stream_meta_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a stream of ad rows into campaign-day totals in US dollars."""
    return STREAM_JOBS["meta_daily_rollup"].backfill(spark, folder)


def stream_google_keep_best(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a stream of reports, keeping the top-ranked row per campaign-day."""
    return STREAM_JOBS["google_keep_best"].backfill(spark, folder)


def stream_restatement_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of restated rows, keeping the latest delivery's totals per campaign-day."""
    return STREAM_JOBS["restatement_upsert"].backfill(spark, folder)


def stream_ad_delivery_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ad's runs of consecutive delivery days in a stream of ad rows."""
    return STREAM_JOBS["ad_delivery_runs"].backfill(spark, folder)


def stream_budget_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which streamed spend first exceeded 50, 80 and 100 percent of budget."""
    return STREAM_JOBS["budget_alerts"].backfill(spark, folder)


def stream_latest_campaign_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's latest name and distinct name count from both platforms' streams."""
    return STREAM_JOBS["latest_campaign_name"].backfill(spark, folder)


def stream_spend_vs_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly regional spend with store visits, using three independent streams."""
    return STREAM_JOBS["spend_vs_visits"].backfill(spark, folder)
