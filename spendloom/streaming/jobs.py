"""Streaming job definitions, with the streaming and static input tables of each job."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.tables import Tables, open_tables
from spendloom.storage.concurrency import run_concurrently
from spendloom.storage.scratch import create_scratch_folder
from spendloom.streaming import monitors, rollups
from spendloom.streaming.arrivals import read_file_stream, replay
from spendloom.streaming.live_tables import LiveTable


@dataclass(frozen=True)
class StreamJob:
    """A job whose ``define`` takes a stream per ``streamed`` table, then the static ``fixed`` ones.

    ``streamed`` maps each table name to the columns that the job reads.
    """

    define: Callable[..., LiveTable]
    streamed: Mapping[str, Sequence[str]]
    fixed: Sequence[str] = ()

    def follow(
        self,
        spark: SparkSession,
        input_dir: str,
        tables: Tables,
        files_per_batch: int | None = None,
    ) -> LiveTable:
        """Build the live table from Parquet files arriving in ``<input_dir>/<raw table>``."""
        streams = (
            read_file_stream(spark, f"{input_dir}/{name}", name, files_per_batch)
            for name in self.streamed
        )
        return self.define(*streams, *(tables[name] for name in self.fixed))

    def backfill(self, spark: SparkSession, folder: str) -> DataFrame:
        """Replay the raw tables in ``folder`` through the job and return its output table."""
        tables = open_tables(spark, folder)
        replay_tasks = (
            partial(replay, spark, tables.path(name), name, columns)
            for name, columns in self.streamed.items()
        )
        live_table = self.define(
            *run_concurrently(spark, replay_tasks),
            *(tables[name] for name in self.fixed),
        )
        return live_table.catch_up(create_scratch_folder(spark, "stream"))


_CAMPAIGN_DAY_KEY = ("report_date", "campaign_id")
_METRIC_COLUMNS = ("impressions", "clicks", "conversions")
_NAME_COLUMNS = (*_CAMPAIGN_DAY_KEY, "campaign_name")
_SPEND_COLUMNS_BY_TABLE = {
    "meta_ads_daily": (*_CAMPAIGN_DAY_KEY, "spend_usd", "currency"),
    "google_ads_daily": (*_CAMPAIGN_DAY_KEY, "impressions", "cost_micros"),
}

STREAM_JOBS = {
    "meta_daily_rollup": StreamJob(
        rollups.meta_daily_rollup,
        {
            "meta_ads_daily": (
                *_SPEND_COLUMNS_BY_TABLE["meta_ads_daily"],
                *_METRIC_COLUMNS,
            )
        },
        fixed=["fx_rates"],
    ),
    "google_keep_best": StreamJob(
        rollups.google_best_copies,
        {"google_ads_daily": (*_CAMPAIGN_DAY_KEY, *_METRIC_COLUMNS, "cost_micros")},
    ),
    "restatement_upsert": StreamJob(
        rollups.newest_deliveries,
        {"meta_ads_deliveries": (*_CAMPAIGN_DAY_KEY, *_METRIC_COLUMNS, "landed_on")},
    ),
    "ad_delivery_runs": StreamJob(
        rollups.ad_delivery_runs,
        {"meta_ads_daily": (*_CAMPAIGN_DAY_KEY, "ad_id", "impressions", "clicks")},
    ),
    "budget_alerts": StreamJob(
        monitors.budget_alerts,
        _SPEND_COLUMNS_BY_TABLE,
        fixed=["fx_rates", "campaign_metadata"],
    ),
    "latest_campaign_name": StreamJob(
        monitors.latest_names,
        {"meta_ads_daily": _NAME_COLUMNS, "google_ads_daily": _NAME_COLUMNS},
    ),
    "spend_vs_visits": StreamJob(
        monitors.spend_vs_visits,
        {
            **_SPEND_COLUMNS_BY_TABLE,
            "store_visits": ("report_date", "dma_code", "attributed_visits"),
        },
        fixed=["fx_rates", "campaign_metadata", "dma_region_map"],
    ),
}
