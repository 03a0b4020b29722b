"""Load a run's raw layer from extract files, landed lines or existing tables.

Each raw table is written in full and replaces the previous version only when the run is published,
so reruns are idempotent and a failed load leaves the previous version in place. Daily tables are
partitioned by date, so that a backfill reads only the partitions it needs; disabling ``by_day``
avoids the shuffle that partitioning requires.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from spendloom.sources import feeds
from spendloom.sources.extracts import read_extract
from spendloom.sources.feeds import FEEDS, Feed
from spendloom.sources.schemas import flatten_google
from spendloom.sources.seeds import SEED_KEYS, build_default_seeds, validate_seed
from spendloom.sources.tables import Tables
from spendloom.storage.concurrency import run_concurrently
from spendloom.storage.layout import Table, date_partition_conf
from spendloom.storage.warehouse import Run, Warehouse

BAD_LINES = Table("quarantine", "bad_lines", cluster_by=("file_id", "line_no"))
RAW_META = Table(
    "raw", feeds.META.table, "report_date", ("campaign_id", "ad_id"), packed=True
)
RAW_GOOGLE = Table(
    "raw", feeds.GOOGLE.table, "report_date", ("campaign_id",), packed=True
)
RAW_VISITS = Table("raw", feeds.VISITS.table, "report_date", ("dma_code",), packed=True)

_DAILY_RAW_TABLES = {table.name: table for table in (RAW_META, RAW_GOOGLE, RAW_VISITS)}


def load_seeds(run: Run, given: Tables | None = None) -> None:
    """Load each seed table from ``given``, falling back to the live version, then the default."""
    given = given or {}
    live = run.warehouse.live()

    def load_seed(name: str) -> None:
        if name not in given and name in live:
            run.record(name, live.versions[name])
            return
        seed_df = given[name] if name in given else build_default_seeds(run.spark)[name]
        validate_seed(name, seed_df)
        run.store(Table("raw", name), seed_df)

    run_concurrently(
        run.spark, [partial(load_seed, name) for name in SEED_KEYS if name not in run]
    )


def load_extracts(run: Run, landing: str, by_day: bool = True) -> None:
    """Load the four extracts from a landing directory. Any malformed record fails the load."""

    def load_feed(feed: Feed) -> None:
        _write_records(run, feed, read_extract(run.spark, landing, feed), by_day)

    with date_partition_conf(run.spark):
        run_concurrently(run.spark, [partial(load_feed, feed) for feed in FEEDS])


def load_lines(
    run: Run, lines: DataFrame, only: Iterable[Feed] = FEEDS, by_day: bool = True
) -> None:
    """Load landed lines, keeping ``file_id`` and ``line_no`` for row-level lineage.

    A file with a malformed line is rejected entirely and reported in ``rejected_<feed>_files``.
    That report is stored first, so the second pass knows its size and skips those files before
    parsing.
    """

    def load_feed(feed: Feed) -> None:
        rejected_table = _get_rejected_files_table(feed)
        run.store(
            rejected_table,
            feeds.summarize_bad_files(feeds.find_bad_lines(lines, [feed])),
        )
        valid_df = feeds.parse_valid_files(lines, feed, run[rejected_table.name])
        _write_records(run, feed, valid_df, by_day)

    run_concurrently(run.spark, [partial(load_feed, feed) for feed in only])


def publish_campaign_corrections(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Publish and return valid landed campaign sheets as corrections, keeping the raw sheet."""
    run = warehouse.start_run()
    with run.step("load"):
        load_lines(
            run, lines, only=[replace(feeds.METADATA, table="campaign_corrections")]
        )
    return run.publish()["campaign_corrections"]


def get_rejected_files(run: Run) -> DataFrame:
    """Return the files that :func:`load_lines` rejected in this run, across all feeds."""
    empty_df = run.spark.createDataFrame([], feeds.FILE_REPORT_SCHEMA)
    report_dfs = (
        run[name]
        for name in (_get_rejected_files_table(feed).name for feed in FEEDS)
        if name in run
    )
    return reduce(DataFrame.unionByName, report_dfs, empty_df)


def load_tables(run: Run, tables: Tables, by_day: bool = True) -> None:
    """Copy each feed table present in ``tables`` into the raw layer."""

    def load_feed(feed: Feed) -> None:
        _write_raw_table(run, feed, tables[feed.table], by_day)

    run_concurrently(
        run.spark, [partial(load_feed, feed) for feed in FEEDS if feed.table in tables]
    )


def quarantine_lines(run: Run, lines: DataFrame) -> None:
    """Store each malformed line with its source and rejection reason, so its file can be fixed."""
    run.store(BAD_LINES, feeds.find_bad_lines(lines))


def _get_rejected_files_table(feed: Feed) -> Table:
    return Table("quarantine", f"rejected_{feed.name}_files")


def _write_records(run: Run, feed: Feed, df: DataFrame, by_day: bool) -> None:
    if feed.is_nested:
        nested_table = Table("raw", f"{feed.table}_nested")
        run.store(nested_table, df)
        df = flatten_google(run[nested_table.name])
    _write_raw_table(run, feed, df, by_day)


def _write_raw_table(run: Run, feed: Feed, df: DataFrame, by_day: bool) -> None:
    partition_by_date = by_day and feed.table in _DAILY_RAW_TABLES
    run.store(
        (
            _DAILY_RAW_TABLES[feed.table]
            if partition_by_date
            else Table("raw", feed.table)
        ),
        df,
    )
