"""Exactly-once streaming ingestion of landed lines into typed raw tables.

A file may still be arriving when its first lines are loaded, so bad lines are rejected
individually. Each batch writes its own partition in every table; a batch that Spark replays
after a restart overwrites that partition instead of appending to it.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.sources.feeds import FEEDS, Feed, find_bad_lines, parse_valid_lines
from spendloom.sources.schemas import flatten_google
from spendloom.storage.concurrency import run_concurrently
from spendloom.storage.folders import Folder
from spendloom.storage.layout import parquet_writer
from spendloom.streaming.arrivals import start_foreach_batch

DEAD_LETTERS = "dead_letters"


def start_ingest(
    lines: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``<folder>/<raw table>`` and bad ones to ``<folder>/dead_letters``."""
    root = Folder(lines.sparkSession, folder)
    for table in (*(feed.table for feed in FEEDS), DEAD_LETTERS):
        (root / table).create()
    return start_foreach_batch(
        lines, partial(_write_batch, folder), root, trigger_interval
    )


def _write_batch(folder: str, lines: DataFrame, batch_id: int) -> None:
    spark = lines.sparkSession

    def write_partition(table: str, df: DataFrame) -> str:
        path = f"{folder}/{table}/batch={batch_id}"
        parquet_writer(df).parquet(path, "overwrite")
        return path

    dead_letter_path = write_partition(DEAD_LETTERS, find_bad_lines(lines))
    rejected_df = spark.read.schema("file_id BIGINT, line_no BIGINT").parquet(
        dead_letter_path
    )

    def write_valid_lines(feed: Feed) -> None:
        records_df = parse_valid_lines(lines, feed, rejected_df)
        write_partition(
            feed.table, flatten_google(records_df) if feed.is_nested else records_df
        )

    run_concurrently(spark, [partial(write_valid_lines, feed) for feed in FEEDS])


def build_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loaded and dead-lettered lines for each file."""

    def read_table(table: str) -> DataFrame:
        return spark.read.schema("file_id BIGINT, feed STRING").parquet(
            f"{folder}/{table}"
        )

    loaded_dfs = (
        read_table(feed.table).selectExpr(
            "file_id", f"'{feed.name}' AS feed", "true AS loaded"
        )
        for feed in FEEDS
    )
    dead_letters_df = read_table(DEAD_LETTERS).selectExpr(
        "file_id", "feed", "false AS loaded"
    )
    return (
        reduce(DataFrame.unionByName, loaded_dfs, dead_letters_df)
        .groupBy("file_id", "feed")
        .agg(
            F.expr("count_if(loaded) AS loaded_lines"),
            F.expr("count_if(NOT loaded) AS bad_lines"),
        )
    )
