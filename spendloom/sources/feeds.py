"""Feed definitions, and validation and parsing of landed lines (one row per extract file line)."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.operators.costly import repartition_if_few_splits
from spendloom.operators.joins import lookup_join
from spendloom.sources import csv_lines, json_lines, schemas


@dataclass(frozen=True)
class Feed:
    """A source feed: its name in landed lines, raw table, file format and record schema."""

    name: str
    table: str
    file_format: str
    record: StructType

    @property
    def is_nested(self) -> bool:
        return self.file_format == "json"


META = Feed("meta", "meta_ads_daily", "csv", schemas.META_ADS)
GOOGLE = Feed("google", "google_ads_daily", "json", schemas.GOOGLE_ADS_NESTED)
VISITS = Feed("visits", "store_visits", "csv", schemas.STORE_VISITS)
METADATA = Feed("metadata", "campaign_metadata", "csv", schemas.CAMPAIGN_METADATA)
FEEDS = (META, GOOGLE, VISITS, METADATA)

LINE_KEY = ["file_id", "line_no"]
BAD_LINE_COLUMNS = (*LINE_KEY, "feed", "file_name", "reason", "line_text")
FILE_REPORT_SCHEMA = (
    "feed STRING, file_id LONG, file_name STRING, bad_lines LONG, first_bad_line LONG"
)


def find_bad_lines(lines: DataFrame, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
    """Return every malformed line with its source location and reason ('structure' or 'value')."""
    validated_dfs = (
        _get_line_parser(feed).with_reason(_filter_data_lines(lines, feed), feed.record)
        for feed in feeds
    )
    bad_lines = reduce(DataFrame.unionByName, validated_dfs).where("reason IS NOT NULL")
    return bad_lines.selectExpr(*BAD_LINE_COLUMNS)


def summarize_bad_files(bad_lines: DataFrame) -> DataFrame:
    """Return the bad line count and first bad line number for each affected file."""
    return bad_lines.groupBy("feed", "file_id").agg(
        F.expr("min(file_name) AS file_name"),
        F.expr("count(*) AS bad_lines"),
        F.expr("min(line_no) AS first_bad_line"),
    )


def parse_valid_files(
    lines: DataFrame, feed: Feed, rejected_files: DataFrame
) -> DataFrame:
    """Parse the feed into typed records with line keys, skipping the materialized ``rejected_files``."""
    rejection_flags = rejected_files.selectExpr("file_id", "true AS is_rejected")
    flagged_lines = lookup_join(
        _filter_data_lines(lines, feed), rejection_flags, "file_id"
    )
    return _records(flagged_lines.where("is_rejected IS NULL"), feed)


def parse_valid_lines(lines: DataFrame, feed: Feed, bad_lines: DataFrame) -> DataFrame:
    """Parse the feed into typed records with line keys, skipping ``bad_lines``.

    ``bad_lines`` must include all of the feed's malformed lines.
    """
    return _records(
        _filter_data_lines(lines, feed).join(bad_lines, LINE_KEY, "left_anti"), feed
    )


def _records(valid_lines: DataFrame, feed: Feed) -> DataFrame:
    records = _get_line_parser(feed).with_values(valid_lines, feed.record)
    return records.selectExpr(*LINE_KEY, *feed.record.names)


def _get_line_parser(feed: Feed) -> ModuleType:
    return json_lines if feed.is_nested else csv_lines


def _filter_data_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's lines, excluding empty lines and CSV headers."""
    feed_lines = lines.where(f"feed = '{feed.name}' AND line_text != ''")
    return repartition_if_few_splits(
        feed_lines if feed.is_nested else feed_lines.where("line_no != 1"), *LINE_KEY
    )
