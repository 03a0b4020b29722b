"""Strict CSV reader that processes each file's input splits in parallel.

Spark's reader accepts invalid numbers such as ``12f``, and only supports quoted line breaks by
reading each file in a single task. This module validates every line first. If all are valid
records, Spark's reader parses them. Otherwise multiline records are reassembled by quote parity:
a line continues a record if an odd number of quotes precedes it in its file.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.sources import csv_lines
from spendloom.sources.values import CSV_EXTRACT_PATTERNS
from spendloom.storage.scratch import scratch_table

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Without a limit, two stray quotes would merge all lines between them into one record.
MAX_RECORD_LINES = 100_000


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header, mapping columns by position. Fail on any malformed record."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    if _each_line_is_a_record(lines, schema):
        return (
            spark.read.schema(schema).options(**CSV_OPTIONS).csv(path, mode="FAILFAST")
        )
    records = _strip_trailing_cr(_records(lines)).where(
        "line_no > 1 AND line_text != ''"
    )
    validated = csv_lines.with_reason(records, schema, CSV_EXTRACT_PATTERNS)
    return csv_lines.with_values(fail_on_malformed(validated), schema).selectExpr(
        *schema.names
    )


def fail_on_malformed(validated: DataFrame) -> DataFrame:
    """Add a lazily evaluated assertion that fails the job on any record with a non-null ``reason``."""
    message_expr = (
        "'Malformed record (' || reason || ') in ' || file_path || ': ' || line_text"
    )
    return validated.where(f"assert_true(reason IS NULL, {message_expr}) IS NULL")


def _strip_trailing_cr(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "line_text",
        F.expr(
            r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
        ),
    )


def _each_line_is_a_record(lines: DataFrame, schema: StructType) -> bool:
    """Return whether every file has a non-blank header, valid data lines and no embedded CRs."""
    suspect_splits = (
        csv_lines.with_reason(_strip_trailing_cr(lines), schema, CSV_EXTRACT_PATTERNS)
        .groupBy("file_path", "split")
        .agg(
            F.expr("if(split = 0, min(position), -1) AS header"),
            F.expr(
                "max(if(reason IS NOT NULL AND line_text != '', position, NULL)) AS last_bad"
            ),
            F.expr("min(position) FILTER (WHERE trim(line_text) = '') AS first_blank"),
            F.expr(r"any(contains(line_text, '\r')) AS has_inner_end"),
        )
        .where("last_bad > header OR first_blank = header OR has_inner_end")
    )
    return suspect_splits.isEmpty()


def _records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records with ``file_path``, starting ``line_no`` and full ``line_text``."""
    numbered_lines = _with_line_numbers(lines)
    record_key = ("file_path", F.expr("odd_before DIV 2"))
    unclosed_quote = (
        numbered_lines.where("is_odd")
        .groupBy(*record_key)
        .agg(
            F.expr("min(line_no) AS line_no"),
            F.expr("max(line_no) - min(line_no) AS further"),
        )
        .where(f"further NOT BETWEEN 1 AND {MAX_RECORD_LINES}")
        .first()
    )
    if unclosed_quote:
        raise ValueError(
            f"Unclosed quote in {unclosed_quote.file_path}, from line {unclosed_quote.line_no}"
        )
    is_multiline = F.expr("is_odd OR odd_before % 2 = 1")
    sorted_lines = F.expr(
        "sort_array(collect_list(struct(line_no, line_text))).line_text"
    )
    multiline_records = (
        numbered_lines.where(is_multiline)
        .groupBy(*record_key)
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("line_text"),
        )
    )
    columns = ("file_path", "line_no", "line_text")
    return (
        numbered_lines.where(~is_multiline)
        .select(*columns)
        .union(multiline_records.select(*columns))
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, a flag for an odd quote count, and the number of preceding flagged lines.

    Each task keeps running counts, which are then offset by the totals of the file's earlier
    splits. The lines are materialized once, and only one row per split is shuffled and broadcast.
    """
    counted_lines = scratch_table(_with_partition_counters(lines), compression="zstd")
    split_key = ["file_path", "split"]
    running_window = Window.partitionBy("file_path").orderBy("split")
    offsets = counted_lines.groupBy(*split_key).agg(
        (F.sum(F.count("*")).over(running_window) - F.max("lines_read")).alias(
            "line_shift"
        ),
        (F.sum(F.sum("odd")).over(running_window) - F.max("odd_read")).alias(
            "odd_shift"
        ),
    )
    return counted_lines.join(
        F.broadcast(scratch_table(offsets)), split_key
    ).selectExpr(
        "file_path",
        "line_text",
        "lines_read + line_shift AS line_no",
        "odd = 1 AS is_odd",
        "odd_read + odd_shift - odd AS odd_before",
    )


def _with_partition_counters(lines: DataFrame) -> DataFrame:
    """Add quote parity (``odd``) and per-partition running counts ``lines_read`` and ``odd_read``."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lines_read = odd_read = [0]
        for batch in filter(len, batches):
            lines_read = lines_read[-1] + np.arange(1, len(batch) + 1, dtype=np.int64)
            odd_read = odd_read[-1] + np.cumsum(batch["odd"].to_numpy(), dtype=np.int64)
            batch = batch.append_column("lines_read", pa.array(lines_read))
            yield batch.append_column("odd_read", pa.array(odd_read))

    parity_expr = """regexp_count(line_text, '"') % 2 AS odd"""
    flagged_lines = lines.selectExpr("file_path", "split", "line_text", parity_expr)
    output_schema = (
        StructType([*flagged_lines.schema])
        .add("lines_read", "long")
        .add("odd_read", "long")
    )
    return flagged_lines.mapInArrow(add_running_counts, output_schema)
