"""Read and write landing folder extracts: CSV with a header, or nested newline-delimited JSON.

An extract is ``<landing>/<table>.csv`` or ``<landing>/<table>.json``, either one file or a
folder of files. Both are read in parallel, though each gzipped file is read by a single task.
"""

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources import csv_files, json_lines
from spendloom.sources.feeds import Feed
from spendloom.sources.schemas import nest_google
from spendloom.sources.values import JSON_EXTRACT_PATTERNS

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def extract_path(landing: str, feed: Feed) -> str:
    return f"{landing}/{feed.table}.{feed.file_format}"


def read_extract(spark: SparkSession, landing: str, feed: Feed) -> DataFrame:
    """Read the feed's records without flattening JSON. Fail on any malformed record."""
    path = extract_path(landing, feed)
    if not feed.is_nested:
        return csv_files.read_csv(spark, path, feed.record)
    lines = spark.read.text(path).selectExpr(
        "value AS line_text", "_metadata.file_path"
    )
    non_empty_lines = lines.where("line_text != ''")
    validated = json_lines.with_reason(
        non_empty_lines, feed.record, JSON_EXTRACT_PATTERNS
    )
    valid_lines = csv_files.fail_on_malformed(validated)
    return json_lines.with_values(valid_lines, feed.record).selectExpr(
        *feed.record.names
    )


def write_extract(
    df: DataFrame,
    landing: str,
    feed: Feed,
    rows_per_file: int = 10**6,
    compression: str = "gzip",
) -> None:
    """Export a raw table in its feed's file format, e.g. to seed another warehouse.

    All values round-trip, except that empty strings in CSV become null. Uncompressed text is many
    times the table's size, so files are gzipped by default; set ``compression`` to "none" to
    disable this. Gzip is not splittable, so read parallelism then depends on ``rows_per_file``.
    """
    if feed.is_nested:
        writer = nest_google(df).write.options(**_JSON_TIMESTAMP_OPTIONS)
    else:
        export_df = df.selectExpr(*feed.record.names).withColumnRenamed(
            "report_date", "date"
        )
        writer = export_df.write.options(**csv_files.CSV_OPTIONS)
    writer = writer.options(maxRecordsPerFile=rows_per_file, compression=compression)
    writer.save(extract_path(landing, feed), feed.file_format)
