"""Persistent catalog views over stored tables, for clients that do not use this library."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.storage.layout import date_partition_conf


def create_view_over_path(schema: str, name: str, df: DataFrame, path: str) -> None:
    """Create or replace the view ``<schema>.<name>`` over ``path``, with the columns of ``df``."""
    # An empty date-partitioned table has no files from which Spark could infer the schema.
    has_files = bool(df.inputFiles())
    columns = ", ".join(
        f"CAST({column if has_files else 'NULL'} AS {dtype}) AS {column}"
        for column, dtype in df.dtypes
    )
    source = f"FROM parquet.`{path}`" if has_files else "WHERE false"
    create_or_replace_view(df.sparkSession, schema, name, f"SELECT {columns} {source}")


def create_or_replace_view(
    spark: SparkSession, schema: str, name: str, query: str
) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    with date_partition_conf(spark):
        spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.{name} AS {query}")
