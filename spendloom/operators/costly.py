"""Helpers for CPU-bound transformations, such as parsing, that cost far more than the scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter that references
    it. Spark cannot inline generator output, so the expression is wrapped in ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def repartition_if_few_splits(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance a scanned DataFrame by its unique key if it has fewer file splits than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance", *keys) if df.rdd.getNumPartitions() < cores else df
