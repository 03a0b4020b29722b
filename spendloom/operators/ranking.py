"""Latest-value, top-N and ranking operators that avoid shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.storage.scratch import checkpoint


def get_latest_value(df: DataFrame, key: str, value_col: str, at: str) -> DataFrame:
    """Return the latest ``at`` and its ``value_col`` for each key.

    Ties are broken by the greatest value, and nulls rank last.

    Values are heavily duplicated, so a hash aggregate first reduces the input to one row per key
    and value. Only those rows go through the sort aggregate that string comparison requires.
    """
    last_seen = df.groupBy(key, value_col).agg(F.max(at).alias(at))
    latest = last_seen.groupBy(key).agg(F.max(F.struct(at, value_col)).alias("_latest"))
    return latest.selectExpr(key, "_latest.*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a large group costs no more to
    shuffle than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``. Null keys are grouped like any other."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def add_global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    amount: str | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number as ``rank_col``. ``order_by`` must be a total ordering.

    If ``amount`` names an integer column, also adds ``running_<amount>`` (including the current
    row) and ``total_<amount>``. Rows are range-partitioned and numbered in parallel; only one
    count and one sum per partition are collected to compute the partition offsets.
    """
    range_partitioned = df.repartitionByRange(*order_by)
    checkpointed = checkpoint(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    amount_expr = F.col(amount) if amount else F.lit(0)
    partition_stats = sorted(
        checkpointed.groupBy("_slice").agg(F.count("*"), F.sum(amount_expr)).collect()
    )
    *row_offsets, _ = accumulate((stats[1] for stats in partition_stats), initial=0)
    *amount_offsets, total = accumulate(
        (stats[2] for stats in partition_stats), initial=0
    )
    offsets = pa.table(
        {
            "_slice": pa.array([stats[0] for stats in partition_stats], pa.int32()),
            "_rows_before": pa.array(row_offsets, pa.int64()),
            "_amount_before": pa.array(amount_offsets, pa.int64()),
        }
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {rank_col: F.col("_rows_before") + F.row_number().over(window)}
    if amount:
        new_cols[f"running_{amount}"] = F.col("_amount_before") + F.sum(amount).over(
            window
        )
        new_cols[f"total_{amount}"] = F.lit(total).cast("bigint")
    return (
        checkpointed.join(
            F.broadcast(df.sparkSession.createDataFrame(offsets)), "_slice"
        )
        .withColumns(new_cols)
        .drop(*offsets.column_names)
    )
