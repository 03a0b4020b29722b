"""Daily time series operators.

Each expects at most one row per key and date, so callers should aggregate first. This bounds each
window partition by the number of dates, regardless of skew in the source data.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge overlapping or adjacent date intervals for each key, summing ``sum_cols``.

    Interval bounds are inclusive.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    interval_id = F.count_if("_after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_after_gap", F.datediff(start, prev_max_end) > 1)
        .withColumn("_stretch", interval_id)
        .groupBy(*keys, "_stretch")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(c).alias(c) for c in sum_cols),
        )
        .drop("_stretch")
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], date_col: str, max_age: int | None = None
) -> DataFrame:
    """Forward-fill each row daily until the next row for its key, adding ``as_of`` and ``age``.

    A row is filled at most ``max_age`` days past its own date. Without that limit, the last row
    for a key is not filled. An equi-join on ``as_of`` then acts as an as-of join.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    fill_days = F.coalesce(
        F.least(F.datediff(next_date, date_col) - 1, F.lit(max_age)), F.lit(0)
    )
    return (
        df.withColumn("_last_age", fill_days)
        .selectExpr(*df.columns, "explode(sequence(0, _last_age)) AS age")
        .selectExpr("*", f"date_add({date_col}, age) AS as_of")
    )


def add_decayed_sum(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    amount_col: str,
    decay: float,
    max_pause: int,
) -> DataFrame:
    """Add ``decayed_<amount_col>``, a running sum per key with daily decay factor ``decay``.

    The sum resets after more than ``max_pause`` consecutive dates without a row.

    Rescaling amounts to a common origin turns the recurrence into a running sum. To prevent
    overflow, the origin advances in blocks over which an amount decays by a factor of 1e-100.
    Contributions from before the previous block are negligible at double precision.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_days = max(1, int(-100 / math.log10(decay)))
    key_window = Window.partitionBy(*keys).orderBy(date_col)
    segment_window = Window.partitionBy(*keys, "_stretch")
    block_window = Window.partitionBy(*keys, "_stretch", "_block").orderBy(date_col)
    scaled = F.expr(f"{amount_col} / _scale")
    return (
        df.withColumn(
            "_restart",
            F.datediff(date_col, F.lag(date_col).over(key_window)) > max_pause + 1,
        )
        .withColumn("_stretch", F.count_if("_restart").over(key_window))
        .selectExpr(
            "*",
            f"floor(unix_date({date_col}) / {block_days}) AS _block",
            f"power({decay}D, pmod(unix_date({date_col}), {block_days})) AS _scale",
        )
        .withColumns(
            {
                "_this_block": F.sum(scaled).over(block_window),
                "_last_block": F.sum(scaled).over(
                    segment_window.orderBy("_block").rangeBetween(-1, -1)
                ),
            }
        )
        .selectExpr(
            *df.columns,
            f"_scale * (_this_block + {decay**block_days}D * zeroifnull(_last_block))"
            f" AS decayed_{amount_col}",
        )
    )
