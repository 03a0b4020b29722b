"""Allocate integer amounts in proportion to weights while preserving totals exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def apportion(
    df: DataFrame, keys: Sequence[str], amount: str, weight: str, tie_break: str
) -> DataFrame:
    """Add a ``share`` column that splits each key's ``amount`` by the largest-remainder method.

    Each key must have one row per recipient, all with the same integer ``amount`` and each with a
    positive integer ``weight``. Shares have the same sign as the amount and sum to it exactly.
    Ties between remainders are broken by ``tie_break`` in ascending order.
    """
    key_window = Window.partitionBy(*keys)
    numerator = f"CAST(abs({amount}) AS DECIMAL(19, 0)) * {weight}"
    remainder_rank = F.row_number().over(
        key_window.orderBy(F.desc("_remainder"), tie_break)
    )
    return (
        df.withColumn("_weights", F.sum(weight).over(key_window))
        .selectExpr(
            "*",
            f"{numerator} DIV _weights AS _floor",
            f"{numerator} % _weights AS _remainder",
        )
        .withColumns(
            {"_place": remainder_rank, "_given": F.sum("_floor").over(key_window)}
        )
        .selectExpr(
            *df.columns,
            f"if({amount} < 0, -1, 1) * (_floor + int(_place <= abs({amount}) - _given)) AS share",
        )
    )
