"""Additive ad measures and their aggregate functions.

Only additive measures are stored. Derived metrics such as cost per acquisition and click-through
rate are always a ratio of two totals, never an average of ratios.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts, sum_dollars

_MEASURE_AGGREGATORS = {
    "impressions": F.sum,
    "clicks": F.sum,
    "spend_usd": sum_dollars,
    "conversions": sum_amounts,
    "conversion_value_usd": sum_amounts,
}

MEASURES = tuple(_MEASURE_AGGREGATORS)


def sum_measures(*measures: str, prefix: str = "") -> list[Column]:
    """Sum each measure exactly, aliased as ``prefix + measure``; null if all values are null."""
    return [
        _MEASURE_AGGREGATORS[measure](measure).alias(prefix + measure)
        for measure in measures
    ]
