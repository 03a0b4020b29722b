"""Market-day aggregations shared by the store-visit models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_market_days(visits: DataFrame) -> DataFrame:
    """Sum ``visits`` per market and observed day. Missing days are unknown, not zero."""
    return (
        visits.dropna(subset=["dma_code", "date_day", "attributed_visits"])
        .groupBy("dma_code", "date_day")
        .agg(F.sum("attributed_visits").alias("visits"))
    )


def market_days_with_region(visits: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Add ``region`` to the output of :func:`aggregate_market_days`, dropping unmapped markets.

    Aggregating first prevents high-volume markets from skewing the join.
    """
    return aggregate_market_days(visits).join(
        dma_region_map.select("dma_code", "region"), "dma_code"
    )
