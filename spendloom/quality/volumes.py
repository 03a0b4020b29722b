"""Volume and completeness audits for the daily exports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.timelines import forward_fill
from spendloom.quality.checks import Check, QualityError
from spendloom.sources.tables import Tables

DAILY_TABLES = ("meta_ads_daily", "google_ads_daily", "store_visits")


def row_count_anomalies(
    tables: Tables, table_names: Sequence[str] = DAILY_TABLES, baseline_days: int = 7
) -> DataFrame:
    """Compare each raw table's daily row count with the mean of the previous ``baseline_days``.

    ``status`` is 'low' below 0.5x the baseline and 'high' above 1.5x. Dates with no rows within a
    table's date range count as 0, so missing exports are detected.
    """
    dates = (
        tables[name].selectExpr(f"'{name}' AS table_name", "report_date")
        for name in table_names
    )
    counts = (
        reduce(DataFrame.unionByName, dates)
        .groupBy("table_name", "report_date")
        .count()
    )
    window = (
        Window.partitionBy("table_name")
        .orderBy("date_day")
        .rowsBetween(-baseline_days, -1)
    )
    has_full_baseline = F.count("*").over(window) == baseline_days
    return (
        forward_fill(
            counts.where("report_date IS NOT NULL"), ["table_name"], "report_date"
        )
        .selectExpr(
            "table_name", "as_of AS date_day", "if(age = 0, count, 0) AS row_count"
        )
        .withColumn(
            "rows_before", F.when(has_full_baseline, F.sum("row_count").over(window))
        )
        .selectExpr(
            "table_name",
            "date_day",
            "row_count",
            f"rows_before / {baseline_days} AS baseline",
            f"""CASE WHEN rows_before IS NULL THEN 'no_baseline'
                     WHEN 2 * {baseline_days} * row_count < rows_before THEN 'low'
                     WHEN 2 * {baseline_days} * row_count > 3 * rows_before THEN 'high'
                     ELSE 'ok' END AS status""",
        )
    )


def _get_latest_day_anomalies(anomalies: DataFrame) -> DataFrame:
    return (
        anomalies.groupBy("table_name")
        .agg(
            F.expr("max(date_day) AS date_day"),
            F.expr("max_by(status, date_day) AS status"),
        )
        .where("status IN ('low', 'high')")
    )


# Optional seventh check that makes the quality gate reject a truncated or duplicated export.
DAILY_VOLUME_CHECK = Check(
    7,
    "daily_volume",
    lambda star: _get_latest_day_anomalies(row_count_anomalies(star.tables)),
    "count(*)",
)


def enforce_latest_volumes(anomalies: DataFrame) -> None:
    """Raise :class:`QualityError` if any table's row count is low or high on its latest date."""
    failures = _get_latest_day_anomalies(anomalies).collect()
    if failures:
        raise QualityError(
            sorted(f"{name} is {status} on {day}" for name, day, status in failures)
        )


def missing_visit_days(visits: DataFrame) -> DataFrame:
    """Find each market's missing date ranges between its first measurement and the feed's last day.

    Zero visits counts as a measurement. ``ongoing`` flags a gap that extends to the last day.
    """
    measured_days = visits.where(
        "dma_code IS NOT NULL AND date_day IS NOT NULL AND attributed_visits IS NOT NULL"
    ).select("dma_code", "date_day")
    next_measured_day = F.lead("date_day").over(
        Window.partitionBy("dma_code").orderBy("date_day")
    )
    return (
        measured_days.distinct()
        .withColumn("resumed", next_measured_day)
        .withColumn("last_day", measured_days.agg(F.max("date_day")).scalar())
        .selectExpr("*", "nvl(date_sub(resumed, 1), last_day) AS gap_end")
        .where("gap_end > date_day")
        .selectExpr(
            "dma_code",
            "date_add(date_day, 1) AS gap_start",
            "gap_end",
            "bigint(datediff(gap_end, date_day)) AS missing_days",
            "resumed IS NULL AS ongoing",
        )
    )
