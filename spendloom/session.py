"""Spark session setup for the CLI, with defaults that user configuration can override.

Results do not depend on these settings, so the library also works with an existing session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and batches repeat the same stages; the default of 100 would keep recompiling them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site costs milliseconds for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Fail on overflows and invalid casts instead of silently producing wrong results.
    "spark.sql.ansi.enabled": "true",
    # Splitting skewed join partitions is worth an extra downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("spendloom").config(
        map=STARTUP_CONF | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_conf_if_missing(spark, DEFAULT_CONF | get_local_shuffle_conf(spark))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_local_shuffle_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for one shuffle partition per core in local mode, else an empty dict."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        {"spark.sql.shuffle.partitions": str(num_cores)}
        if is_single_machine(spark)
        else {}
    )


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = _set_conf_if_missing(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_conf_if_missing(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
