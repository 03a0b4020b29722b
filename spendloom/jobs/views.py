"""Expose every warehouse table, staging relation and report as a SQL view."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts
from spendloom.jobs.build import MARTS
from spendloom.plans.star import Star
from spendloom.sources.feeds import FEEDS
from spendloom.sources.seeds import SEED_KEYS
from spendloom.storage.sharing import create_or_replace_view
from spendloom.storage.warehouse import LAYERS, TableSet, Warehouse

STAGING_VIEWS = {
    "stg_meta_ads": lambda star: star.meta,
    "stg_google_ads": lambda star: star.google,
    "stg_store_visits": lambda star: star.visits,
    "stg_campaign_metadata": lambda star: star.campaigns,
}

REPORT_VIEWS = {
    "blended_cpa_by_brand_month": Star.blended_cpa,
    "top_wow_spend_growth": Star.top_spend_growth,
    "spend_vs_store_visits": Star.spend_vs_visits,
    "budget_overspend_flags": Star.budget_flags,
}

PUBLIC_RELATIONS = {
    "raw": [*(feed.table for feed in FEEDS), *SEED_KEYS],
    "staging": list(STAGING_VIEWS),
    "marts": [*(table.name for table in MARTS), *REPORT_VIEWS],
}

CONTROL_MEASURES = {
    "stg_meta_ads": "spend_usd",
    "stg_google_ads": "spend_usd",
    "stg_store_visits": "attributed_visits",
    "stg_campaign_metadata": "budget_usd",
    "blended_cpa_by_brand_month": "total_spend_usd",
    "top_wow_spend_growth": "this_week_spend_usd",
    "spend_vs_store_visits": "weekly_spend_usd",
    "budget_overspend_flags": "total_spend_usd",
}


def view_name(layer: str, relation: str) -> str:
    return f"{layer}_{relation}"


def register_views(stored: TableSet) -> None:
    """Register each relation of a built warehouse as a temporary view ``<layer>_<relation>``.

    A session exposes one warehouse at a time: these views replace those of any other warehouse.
    """
    for name, version in stored.versions.items():
        stored[name].createOrReplaceTempView(view_name(version.layer, name))
    star = Star(stored)
    for layer, views in (("staging", STAGING_VIEWS), ("marts", REPORT_VIEWS)):
        for name, build_view in views.items():
            build_view(star).createOrReplaceTempView(view_name(layer, name))


def share(warehouse: Warehouse, prefix: str = "") -> None:
    """Create a persistent view ``<prefix><layer>.<relation>`` per relation of a built warehouse.

    Dashboards and other catalog clients can then query them without this library. Staging and
    report views are defined in Spark SQL over the table views, which track the latest release.
    """
    warehouse.share(prefix)
    schemas = {layer: f"`{prefix}{layer}`" for layer in PUBLIC_RELATIONS}
    for layer, names in (("staging", STAGING_VIEWS), ("marts", REPORT_VIEWS)):
        for name in names:
            query = (
                (files(__package__) / "view_sql" / f"{name}.sql")
                .read_text()
                .format(**schemas)
            )
            create_or_replace_view(warehouse.spark, prefix + layer, name, query)


@contextmanager
def trial_prefix(spark: SparkSession) -> Iterator[str]:
    """Yield a unique schema prefix for :func:`share` and drop its schemas on exit."""
    prefix = f"trial_{uuid.uuid4().hex[:12]}_"
    try:
        yield prefix
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP SCHEMA IF EXISTS {prefix}{layer} CASCADE")


def count_public_relation_rows(spark: SparkSession) -> DataFrame:
    """Count the rows of every public relation by querying its registered view."""
    counts = (
        spark.table(view_name(layer, relation)).selectExpr(
            f"'{layer}' AS layer", f"'{relation}' AS relation", "count(*) AS row_count"
        )
        for layer, relations in PUBLIC_RELATIONS.items()
        for relation in relations
    )
    return reduce(DataFrame.unionByName, counts)


def compute_view_control_totals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Query each staging and report view in the catalog for its row count and control total."""
    totals = (
        spark.table(
            f"`{prefix}{'staging' if name in STAGING_VIEWS else 'marts'}`.{name}"
        ).select(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            sum_amounts(f"double({measure})").alias("total"),
        )
        for name, measure in CONTROL_MEASURES.items()
    )
    return reduce(DataFrame.unionByName, totals)
