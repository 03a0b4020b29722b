"""Publish valid rows and quarantine invalid ones instead of failing the whole run."""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.jobs.build import AD_FACT, CAMPAIGN_DIM, WIDE_MART, store_wide_table
from spendloom.operators.joins import lookup_join, salted_lookup_join
from spendloom.operators.ranking import first_per_group
from spendloom.plans import staging
from spendloom.plans.marts import FACT_GRAIN, build_campaign_dimension
from spendloom.plans.star import Star
from spendloom.quality.checks import build_check_report, enforce_checks
from spendloom.sources.tables import Tables
from spendloom.storage.concurrency import run_concurrently
from spendloom.storage.layout import Table
from spendloom.storage.scratch import scratch_table
from spendloom.storage.warehouse import Release, Run, Warehouse

QUARANTINED_FACT = Table("quarantine", "held_fact_rows")
QUARANTINED_DIMENSION = Table("quarantine", "held_dimension_rows")
READMITTED_FACT = Table("quarantine", "readmitted_fact_rows")
ADVERTISED_NAMES = Table("quarantine", "advertised_names")

_FACT_QUARANTINE_REASON_SQL = """CASE
    WHEN date_day IS NULL OR campaign_id IS NULL THEN 'null_key'
    WHEN listings IS NULL THEN 'unknown_campaign'
    WHEN listings > 1 THEN 'ambiguous_campaign'
    WHEN spend_usd < 0 THEN 'negative_spend' END"""

_DIMENSION_QUARANTINE_REASON_SQL = """CASE
    WHEN campaign_id IS NULL THEN 'null_key'
    WHEN listings > 1 THEN 'ambiguous_campaign' END"""


def publish_valid_rows(warehouse: Warehouse, raw: Tables) -> Run:
    """Publish an ad fact and dimension that pass all six checks, along with the quarantined rows.

    If the live release has a wide table, it is rebuilt to match. Raises ``QualityError`` and
    publishes nothing if the remaining rows still fail a check.
    """
    star = Star(raw, rebuild=True)
    listing_counts = star.campaigns.groupBy("campaign_id").agg(
        F.expr("count(*) AS listings")
    )
    fact_with_counts = star.ad_fact.join(listing_counts, "campaign_id", "left")
    run = warehouse.start_run()

    def split_and_store(
        df: DataFrame,
        columns: list[str],
        reason_sql: str,
        valid_table: Table,
        quarantine_table: Table,
    ) -> None:
        classified_rows = scratch_table(
            df.selectExpr(*columns, f"{reason_sql} AS reason")
        )
        run.store(quarantine_table, classified_rows.where("reason IS NOT NULL"))
        run.store(valid_table, classified_rows.where("reason IS NULL").drop("reason"))

    def split_dimension() -> None:
        # Also store names of campaigns with no metadata, in case a later correction adds them.
        run.store(ADVERTISED_NAMES, star.names)
        dimension = build_campaign_dimension(star.campaigns, run[ADVERTISED_NAMES.name])
        dimension_with_counts = salted_lookup_join(
            dimension, listing_counts, "campaign_id"
        )
        split_and_store(
            dimension_with_counts,
            dimension.columns,
            _DIMENSION_QUARANTINE_REASON_SQL,
            CAMPAIGN_DIM,
            QUARANTINED_DIMENSION,
        )

    split_fact = partial(
        split_and_store,
        fact_with_counts,
        star.ad_fact.columns,
        _FACT_QUARANTINE_REASON_SQL,
        AD_FACT,
        QUARANTINED_FACT,
    )
    with run.step("sift"):
        run_concurrently(run.spark, [split_fact, split_dimension])
        run.store(
            READMITTED_FACT, run[QUARANTINED_FACT.name].select(*FACT_GRAIN).limit(0)
        )
    _validate_and_publish(run, raw)
    return run


def readmit_corrected_rows(
    warehouse: Warehouse, sheets: DataFrame, raw: Tables
) -> Release:
    """Apply new campaign sheets to the output of :func:`publish_valid_rows` and readmit fixed rows.

    Each campaign's last row in ``sheets``, ordered by ``file_id`` and ``line_no``, replaces all its
    dimension rows. Its quarantined fact rows are revalidated, and those that pass are published
    and recorded in ``readmitted_fact_rows``. ``raw`` is read only by the staging duplicate check.
    If the sheets change nothing, nothing is published.
    """
    live, key = warehouse.live(), "campaign_id"
    latest_first = [F.desc("file_id"), F.desc("line_no")]
    latest_rows = first_per_group(sheets.dropna(subset=key), [key], latest_first)
    corrections = scratch_table(
        build_campaign_dimension(
            staging.campaign_metadata(latest_rows), live[ADVERTISED_NAMES.name]
        )
    )
    if corrections.subtract(live[CAMPAIGN_DIM.name]).isEmpty():
        return live
    corrected_keys = corrections.selectExpr(key, "1 AS listings")

    def flag_corrected_rows(table: Table) -> DataFrame:
        return lookup_join(live[table.name], corrected_keys, key)

    def get_uncorrected_rows(table: Table) -> DataFrame:
        return flag_corrected_rows(table).where("listings IS NULL").drop("listings")

    fact = live[AD_FACT.name]
    run = warehouse.start_run()
    with run.step("readmit"):
        run.store(
            CAMPAIGN_DIM, get_uncorrected_rows(CAMPAIGN_DIM).unionByName(corrections)
        )
        run.store(QUARANTINED_DIMENSION, get_uncorrected_rows(QUARANTINED_DIMENSION))
        classified_rows = scratch_table(
            flag_corrected_rows(QUARANTINED_FACT)
            .withColumn(
                "reason",
                F.expr(f"if(listings = 1, {_FACT_QUARANTINE_REASON_SQL}, reason)"),
            )
            .select(*live[QUARANTINED_FACT.name].columns)
        )
        readmitted_rows = classified_rows.where("reason IS NULL").drop("reason")
        run.store(QUARANTINED_FACT, classified_rows.where("reason IS NOT NULL"))
        run.store(
            READMITTED_FACT,
            live[READMITTED_FACT.name].union(readmitted_rows.select(*FACT_GRAIN)),
        )
        run.store(AD_FACT, fact.unionByName(readmitted_rows, allowMissingColumns=True))
    return _validate_and_publish(run, raw)


def _validate_and_publish(run: Run, raw: Tables) -> Release:
    with run.step("test"):
        enforce_checks(build_check_report(Star(ChainMap(run, raw))).collect())
    if WIDE_MART.name in run.warehouse.live():
        store_wide_table(run)
    return run.publish()


def get_fact_outcomes(tables: Tables) -> DataFrame:
    """Return every fact row with its ``outcome``: 'published' or its quarantine reason."""
    columns = (*FACT_GRAIN, "spend_usd")
    published_rows = tables[AD_FACT.name].selectExpr(*columns, "'published' AS outcome")
    return published_rows.unionByName(
        tables[QUARANTINED_FACT.name].selectExpr(*columns, "reason AS outcome")
    )


def build_readmission_report(tables: Tables) -> DataFrame:
    """Extend :func:`get_fact_outcomes` with a readmitted flag and campaign region and budget."""
    readmitted_keys = tables[READMITTED_FACT.name].selectExpr("*", "true AS readmitted")
    campaign_attributes = tables[CAMPAIGN_DIM.name].select(
        "campaign_id", "region", "budget_usd"
    )
    return (
        get_fact_outcomes(tables)
        .join(readmitted_keys, list(FACT_GRAIN), "left")
        .join(campaign_attributes, "campaign_id", "left")
        .fillna({"readmitted": False})
        .select(
            *FACT_GRAIN, "spend_usd", "outcome", "readmitted", "region", "budget_usd"
        )
    )
