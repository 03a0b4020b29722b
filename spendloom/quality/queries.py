"""Entry points for data quality checks and audits on a warehouse or a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans.marts import build_delivery_fact
from spendloom.plans.star import Star
from spendloom.quality import (
    checks,
    copies,
    coverage,
    profiles,
    reconciliation,
    sheet,
    volumes,
)
from spendloom.sources.tables import open_tables


def data_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Report violations for each of the six standard checks."""
    return checks.build_check_report(Star.open(spark, folder))


def row_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each daily table's row counts with the average of the previous seven days."""
    return volumes.row_count_anomalies(open_tables(spark, folder))


def missing_visit_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges with no visit measurements for each market."""
    return volumes.missing_visit_days(Star.open(spark, folder).visits)


def campaign_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find campaigns with missing metadata, duplicate metadata or no activity."""
    star = Star.open(spark, folder)
    return coverage.find_campaign_gaps(star.ad_days, star.campaigns)


def sheet_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find attributes that conflict across a campaign's duplicate metadata rows."""
    return sheet.find_attribute_conflicts(Star.open(spark, folder).campaigns)


def sheet_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find variants of brand, product line and region labels, with their most common spelling."""
    return sheet.find_label_variants(Star.open(spark, folder).campaigns)


def regional_spend_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the weekly spend excluded from the store-visit comparison, by reason."""
    star = Star.open(spark, folder)
    return sheet.compute_regional_coverage(
        star.wide_by("region", "week_start"), star.visit_fact
    )


def market_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the store-visit feed against the crosswalk for each market."""
    star = Star.open(spark, folder)
    return coverage.audit_markets(star.visits, star.tables["dma_region_map"])


def google_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate campaign-days, with conflict flags and the cost dropped in staging."""
    return copies.find_google_duplicates(open_tables(spark, folder)["google_ads_daily"])


def meta_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find ad rows that are duplicated at the export's grain and counted more than once."""
    return copies.find_meta_duplicates(open_tables(spark, folder)["meta_ads_daily"])


def spend_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and spend across layers, from the raw tables to the wide table."""
    return reconciliation.reconcile_spend_by_layer(Star.open(spark, folder))


def restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure restatements by platform and age to help size the lookback window."""
    tables = open_tables(spark, folder)
    delivery_fact = build_delivery_fact(
        tables["meta_ads_deliveries"],
        tables["google_ads_deliveries"],
        tables["fx_rates"],
    )
    return reconciliation.restatement_impact(Star(tables).ad_days, delivery_fact)


def json_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields and types in the landed JSON, flagging fields declared in the schema."""
    return profiles.detect_json_schema_drift(
        open_tables(spark, folder)["landing_lines"]
    )
