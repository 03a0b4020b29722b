"""Incrementally maintain the table of canonical campaign names without rescanning history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.ranking import get_latest_value
from spendloom.plans.staging import get_reported_names
from spendloom.sources.deliveries import Deliveries, get_pending_deliveries
from spendloom.sources.tables import Tables
from spendloom.storage.layout import Table
from spendloom.storage.warehouse import Release, Warehouse

CAMPAIGN_NAMES = Table("marts", "campaign_names", cluster_by=("campaign_id",))


def initialize_campaign_names(warehouse: Warehouse, raw: Tables) -> Release:
    """Publish each campaign's latest name and its report date from the Meta and Google extracts."""
    reported_names = get_reported_names(
        raw["meta_ads_daily"], raw["google_ads_daily"]
    ).dropna()
    latest_names = get_latest_value(
        reported_names, "campaign_id", "campaign_name", at="report_date"
    ).selectExpr(
        "campaign_id",
        "report_date AS name_date",
        "date(NULL) AS landed_on",
        "campaign_name",
        "campaign_name AS starting_name",
    )
    run = warehouse.start_run()
    with run.step("start names"):
        run.store(CAMPAIGN_NAMES, latest_names)
    return run.publish()


def upsert_campaign_names(warehouse: Warehouse, deliveries: Deliveries) -> Release:
    """Upsert campaign names from deliveries that are new or have changed since they were applied.

    An incoming name replaces the stored one if its date is the same or later. Applying deliveries
    in order is equivalent to taking the maximum (date, delivery, name), so a backlog can be merged
    in a single pass.
    """
    live = warehouse.live()
    applied_receipts = live.version(CAMPAIGN_NAMES.name).notes
    incoming_receipts = deliveries.receipts()
    pending_keys = get_pending_deliveries(incoming_receipts, applied_receipts)
    if not pending_keys:
        return live
    pending = deliveries.only(pending_keys)
    incoming_names = (
        get_reported_names(pending.meta, pending.google, keep=["landed_on"])
        .dropna()
        .withColumnRenamed("report_date", "name_date")
    )
    merged_names = (
        live[CAMPAIGN_NAMES.name]
        .unionByName(incoming_names, allowMissingColumns=True)
        .groupBy("campaign_id")
        .agg(
            F.expr("max(struct(name_date, landed_on, campaign_name)) AS latest"),
            F.expr("max(starting_name) AS starting_name"),
        )
        .selectExpr("campaign_id", "latest.*", "starting_name")
    )
    run = warehouse.start_run()
    with run.step("merge names"):
        run.store(
            CAMPAIGN_NAMES, merged_names, **(applied_receipts | incoming_receipts)
        )
    return run.publish()


def get_name_changes(names: DataFrame) -> DataFrame:
    """Label each stored name as 'added', 'renamed' or 'unchanged' since the initial load."""
    return names.selectExpr(
        "campaign_id",
        "campaign_name",
        "name_date",
        """CASE campaign_name = starting_name
           WHEN true THEN 'unchanged' WHEN false THEN 'renamed' ELSE 'added' END AS name_status""",
    )
