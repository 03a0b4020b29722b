"""Job entry points that read raw tables from a folder and return the data they wrote.

``root`` is the path of the target warehouse. If it is omitted, the job writes to a temporary
warehouse that lasts until the application ends.
"""

from contextlib import nullcontext
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import (
    build,
    incremental,
    load,
    names,
    quarantine,
    restatements,
    runs,
    views,
)
from spendloom.plans.star import Star
from spendloom.sources import feeds
from spendloom.sources.deliveries import Deliveries, landed_on
from spendloom.sources.tables import open_tables
from spendloom.storage.layout import date_partition_conf
from spendloom.storage.scratch import create_scratch_folder
from spendloom.storage.warehouse import Warehouse


def _get_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or create_scratch_folder(spark, "warehouse"))


def _load_feed(
    spark: SparkSession, folder: str, root: str | None, feed: feeds.Feed
) -> DataFrame:
    """Load one feed's raw table in source file order; only full runs partition it by day."""
    run = _get_warehouse(spark, root).start_run()
    with run.step("load"):
        load.load_lines(
            run, open_tables(spark, folder)["landing_lines"], [feed], by_day=False
        )
    return run.publish()[feed.table]


def load_meta_csv(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the landed ad-level CSV files, skipping files with malformed lines."""
    return _load_feed(spark, folder, root, feeds.META)


def load_google_ndjson(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load and flatten the landed JSON files, skipping files with malformed lines."""
    return _load_feed(spark, folder, root, feeds.GOOGLE)


def load_store_visits_csv(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the landed store-visit CSV files, skipping files with malformed lines."""
    return _load_feed(spark, folder, root, feeds.VISITS)


def load_campaign_metadata_csv(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the landed campaign sheets, skipping files with malformed lines."""
    return _load_feed(spark, folder, root, feeds.METADATA)


def quarantine_bad_lines(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine every malformed landed line with its source and rejection reason."""
    run = _get_warehouse(spark, root).start_run()
    with run.step("quarantine"):
        load.quarantine_lines(run, open_tables(spark, folder)["landing_lines"])
    return run.publish()[load.BAD_LINES.name]


def build_marts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the four marts and return their daily row counts and control totals."""
    run = _get_warehouse(spark, root).start_run()
    build.build_marts(run, open_tables(spark, folder))
    run.publish()
    return build.daily_control_totals(run)


def daily_refresh(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load all landed files, rebuild the marts and return the wide table."""
    tables = open_tables(spark, folder)
    loader = partial(load.load_lines, lines=tables["landing_lines"])
    return runs.refresh(_get_warehouse(spark, root), loader, seeds=tables)[
        build.WIDE_MART.name
    ]


def quarantine_and_publish(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the valid fact and dimension rows and return every fact row's outcome."""
    run = quarantine.publish_valid_rows(
        _get_warehouse(spark, root), open_tables(spark, folder)
    )
    return quarantine.get_fact_outcomes(run)


def incremental_lookback_load(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge new deliveries into the ad fact table, building it first if it does not exist."""
    tables = open_tables(spark, folder)
    warehouse = _get_warehouse(spark, root)
    if build.AD_FACT.name not in warehouse.live():
        run = warehouse.start_run()
        with run.step("build"):
            fact = Star(tables).ad_fact.selectExpr("*", "date(NULL) AS landed_on")
            run.store(build.AD_FACT, fact)
        run.publish()
    release = incremental.apply_deliveries(
        warehouse, Deliveries.of(tables), tables["fx_rates"]
    )
    return release[build.AD_FACT.name]


def merge_campaign_names(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge new deliveries into the campaign names table, initializing it if it does not exist."""
    tables = open_tables(spark, folder)
    warehouse = _get_warehouse(spark, root)
    if names.CAMPAIGN_NAMES.name not in warehouse.live():
        names.initialize_campaign_names(warehouse, tables)
    release = names.upsert_campaign_names(warehouse, Deliveries.of(tables))
    return names.get_name_changes(release[names.CAMPAIGN_NAMES.name])


def refresh_warehouse_from_deliveries(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    deliveries_per_run: int = 8,
) -> DataFrame:
    """Apply deliveries to the raw tables and marts, oldest first, and return the wide table."""
    tables = open_tables(spark, folder)
    warehouse = _get_warehouse(spark, root)
    if not warehouse.live():
        runs.refresh(warehouse, partial(load.load_tables, tables=tables), seeds=tables)
    deliveries = Deliveries.of(tables)
    for batch_keys in batched(
        sorted(deliveries.receipts(), key=landed_on), deliveries_per_run
    ):
        restatements.apply_restatements(warehouse, deliveries.only(batch_keys))
    return restatements.get_wide_table_with_lineage(warehouse.live())


def readmit_quarantined_rows(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Reprocess quarantined rows with landed campaign sheets and return each fact row's outcome."""
    tables = open_tables(spark, folder)
    warehouse = _get_warehouse(spark, root)
    if quarantine.QUARANTINED_FACT.name not in warehouse.live():
        quarantine.publish_valid_rows(warehouse, tables)
    sheets = load.publish_campaign_corrections(warehouse, tables["landing_lines"])
    return quarantine.build_readmission_report(
        quarantine.readmit_corrected_rows(warehouse, sheets, tables)
    )


def publish_lasting_views(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Create persistent views and return their totals before and after loading the landed files."""
    tables = open_tables(spark, folder)
    warehouse = _get_warehouse(spark, root)

    def collect_totals_in_new_session(prefix: str) -> pa.Table:
        client_session = spark.newSession()
        with date_partition_conf(client_session):
            totals = views.compute_view_control_totals(client_session, prefix)
        return totals.selectExpr(
            f"{warehouse.live().number} AS release_no", "*"
        ).toArrow()

    runs.refresh(warehouse, partial(load.load_tables, tables=tables), seeds=tables)
    with nullcontext("") if root else views.trial_prefix(spark) as prefix:
        views.share(warehouse, prefix)
        totals_before = collect_totals_in_new_session(prefix)
        runs.refresh(warehouse, partial(load.load_lines, lines=tables["landing_lines"]))
        return spark.createDataFrame(
            pa.concat_tables([totals_before, collect_totals_in_new_session(prefix)])
        )
