"""Apply deliveries to the raw tables and propagate them to every mart without a full rebuild.

Unlike ``incremental.apply_deliveries``, which updates only measures, this also updates the raw
tables. Campaign renames therefore propagate to the dimension and the wide table, and a later
backfill or rebuild starts from the restated rows.
"""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.jobs import incremental
from spendloom.jobs.build import AD_FACT, CAMPAIGN_DIM, WIDE_MART
from spendloom.jobs.incremental import STAGED_FACT_DAYS, collect_distinct_dates
from spendloom.jobs.load import RAW_GOOGLE, RAW_META
from spendloom.operators.joins import (
    lookup_join,
    lookup_join_null_safe,
    fits_broadcast,
    semi_join_null_safe,
)
from spendloom.plans import marts, staging
from spendloom.plans.star import Star
from spendloom.quality import checks
from spendloom.sources.deliveries import Deliveries, Receipts, get_pending_deliveries
from spendloom.sources.tables import Tables
from spendloom.storage.concurrency import run_concurrently
from spendloom.storage.layout import Table
from spendloom.storage.scratch import scratch_table
from spendloom.storage.warehouse import Release, Run, Warehouse

PLATFORMS = ("meta", "google")
RAW_BY_PLATFORM = {"meta": RAW_META, "google": RAW_GOOGLE}
STAGED_RAW_BY_PLATFORM = {
    platform: Table("staging", f"new_{platform}_days") for platform in PLATFORMS
}


def apply_restatements(
    warehouse: Warehouse,
    deliveries: Deliveries,
    lookback_days: int = 7,
    gate: Sequence[checks.Check] = (),
) -> Release:
    """Apply new or changed deliveries to a built warehouse with date-partitioned raw tables.

    Rows are accepted or quarantined as in ``incremental.apply_deliveries``. The raw tables keep
    only the latest delivery of each campaign-day, so the job is idempotent and order-independent.
    Only partitions with accepted rows are rewritten, plus wide table partitions that contain
    renamed campaigns. If the new partitions fail a check in ``gate``, ``QualityError`` is raised
    and nothing changes.

    All new partitions are staged before any is overwritten, so an interrupted job is safe to retry.
    """
    live = warehouse.live()
    incoming_receipts = deliveries.receipts()
    applied_receipts = live.version(RAW_BY_PLATFORM["meta"].name).notes
    if not (
        pending_keys := get_pending_deliveries(incoming_receipts, applied_receipts)
    ):
        return live
    pending = deliveries.only(pending_keys)
    is_accepted = incremental.build_acceptance_predicate(lookback_days)

    # All attempts at this update share one journal, which records the first completed staging run.
    journal = warehouse.start_run(
        f"{incremental.get_next_edit_run_id(live.version(AD_FACT.name))}-raw"
    )
    with journal.step("restate"):
        if STAGED_FACT_DAYS.name not in journal:
            staged = _stage_restatements(
                warehouse,
                live,
                pending.where(is_accepted),
                applied_receipts | incoming_receipts,
                gate,
            )
            journal.record(
                STAGED_FACT_DAYS.name, staged.versions[STAGED_FACT_DAYS.name]
            )
        staged = warehouse.start_run(journal.versions[STAGED_FACT_DAYS.name].run_id)
        staged_receipts = staged.versions[STAGED_FACT_DAYS.name].notes
        _, versions = run_concurrently(
            warehouse.spark,
            [
                partial(_overwrite_live_tables, live, staged),
                partial(incremental.set_aside, journal, live, pending, is_accepted),
            ],
        )
    for platform, table in RAW_BY_PLATFORM.items():
        schema = staged.versions[STAGED_RAW_BY_PLATFORM[platform].name].schema
        versions[table.name] = live.version(table.name).edited(
            schema=schema, notes=staged_receipts
        )
    versions[AD_FACT.name] = live.version(AD_FACT.name).edited()
    versions[CAMPAIGN_DIM.name] = staged.versions[CAMPAIGN_DIM.name]
    release = warehouse.publish(staged.run_id, versions)
    warehouse.abandon(journal.run_id)
    if get_pending_deliveries(incoming_receipts, staged_receipts):
        # This call resumed an interrupted update; now apply the deliveries that landed since.
        return apply_restatements(warehouse, deliveries, lookback_days, gate)
    return release


def get_wide_table_with_lineage(tables: Tables) -> DataFrame:
    """Return the wide table with each row's ``raw_rows`` count and latest ``landed_on`` date."""
    meta, google = (
        _with_landed_on(tables[table.name]).selectExpr(
            "report_date AS date_day",
            f"'{platform}' AS platform",
            "campaign_id",
            "landed_on",
        )
        for platform, table in RAW_BY_PLATFORM.items()
    )
    lineage = meta.union(google).groupBy(*marts.FACT_GRAIN)
    lineage = lineage.agg(
        F.expr("count(*) AS raw_rows"), F.expr("max(landed_on) AS landed_on")
    )
    # A sort-merge join sorts by its keys in order, so this keeps a campaign's attributes clustered.
    join_keys = ("campaign_id", "platform", "date_day")
    return lookup_join_null_safe(
        tables[WIDE_MART.name], scratch_table(lineage), join_keys
    )


def _stage_restatements(
    warehouse: Warehouse,
    live: Release,
    accepted: Deliveries,
    receipts: Receipts,
    gate: Sequence[checks.Check],
) -> Run:
    """Stage the restated raw and fact partitions and the updated dimension in a new run."""
    run = warehouse.start_run()
    affected_dates: dict[str, list[date]] = {}
    raw = {"fx_rates": live["fx_rates"]}

    def stage_raw(platform: str, incoming_rows: DataFrame) -> None:
        table = RAW_BY_PLATFORM[platform]
        staging_table = STAGED_RAW_BY_PLATFORM[platform]
        if not table.is_by_day(run.spark, live.path(table.name)):
            raise ValueError(
                f"{table.name} must be loaded by day before it can be restated"
            )
        affected_dates[platform] = collect_distinct_dates(incoming_rows, "report_date")
        existing_rows = _with_landed_on(live[table.name])
        is_affected = F.col("report_date").isin(affected_dates[platform])
        run.store(
            staging_table,
            _get_latest_delivery_rows(existing_rows.where(is_affected), incoming_rows),
        )
        raw[table.name] = existing_rows.where(~is_affected).unionByName(
            run[staging_table.name]
        )

    def build_star(date_filter: Column) -> Star:
        return Star(
            raw
            | {
                table.name: raw[table.name].where(date_filter)
                for table in RAW_BY_PLATFORM.values()
            }
        )

    tasks = zip(PLATFORMS, (accepted.meta, accepted.google))
    run_concurrently(run.spark, [partial(stage_raw, *task) for task in tasks])
    dates = sorted({*affected_dates["meta"], *affected_dates["google"]})
    run.store(
        STAGED_FACT_DAYS,
        build_star(F.col("report_date").isin(dates)).ad_fact,
        **receipts,
    )
    # Campaign-days are never deleted, so each delivered campaign's latest row is in this range.
    recent_tables = build_star(
        F.col("report_date") >= min(dates, default=date.max)
    ).tables
    run.store(
        CAMPAIGN_DIM,
        _update_campaign_names(
            live[CAMPAIGN_DIM.name],
            *(recent_tables[t.name] for t in RAW_BY_PLATFORM.values()),
        ),
    )
    if gate:
        candidate = Star(
            ChainMap({AD_FACT.name: run[STAGED_FACT_DAYS.name]}, run, recent_tables)
        )
        results = checks.build_check_report(candidate, gate).collect()
        if not all(result.passed for result in results):
            warehouse.abandon(run.run_id)
        checks.enforce_checks(results)
    return run


def _with_landed_on(df: DataFrame) -> DataFrame:
    return (
        df
        if "landed_on" in df.columns
        else df.selectExpr("*", "date(NULL) AS landed_on")
    )


def _get_latest_delivery_rows(
    existing_rows: DataFrame, incoming_rows: DataFrame
) -> DataFrame:
    """Return all rows of each campaign-day's latest delivery, preferring incoming rows on a tie."""
    version_sql = (
        "2 * nvl(unix_date(landed_on), -1e7) + int(is_delivered IS NOT NULL) AS version"
    )
    versioned_rows = existing_rows.unionByName(
        incoming_rows.selectExpr("*", "true AS is_delivered"), allowMissingColumns=True
    ).selectExpr(*existing_rows.columns, version_sql)
    join_keys = ("report_date", "campaign_id")
    latest_versions = scratch_table(
        versioned_rows.groupBy(*join_keys).agg(F.expr("max(version) AS latest"))
    )
    return (
        lookup_join_null_safe(versioned_rows, latest_versions, join_keys)
        .where("version = latest")
        .select(*existing_rows.columns)
    )


def _update_campaign_names(
    dimension: DataFrame, meta: DataFrame, google: DataFrame
) -> DataFrame:
    """Update the dimension with the latest name of each campaign in the given raw rows."""
    names = marts.resolve_canonical_names(staging.get_name_candidates(meta, google))
    names = names.selectExpr(
        "campaign_id", "campaign_name AS new_name", "true AS is_seen"
    )
    return (
        lookup_join(dimension, scratch_table(names), "campaign_id")
        .withColumn("campaign_name", F.expr("if(is_seen, new_name, campaign_name)"))
        .selectExpr(*dimension.columns)
    )


def _overwrite_live_tables(live: Release, staged: Run) -> None:
    fact = live[AD_FACT.name].drop("landed_on")
    dimension = staged[CAMPAIGN_DIM.name]
    staged_fact = staged[STAGED_FACT_DAYS.name]
    renamed_campaigns = scratch_table(
        dimension.subtract(live[CAMPAIGN_DIM.name]).select("campaign_id")
    )
    renamed_campaign_dates = set(
        collect_distinct_dates(semi_join_null_safe(fact, renamed_campaigns), "date_day")
    )
    extra_dates = renamed_campaign_dates - set(
        collect_distinct_dates(staged_fact, "date_day")
    )
    date_col = F.col("date_day")
    rows_to_relabel = fact.where(
        date_col.isin(extra_dates - {None})
        | date_col.isNull() & F.lit(None in extra_dates)
    )
    # Stored partitions are read already grouped by date, and a broadcast join preserves that.
    can_broadcast = fits_broadcast(dimension)
    affected_rows = (
        AD_FACT.gathered(staged_fact) if can_broadcast else staged_fact
    ).unionByName(rows_to_relabel)
    wide_rows = marts.build_wide_table(affected_rows, dimension, can_broadcast)
    changes = [
        (replace(WIDE_MART, gather_days=not can_broadcast), wide_rows),
        (AD_FACT, staged_fact),
    ]
    changes += [
        (RAW_BY_PLATFORM[platform], staged[table.name])
        for platform, table in STAGED_RAW_BY_PLATFORM.items()
    ]
    run_concurrently(
        staged.spark,
        [
            partial(table.overwrite_days, rows, live.path(table.name))
            for table, rows in changes
        ],
    )
