"""Incremental updates to the live ad fact table, at a cost that does not grow with its history.

Date partitions are overwritten in place, one at a time, so updates are not atomic: a reader may
see some new partitions before others. Matching partitions of a live wide table are also replaced.
"""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.jobs.build import AD_FACT, CAMPAIGN_DIM, WIDE_MART
from spendloom.operators.ranking import first_per_group
from spendloom.plans import marts
from spendloom.plans.star import Star
from spendloom.quality import checks
from spendloom.sources.deliveries import (
    Deliveries,
    delivery_name,
    landed_on,
    get_pending_deliveries,
)
from spendloom.storage.concurrency import run_concurrently
from spendloom.storage.layout import Table
from spendloom.storage.warehouse import Release, Run, Version, Warehouse

STAGED_FACT_DAYS = Table("staging", "new_fact_days")
QUARANTINED_META = Table("quarantine", "set_aside_meta_rows", "landed_on")
QUARANTINED_GOOGLE = Table("quarantine", "set_aside_google_rows", "landed_on")

# Receipt prefix marking a delivery whose partitions have been rebuilt since it was applied.
_REVERTED_PREFIX = "undone:"


def apply_deliveries(
    warehouse: Warehouse,
    deliveries: Deliveries,
    fx_rates: DataFrame,
    lookback_days: int = 7,
    gate: Sequence[checks.Check] = (),
) -> Release:
    """Upsert new or changed deliveries into the fact table.

    A row is accepted if it has a campaign ID and is at most ``lookback_days`` old on arrival; other
    rows are quarantined in the ``set_aside_*_rows`` tables. A delivered campaign-day fully replaces
    the stored one and is tagged with its ``landed_on``. Any backlog is merged in one pass, and the
    latest delivery takes precedence regardless of processing order. If the merged partitions fail
    a check in ``gate``, :class:`checks.QualityError` is raised and nothing changes.

    The merged rows are staged before any partition is overwritten, and delivery receipts are only
    recorded in the fact table's ``notes`` afterwards, so an interrupted job is safe to rerun.
    """
    live = warehouse.live()
    fact_version = live.version(AD_FACT.name)
    incoming_receipts = deliveries.receipts()
    pending_names = get_pending_deliveries(incoming_receipts, fact_version.notes)
    receipts = fact_version.notes | incoming_receipts
    if not pending_names:
        return live

    pending = deliveries.only(pending_names)
    accept_predicate = build_acceptance_predicate(lookback_days)
    run = warehouse.start_run(get_next_edit_run_id(fact_version))

    def stage_merged_partitions() -> None:
        reverted_names = [
            name
            for name in pending_names
            if fact_version.notes.get(name)
            == _REVERTED_PREFIX + incoming_receipts[name]
        ]
        merged_df = _merge_fact_days(
            live[AD_FACT.name],
            pending.where(accept_predicate),
            fx_rates,
            reverted_names,
        )
        if gate:
            report_df = checks.build_check_report(
                Star(ChainMap({AD_FACT.name: merged_df}, live)), gate
            )
            checks.enforce_checks(report_df.collect())
        run.store(STAGED_FACT_DAYS, merged_df, **receipts)

    with run.step("merge"):
        if STAGED_FACT_DAYS.name not in run:
            stage_merged_partitions()
        _, versions = run_concurrently(
            run.spark,
            [
                partial(_overwrite_mart_days, live, run[STAGED_FACT_DAYS.name]),
                partial(set_aside, run, live, pending, accept_predicate),
            ],
        )
    staged_version = run.versions[STAGED_FACT_DAYS.name]
    versions[AD_FACT.name] = fact_version.edited(
        schema=staged_version.schema, notes=staged_version.notes
    )
    release = warehouse.publish(run.run_id, versions)
    if staged_version.notes != receipts:
        # This run resumed an interrupted merge; now apply the deliveries that have landed since.
        return apply_deliveries(warehouse, deliveries, fx_rates, lookback_days, gate)
    return release


def reprocess_days(warehouse: Warehouse, start_date: date, end_date: date) -> Release:
    """Backfill a date range from the live raw tables and FX rates, e.g. after a rate correction.

    Only raw rows in the range are read. Deliveries that could have restated those dates are marked
    as reverted, so that the next :func:`apply_deliveries` reapplies them at the new rates.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    live = warehouse.live()
    in_range = F.col("report_date").between(start_date, end_date)
    raw_tables = {
        name: live[name].where(in_range)
        for name in ("meta_ads_daily", "google_ads_daily")
    }
    run = warehouse.start_run()
    with run.step("reprocess"):
        run.store(
            STAGED_FACT_DAYS, Star({**raw_tables, "fx_rates": live["fx_rates"]}).ad_fact
        )
        rebuilt_df = run[STAGED_FACT_DAYS.name]
        partition_dates = AD_FACT.days(warehouse.spark, live.path(AD_FACT.name))
        dates_in_range = {
            day for day in partition_dates if start_date <= day <= end_date
        }
        _overwrite_mart_days(
            live,
            rebuilt_df,
            emptied=sorted(
                dates_in_range - set(collect_distinct_dates(rebuilt_df, "date_day"))
            ),
        )
    fact_version = live.version(AD_FACT.name)
    updated_receipts = fact_version.notes | {
        name: _REVERTED_PREFIX + receipt.removeprefix(_REVERTED_PREFIX)
        for name, receipt in fact_version.notes.items()
        if landed_on(name) >= start_date
    }
    return warehouse.publish(
        run.run_id, {AD_FACT.name: fact_version.edited(notes=updated_receipts)}
    )


def build_acceptance_predicate(lookback_days: int) -> str:
    """Build the SQL predicate that selects the delivered rows eligible for merging."""
    age_days = "datediff(landed_on, report_date)"
    return f"campaign_id IS NOT NULL AND {age_days} BETWEEN 0 AND {lookback_days}"


def set_aside(
    run: Run, live: Release, pending: Deliveries, accepts: str
) -> dict[str, Version]:
    """Quarantine rejected rows, partitioned by delivery; return the table versions to publish."""
    rejected = pending.where(f"({accepts}) IS NOT TRUE")
    rejected_by_table = {
        QUARANTINED_META: rejected.meta,
        QUARANTINED_GOOGLE: rejected.google,
    }
    write_tasks = [
        partial(_write_days, run, live, *item) for item in rejected_by_table.items()
    ]
    versions = run_concurrently(run.spark, write_tasks)
    return {table.name: version for table, version in zip(rejected_by_table, versions)}


def get_next_edit_run_id(fact_version: Version) -> str:
    """Return a run ID for the fact table's next edit that is stable across retries."""
    return f"{fact_version.location.rpartition('/')[2]}-edit-{fact_version.edits + 1}"


def collect_distinct_dates(rows: DataFrame, date_col: str) -> list[date]:
    return [row[date_col] for row in rows.select(date_col).distinct().collect()]


def _merge_fact_days(
    fact_df: DataFrame,
    accepted: Deliveries,
    fx_rates: DataFrame,
    reverted_names: Sequence[str],
) -> DataFrame:
    """Merge the accepted rows and return all fact rows of the affected date partitions.

    A changed delivery replaces the rows it wrote before. A delivery in ``reverted_names`` leaves
    its remaining rows unchanged, so dates outside a reprocessed range keep their FX rates.
    """
    affected_df = fact_df.where(
        F.col("date_day").isin(
            collect_distinct_dates(accepted.arrivals(), "report_date")
        )
    )
    updates_df = marts.build_delivery_fact(accepted.meta, accepted.google, fx_rates)
    precedence = F.when(delivery_name().isin(reverted_names), -1).otherwise(1)
    combined_df = affected_df.withColumn("precedence", F.lit(0)).unionByName(
        updates_df.withColumn("precedence", precedence), allowMissingColumns=True
    )
    latest_first = [F.desc_nulls_last("landed_on"), F.desc("precedence")]
    return first_per_group(combined_df, marts.FACT_GRAIN, latest_first).selectExpr(
        *updates_df.columns
    )


def _overwrite_mart_days(
    live: Release, fact_days: DataFrame, emptied: Sequence[date] = ()
) -> None:
    AD_FACT.overwrite_days(fact_days, live.path(AD_FACT.name), emptied)
    if WIDE_MART.name in live:
        wide_df = marts.build_wide_table(fact_days, live[CAMPAIGN_DIM.name])
        WIDE_MART.overwrite_days(wide_df, live.path(WIDE_MART.name), emptied)


def _write_days(run: Run, live: Release, table: Table, rows: DataFrame) -> Version:
    """Overwrite the date partitions present in ``rows``, creating the table if needed."""
    for table_set in (live, run):
        if table.name in table_set:
            table.overwrite_days(rows, table_set.path(table.name))
            return table_set.versions[table.name]
    run.store(table, rows)
    return run.versions[table.name]
