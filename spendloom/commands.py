"""CLI command handlers. The first line of each docstring is used as the command's help text."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendloom.catalog import QUERIES
from spendloom.jobs import (
    incremental,
    load,
    names,
    quarantine,
    restatements,
    runs,
    views,
)
from spendloom.plans.star import Star
from spendloom.quality import checks, volumes
from spendloom.sources.deliveries import Deliveries
from spendloom.sources.tables import Tables, open_tables
from spendloom.storage.warehouse import Run, Warehouse
from spendloom.streaming.arrivals import read_file_stream
from spendloom.streaming.ingest import start_ingest
from spendloom.streaming.jobs import STREAM_JOBS

MAX_DISPLAY_ROWS = 15


def deploy(spark: SparkSession, args: Namespace) -> None:
    """Build every layer, run all six checks and, if they pass, print the four reports."""
    outcome = runs.deploy(*_build_run_inputs(spark, args))
    _report_rejected_files(outcome.run)
    checks.enforce_checks(outcome.results)
    for report_name in views.REPORT_VIEWS:
        print(report_name)
        spark.table(views.view_name("marts", report_name)).show(
            MAX_DISPLAY_ROWS, truncate=False
        )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw tables and rebuild the marts, without checks."""
    run = runs.refresh(*_build_run_inputs(spark, args))
    _report_rejected_files(run)
    print(f"published run {run.run_id}")


def gated_run(spark: SparkSession, args: Namespace) -> None:
    """Load, build and validate; publish the new tables only if the checks pass."""
    gate_checks = _get_gate_checks(args)
    if args.volumes:
        gate_checks = (*gate_checks, volumes.DAILY_VOLUME_CHECK)
    outcome = runs.run_with_quality_gate(
        *_build_run_inputs(spark, args), gate=gate_checks
    )
    _report_rejected_files(outcome.run)
    checks.enforce_checks(outcome.results)
    print(f"published run {outcome.run.run_id}")


def publish_sound(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the fact and dimension from the live raw tables, quarantining invalid rows."""
    warehouse = Warehouse(spark, args.warehouse)
    run = quarantine.publish_valid_rows(warehouse, warehouse.live())
    quarantine.get_fact_outcomes(run).groupBy("outcome").count().orderBy(
        "outcome"
    ).show()


def readmit(spark: SparkSession, args: Namespace) -> None:
    """Apply landed campaign sheets to the dimension and publish the quarantined rows they fix."""
    warehouse = Warehouse(spark, args.warehouse)
    corrections_df = load.publish_campaign_corrections(
        warehouse, open_tables(spark, args.lines)["landing_lines"]
    )
    print(
        f"release {quarantine.readmit_corrected_rows(warehouse, corrections_df, warehouse.live()).number} is live"
    )


def restate(spark: SparkSession, args: Namespace) -> None:
    """Propagate new daily deliveries to the raw, fact, dimension and wide tables."""
    deliveries = Deliveries.of(open_tables(spark, args.deliveries))
    warehouse = Warehouse(spark, args.warehouse)
    gate_checks = _get_optional_gate_checks(args)
    release = restatements.apply_restatements(
        warehouse, deliveries, args.lookback_days, gate_checks
    )
    print(f"release {release.number} is live")


def apply_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Upsert new daily deliveries into the live fact table and the canonical campaign names."""
    warehouse = Warehouse(spark, args.warehouse)
    deliveries = Deliveries.of(open_tables(spark, args.deliveries))
    live = warehouse.live()
    gate_checks = _get_optional_gate_checks(args)
    incremental.apply_deliveries(
        warehouse, deliveries, live["fx_rates"], args.lookback_days, gate_checks
    )
    if names.CAMPAIGN_NAMES.name not in live:
        names.initialize_campaign_names(warehouse, live)
    print(
        f"release {names.upsert_campaign_names(warehouse, deliveries).number} is live"
    )


def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a date range of the fact table, optionally after replacing the seed tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.seeds:
        run = warehouse.start_run()
        load.load_seeds(run, open_tables(spark, args.seeds))
        run.publish()
    release = incremental.reprocess_days(warehouse, args.first_day, args.last_day)
    print(f"release {release.number} is live")


def check(spark: SparkSession, args: Namespace) -> None:
    """Print the results of the six standard quality checks, and fail if any check fails."""
    tables = open_tables(spark, args.folder)
    results = checks.build_check_report(Star(tables)).collect()
    for result in results:
        print(f"{result.check_name}: {result.violations} violations")
    checks.enforce_checks(results)
    if args.volumes:
        volumes.enforce_latest_volumes(volumes.row_count_anomalies(tables))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query; see the 'list' command."""
    _write_or_show(QUERIES[args.name](spark, args.folder), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the live relations, which are named <layer>_<relation>."""
    views.register_views(Warehouse(spark, args.warehouse).live())
    _write_or_show(spark.sql(args.statement), args)


def share(spark: SparkSession, args: Namespace) -> None:
    """Register every table, staging relation and report as a metastore view <layer>.<relation>."""
    views.share(Warehouse(spark, args.warehouse), args.prefix)


def history(spark: SparkSession, args: Namespace) -> None:
    """Show the recorded steps of all runs, newest first."""
    _write_or_show(Warehouse(spark, args.warehouse).history(), args)


def abandon(spark: SparkSession, args: Namespace) -> None:
    """Abandon an interrupted run, so that its tables count as unused."""
    Warehouse(spark, args.warehouse).abandon(args.run_id)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List unreferenced table directories for your retention policy to remove."""
    for path in Warehouse(spark, args.warehouse).unused_versions():
        print(path)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a live table from the raw rows that arrive in <inbox>/<raw table>."""
    static_tables = open_tables(spark, args.tables or args.inbox)
    live_table = STREAM_JOBS[args.name].follow(
        spark, args.inbox, static_tables, args.files_per_batch
    )
    live_table.start(args.output, args.every).awaitTermination()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse the landed lines that arrive in <inbox> into raw tables and dead-letter records."""
    lines = read_file_stream(spark, args.inbox, "landing_lines", args.files_per_batch)
    start_ingest(lines, args.output, args.every).awaitTermination()


def _get_gate_checks(args: Namespace) -> tuple[checks.Check, ...]:
    return checks.ALL_CHECKS if args.all_checks else checks.STRUCTURAL_CHECKS


def _get_optional_gate_checks(args: Namespace) -> tuple[checks.Check, ...]:
    return _get_gate_checks(args) if args.gated or args.all_checks else ()


def _build_run_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[Warehouse, runs.Loader, Tables | None, str | None]:
    if args.extracts:
        loader = partial(load.load_extracts, landing=args.extracts)
    elif args.lines:
        loader = partial(
            load.load_lines, lines=open_tables(spark, args.lines)["landing_lines"]
        )
    else:
        loader = partial(load.load_tables, tables=open_tables(spark, args.tables))
    seeds = open_tables(spark, args.seeds) if args.seeds else None
    return (
        Warehouse(spark, args.warehouse),
        partial(loader, by_day=args.by_day),
        seeds,
        args.run_id,
    )


def _report_rejected_files(run: Run) -> None:
    rejected_df = load.get_rejected_files(run)
    if count := rejected_df.count():
        print(f"{count} files were rejected")
        rejected_df.orderBy("feed", "file_id").show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
