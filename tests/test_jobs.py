"""Tests for the published warehouse state when jobs succeed, fail, are interrupted or rerun."""

from collections import Counter, defaultdict
from functools import partial
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendloom.jobs import (
    build,
    incremental,
    load,
    names,
    quarantine,
    queries,
    restatements,
    runs,
    views,
)
from spendloom.plans import marts
from spendloom.plans.star import Star
from spendloom.quality import checks
from spendloom.sources.deliveries import Deliveries
from spendloom.sources.feeds import FEEDS, METADATA
from spendloom.sources.schemas import RAW_SCHEMAS
from spendloom.sources.seeds import SEED_KEYS
from spendloom.sources.tables import open_tables
from spendloom.storage.layout import Table
from spendloom.storage.warehouse import Run, Warehouse
from tests.odd_lines import get_loadable_rows
from tests.odd_tables import DAYS
from tests.support import (
    assert_same_rows,
    assert_same_table,
    day,
    run_reference_sql,
    query_reference_rows,
    create_raw_dfs,
    read_raw_rows,
    stopping,
    to_tuples,
    write_raw_tables,
)

FACT = build.AD_FACT.name
WIDE = build.WIDE_MART.name


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_spend_row(
    offset: int | None, amount: float, campaign: int | None = 1, **extra
) -> dict:
    report_date = None if offset is None else day(offset)
    return {
        "report_date": report_date,
        "campaign_id": campaign,
        "spend_usd": amount,
        **extra,
    }


def make_loader(spark, *ad_rows: dict) -> runs.Loader:
    tables = create_raw_dfs(
        spark, meta_ads_daily=ad_rows, campaign_metadata=[{"campaign_id": 1}]
    )
    return partial(load.load_tables, tables=tables)


def deliveries(spark, *ad_rows: dict) -> Deliveries:
    return Deliveries.of(create_raw_dfs(spark, meta_ads_deliveries=ad_rows))


def assert_live_spend(warehouse: Warehouse, expected: dict[int | None, float]) -> None:
    """Assert that the live fact and wide tables contain exactly the expected spend by day offset."""
    rows = [
        (None if offset is None else day(offset), spend)
        for offset, spend in expected.items()
    ]
    for table in (FACT, WIDE):
        assert_same_rows(warehouse.live()[table].select("date_day", "spend_usd"), rows)


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


@pytest.mark.parametrize("is_small", [True, False], ids=["broadcast", "shuffled"])
def test_stored_marts_match_reference_sql(spark, odd, warehouse, monkeypatch, is_small):
    monkeypatch.setattr(build, "fits_broadcast", lambda df: is_small)
    run = warehouse.start_run()
    build.build_marts(run, open_tables(spark, odd))
    for table in build.MARTS:
        assert_same_table(run[table.name], run_reference_sql(odd, table.name))
    for table in (build.AD_FACT, build.VISIT_FACT, build.WIDE_MART):
        for file in list_data_files(run.path(table.name)):
            assert file.parent.name.startswith("date_day=")
            keys = pq.ParquetFile(file).read(table.cluster_by).drop_null()
            assert keys == keys.sort_by(
                [(name, "ascending") for name in table.cluster_by]
            )


def test_refresh_drops_partitions_missing_from_input(spark, warehouse):
    runs.refresh(
        warehouse, make_loader(spark, make_spend_row(0, 1.0), make_spend_row(1, 2.0))
    )
    runs.refresh(warehouse, make_loader(spark, make_spend_row(1, 3.0)))
    assert_live_spend(warehouse, {1: 3.0})
    live = warehouse.live()
    unused = warehouse.unused_versions()
    assert len(unused) == 8 and not {live.path(name) for name in live} & set(unused)


def test_shared_views_track_latest_release_and_match_reference_sql(
    spark, odd, warehouse
):
    runs.refresh(warehouse, make_loader(spark, make_spend_row(0, 1.0)))
    views.share(warehouse, "team_")
    raw = open_tables(spark, odd)
    runs.refresh(warehouse, partial(load.load_tables, tables=raw), seeds=raw)
    reader = spark.newSession()
    for layer in ("staging", "marts"):
        for name in views.PUBLIC_RELATIONS[layer]:
            assert_same_table(
                reader.table(f"team_{layer}.{name}"), run_reference_sql(odd, name)
            )


def test_unused_versions_exclude_those_needed_by_views_or_interrupted_runs(
    spark, warehouse
):
    def write_dimension(run_id: str) -> Run:
        run = warehouse.start_run(run_id)
        run.store(build.CAMPAIGN_DIM, spark.range(1).toDF("campaign_id"))
        return run

    shared_path = write_dimension("shared").publish().path("dim_campaign")
    warehouse.share("elsewhere_")
    # Simulate publishing the next release from a session with a different catalog.
    spark.sql("DROP SCHEMA elsewhere_marts CASCADE")
    write_dimension("live").publish()
    interrupted_path = write_dimension("stopped").path("dim_campaign")
    assert warehouse.unused_versions() == []
    warehouse.share("elsewhere_")
    warehouse.abandon("stopped")
    assert warehouse.unused_versions() == [shared_path, interrupted_path]
    with pytest.raises(ValueError, match="abandoned"):
        warehouse.start_run("stopped")


def test_failed_quality_gate_keeps_last_passing_run_live(spark, warehouse):
    orphan_loader = make_loader(spark, make_spend_row(0, 5.0, campaign=2))
    assert not runs.run_with_quality_gate(warehouse, orphan_loader).passed
    assert not warehouse.live()
    assert runs.run_with_quality_gate(
        warehouse, make_loader(spark, make_spend_row(0, 1.0)), run_id="good"
    ).passed
    assert not runs.run_with_quality_gate(warehouse, orphan_loader, run_id="bad").passed
    assert warehouse.live().run_id == "good"
    assert_live_spend(warehouse, {0: 1.0})
    steps = warehouse.history().where("run_id = 'bad'").collect()
    outcomes = [(step.step, step.succeeded) for step in steps]
    assert outcomes == [("test", False), ("build", True), ("load", True)]
    assert "fact_in_dimension" in steps[0].error


def test_restart_rebuilds_only_incomplete_tables(spark, odd, warehouse):
    raw = open_tables(spark, odd)
    first_run = warehouse.start_run("night")
    with stopping(Run, "record", at_call=3):
        build.build_marts(first_run, raw, in_order=True)
    completed_files = list_data_files(first_run.path(FACT))
    resumed_run = warehouse.start_run("night")
    build.build_marts(resumed_run, raw)
    assert list_data_files(resumed_run.path(FACT)) == completed_files
    assert [resumed_run.versions[table.name].attempt for table in build.MARTS] == [
        1,
        1,
        2,
        2,
    ]
    for table in build.MARTS:
        assert_same_table(resumed_run[table.name], run_reference_sql(odd, table.name))


def test_rows_published_after_quarantine_pass_all_checks(spark, odd, warehouse):
    raw = open_tables(spark, odd)
    quarantine.publish_valid_rows(warehouse, raw)
    live = warehouse.live()
    checks.enforce_checks(checks.build_check_report(Star({**raw, **live})).collect())
    quarantined_df = live[quarantine.QUARANTINED_DIMENSION.name].drop("reason")
    assert_same_table(
        live["dim_campaign"].union(quarantined_df),
        run_reference_sql(odd, "dim_campaign"),
    )


def test_incremental_deliveries_match_single_batch_load(spark, odd, warehouse):
    raw = open_tables(spark, odd)
    runs.refresh(warehouse, partial(load.load_tables, tables=raw), seeds=raw)
    names.initialize_campaign_names(warehouse, raw)
    for days_after in (1, 2, 4, 4):
        landed = Deliveries.of(raw).where(
            f"landed_on <= DATE '{DAYS[-1]}' + {days_after}"
        )
        incremental.apply_deliveries(warehouse, landed, raw["fx_rates"])
        live = names.upsert_campaign_names(warehouse, landed)
    assert_same_table(live[FACT], run_reference_sql(odd, "incremental_lookback_load"))
    assert_same_rows(
        live[WIDE], marts.build_wide_table(live[FACT], live["dim_campaign"])
    )
    name_changes_df = names.get_name_changes(live[names.CAMPAIGN_NAMES.name])
    assert_same_table(name_changes_df, run_reference_sql(odd, "merge_campaign_names"))


def test_delivery_overwrites_only_affected_partitions_and_stores_rejected_rows(
    spark, warehouse
):
    run = runs.refresh(
        warehouse,
        make_loader(
            spark,
            make_spend_row(1, 1.0),
            make_spend_row(2, 2.0),
            make_spend_row(5, 5.0),
        ),
    )
    files_before = list_data_files(run.path(FACT))
    rows = [
        make_spend_row(2, 0.5),
        make_spend_row(9, 9.0),
        make_spend_row(1, 91.0),
        make_spend_row(10, 92.0),
        make_spend_row(5, 93.0, None),
    ]
    landed = deliveries(spark, *({**row, "landed_on": day(9)} for row in rows))
    live = incremental.apply_deliveries(warehouse, landed, run["fx_rates"])
    assert_live_spend(warehouse, {1: 1.0, 2: 0.5, 5: 5.0, 9: 9.0})
    replaced_files = files_before - list_data_files(live.path(FACT))
    assert {file.parent.name for file in replaced_files} == {f"date_day={day(2)}"}
    assert_same_rows(
        live["set_aside_meta_rows"].select("spend_usd"), zip([91.0, 92.0, 93.0])
    )


def test_applies_second_same_day_file_and_late_arriving_delivery(spark, warehouse):
    run = runs.refresh(
        warehouse, make_loader(spark, make_spend_row(0, 1.0, campaign_name="first"))
    )
    names.initialize_campaign_names(warehouse, run)
    on_time = [make_spend_row(n, 4.0, landed_on=day(5)) for n in (1, 4)] + [
        make_spend_row(9, 91.0, landed_on=day(5))
    ]
    second_file = [
        make_spend_row(n, 30.0, landed_on=day(5), campaign_name="new")
        for n in (4, None)
    ]
    late_arriving = [make_spend_row(n, 20.0, landed_on=day(3)) for n in (1, 2)]
    for rows in (on_time, on_time + second_file + late_arriving):
        incremental.apply_deliveries(
            warehouse, deliveries(spark, *rows), run["fx_rates"]
        )
        live = names.upsert_campaign_names(warehouse, deliveries(spark, *rows))
    assert_live_spend(warehouse, {0: 1.0, 1: 4.0, 2: 20.0, 4: 34.0})
    assert_same_rows(live["set_aside_meta_rows"].select("spend_usd"), zip([91.0, 30.0]))
    assert live[names.CAMPAIGN_NAMES.name].first().campaign_name == "new"


def test_quality_gate_blocks_delivery_until_corrected(spark, warehouse):
    rates = runs.refresh(warehouse, make_loader(spark, make_spend_row(0, 1.0)))[
        "fx_rates"
    ]
    apply = partial(
        incremental.apply_deliveries, warehouse, fx_rates=rates, gate=checks.ALL_CHECKS
    )
    with pytest.raises(checks.QualityError, match="fact_in_dimension, negative_spend"):
        apply(deliveries(spark, make_spend_row(1, -2.0, campaign=2, landed_on=day(2))))
    assert_live_spend(warehouse, {0: 1.0})
    apply(deliveries(spark, make_spend_row(1, 2.0, landed_on=day(2))))
    assert_live_spend(warehouse, {0: 1.0, 1: 2.0})


@pytest.mark.parametrize(
    "stop", [(Table, "overwrite_days", 2), (Warehouse, "publish", 1)]
)
def test_interrupted_merge_is_completed_by_next_run(spark, warehouse, stop):
    rates = runs.refresh(
        warehouse, make_loader(spark, make_spend_row(1, 1.0), make_spend_row(2, 2.0))
    )["fx_rates"]
    rows = [
        make_spend_row(2, 20.0, landed_on=day(3)),
        make_spend_row(3, 30.0, landed_on=day(4)),
    ]
    with stopping(*stop):
        incremental.apply_deliveries(warehouse, deliveries(spark, rows[0]), rates)
    incremental.apply_deliveries(warehouse, deliveries(spark, *rows), rates)
    assert_live_spend(warehouse, {1: 1.0, 2: 20.0, 3: 30.0})


def test_reprocessing_applies_new_fx_rates_only_within_date_range(spark, warehouse):
    initial_rows = [
        make_spend_row(offset, 100.0, currency="CAD") for offset in (None, 0, 1, 4)
    ]
    rates = runs.refresh(warehouse, make_loader(spark, *initial_rows))["fx_rates"]
    late_delivery = deliveries(
        spark, make_spend_row(2, 10.0, currency="CAD", landed_on=day(6))
    )
    incremental.apply_deliveries(warehouse, late_delivery, rates)
    correction_run = warehouse.start_run()
    load.load_seeds(correction_run, {"fx_rates": rates.replace(0.73, 0.5)})
    rates = correction_run.publish()["fx_rates"]

    for _ in range(2):
        incremental.reprocess_days(warehouse, day(1), day(3))
        assert_live_spend(warehouse, {None: 73.0, 0: 73.0, 1: 50.0, 4: 73.0})
    incremental.apply_deliveries(warehouse, late_delivery, rates)
    assert_live_spend(warehouse, {None: 73.0, 0: 73.0, 1: 50.0, 2: 5.0, 4: 73.0})


@pytest.mark.parametrize(
    "job", [queries.incremental_lookback_load, queries.merge_campaign_names]
)
def test_incremental_job_is_idempotent(spark, odd, warehouse, job):
    first_result = job(spark, odd, warehouse.root.path).toArrow()
    release_number = warehouse.live().number
    assert_same_table(job(spark, odd, warehouse.root.path), first_result)
    assert warehouse.live().number == release_number


def get_restated_rows(folder: str, platform: str) -> list[dict]:
    """Return a platform's raw rows after applying all of its deliveries."""
    accepted = [
        row
        for row in read_raw_rows(folder, f"{platform}_ads_deliveries")
        if None not in (row["campaign_id"], row["report_date"])
        and 0 <= (row["landed_on"] - row["report_date"]).days <= 7
    ]
    get_key = itemgetter("report_date", "campaign_id")
    latest = {
        get_key(row): row["landed_on"]
        for row in sorted(accepted, key=itemgetter("landed_on"))
    }
    rows = read_raw_rows(folder, f"{platform}_ads_daily") + accepted
    return [row for row in rows if row.get("landed_on") == latest.get(get_key(row))]


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_restatement_matches_full_rebuild_from_restated_rows(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    ads = {
        platform: get_restated_rows(folder, platform)
        for platform in restatements.PLATFORMS
    }
    restated_tables = {f"{platform}_ads_daily": rows for platform, rows in ads.items()}
    restated_tables |= {
        name: read_raw_rows(folder, name) for name in ("fx_rates", "campaign_metadata")
    }
    landing_dates = defaultdict(list)
    for platform, rows in ads.items():
        for row in rows:
            landing_dates[row["report_date"], platform, row["campaign_id"]].append(
                row.get("landed_on")
            )
    wide_rows = to_tuples(
        run_reference_sql(write_raw_tables(tmp_path, **restated_tables), WIDE)
    )
    expected = [
        (*row, len(dates := landing_dates[row[0], row[3], row[4]]), dates[0])
        for row in wide_rows
    ]
    actual = queries.refresh_warehouse_from_deliveries(
        spark, folder, deliveries_per_run=4
    )
    assert_same_rows(actual, expected)


def test_restatement_recovers_from_interruption_propagates_names_and_enforces_checks(
    spark, warehouse
):
    initial_rows = [
        make_spend_row(offset, 1.0, campaign_name="old") for offset in (None, 0, 2)
    ]
    run = runs.refresh(warehouse, make_loader(spark, *initial_rows))
    files_before = list_data_files(run.path("meta_ads_daily")) | list_data_files(
        run.path(FACT)
    )
    newer_row = make_spend_row(2, 5.0, campaign_name="new", landed_on=day(4))
    with stopping(Warehouse, "publish", at_call=1):
        restatements.apply_restatements(
            warehouse, deliveries(spark, newer_row, newer_row)
        )
    live = restatements.apply_restatements(
        warehouse,
        deliveries(
            spark, newer_row, newer_row, make_spend_row(2, 9.0, landed_on=day(3))
        ),
    )
    orphan_delivery = deliveries(
        spark, make_spend_row(2, 1.0, campaign=2, landed_on=day(5))
    )
    with pytest.raises(checks.QualityError, match="fact_in_dimension"):
        restatements.apply_restatements(
            warehouse, orphan_delivery, gate=checks.ALL_CHECKS
        )
    assert_live_spend(warehouse, {None: 1.0, 0: 1.0, 2: 10.0})
    assert to_tuples(live[WIDE].select("campaign_name").distinct()) == [("new",)]
    replaced_files = (
        files_before
        - list_data_files(live.path("meta_ads_daily"))
        - list_data_files(live.path(FACT))
    )
    assert {file.parent.name.partition("=")[2] for file in replaced_files} == {
        str(day(2))
    }


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_readmission_matches_quarantine_run_with_corrected_metadata(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    root = str(tmp_path / "warehouse")
    landed = sorted(
        get_loadable_rows(read_raw_rows(folder, "landing_lines"), "metadata"),
        key=itemgetter(0, 1),
    )
    corrections = {row[2]: dict(zip(METADATA.record.names, row[2:])) for row in landed}
    corrections.pop(None, None)
    metadata = read_raw_rows(folder, "campaign_metadata")
    metadata = [
        row for row in metadata if row["campaign_id"] not in corrections
    ] + list(corrections.values())
    original_tables = {name: read_raw_rows(folder, name) for name in RAW_SCHEMAS}
    corrected_dir = write_raw_tables(
        tmp_path, **original_tables | {"campaign_metadata": metadata}
    )
    before, after = (
        to_tuples(run_reference_sql(raw_dir, "quarantine_and_publish"))
        for raw_dir in (folder, corrected_dir)
    )
    key_counts = Counter(
        row["campaign_id"] for row in metadata if row["campaign_id"] is not None
    )
    published = (row for row in metadata if key_counts[row["campaign_id"]] == 1)
    campaign_attrs = {
        row["campaign_id"]: (row["region"], row["budget_usd"]) for row in published
    }
    expected = [
        (
            *row,
            row[4] == "published" and row not in before,
            *campaign_attrs.get(row[2], (None, None)),
        )
        for row in after
    ]
    for _ in range(2):
        assert_same_rows(
            queries.readmit_quarantined_rows(spark, folder, root), expected
        )


def test_persistent_view_control_totals_before_and_after_refresh(spark, odd, tmp_path):
    lines = read_raw_rows(odd, "landing_lines")
    landed = {
        feed.table: [dict(zip(RAW_SCHEMAS[feed.table].names, row[2:])) for row in rows]
        for feed, rows in (
            (feed, get_loadable_rows(lines, feed.name)) for feed in FEEDS
        )
    }
    refreshed_dir = write_raw_tables(
        tmp_path, **landed, **{name: read_raw_rows(odd, name) for name in SEED_KEYS}
    )
    totals_sql = "SELECT count(*), sum({})::DOUBLE FROM {}"
    expected = [
        (
            release_number,
            name,
            *query_reference_rows(raw_dir, name, totals_sql.format(measure, name))[0],
        )
        for release_number, raw_dir in enumerate([odd, refreshed_dir], start=1)
        for name, measure in views.CONTROL_MEASURES.items()
    ]
    assert_same_rows(queries.publish_lasting_views(spark, odd), expected)
