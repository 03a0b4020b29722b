"""Test the shuffle and storage footprint of warehouse jobs. All test data is synthetic."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendloom.jobs import build, load, restatements, runs
from spendloom.operators import joins
from spendloom.plans.star import Star
from spendloom.quality import checks
from spendloom.sources import csv_files
from spendloom.sources.deliveries import Deliveries
from spendloom.sources.extracts import read_extract, write_extract
from spendloom.sources.feeds import METADATA
from spendloom.sources.tables import open_tables
from spendloom.storage.gathering import rebalance_compressed
from spendloom.storage.layout import Table
from spendloom.storage.scratch import scratch_table
from spendloom.storage.warehouse import Warehouse
from tests.support import (
    make_ad_row,
    assert_same_rows,
    day,
    create_df,
    make_campaign_row,
    create_raw_dfs,
    make_visit_row,
    write_extracts,
)
from tests.test_plans import get_query_plan


def get_shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def build_test_warehouse(spark, root) -> Warehouse:
    raw_dfs = create_raw_dfs(
        spark,
        meta_ads_daily=[
            make_ad_row(n, offset, campaign_name="old")
            for n in (3, 1, 2)
            for offset in (0, 1)
        ],
        campaign_metadata=[make_campaign_row(n) for n in (1, 2, 3)],
        store_visits=[make_visit_row(1, 0, 5)],
    )
    warehouse = Warehouse(spark, str(root))
    runs.refresh(warehouse, partial(load.load_tables, tables=raw_dfs))
    return warehouse


@pytest.fixture(scope="module")
def live(spark, tmp_path_factory):
    return build_test_warehouse(spark, tmp_path_factory.mktemp("warehouse")).live()


@pytest.fixture
def writes(monkeypatch) -> dict:
    """Capture the layout and DataFrame of each table's latest write, keyed by table name."""
    captured, original_writer = {}, Table._writer

    def record_write(table, df):
        captured[table.name] = table, df
        return original_writer(table, df)

    monkeypatch.setattr(Table, "_writer", record_write)
    return captured


def test_raw_date_partition_is_single_zstd_file_sorted_by_campaign(live):
    (file,) = Path(live.path("meta_ads_daily")).glob(f"report_date={day(0)}/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert pq.ParquetFile(file).read()["campaign_id"].to_pylist() == [1, 2, 3]


@pytest.mark.parametrize("name", ["meta_ads_daily", "google_ads_daily"])
@pytest.mark.parametrize("buffer_bytes", [1, 2**20])
def test_compressed_shuffle_preserves_all_rows(spark, odd, name, buffer_bytes):
    df = open_tables(spark, odd)[name]
    rebalanced_df = rebalance_compressed(
        df, "report_date", ["campaign_id"], buffer_bytes
    )
    assert get_shuffled_columns(rebalanced_df) == [{"value", "content"}]
    assert_same_rows(rebalanced_df, df, tolerance=0)


def test_multiline_csv_materializes_one_compressed_copy_of_lines(
    spark, tmp_path, monkeypatch
):
    scratch_writes = []

    def record_scratch_write(df, **options):
        scratch_writes.append((df, scratch_table(df, **options)))
        return scratch_writes[-1][1]

    monkeypatch.setattr(csv_files, "scratch_table", record_scratch_write)
    metadata = [
        {"campaign_id": n, "brand": "Alder" if n else "Al\nder"} for n in range(50)
    ]
    original = create_raw_dfs(spark, campaign_metadata=metadata)[METADATA.table]
    write_extract(original, str(tmp_path), METADATA)
    assert_same_rows(read_extract(spark, str(tmp_path), METADATA), original)
    assert not any(
        "line_text" in columns
        for df, _ in scratch_writes
        for columns in get_shuffled_columns(df)
    )
    (lines_df,) = (table for _, table in scratch_writes if "line_text" in table.columns)
    assert all(file.endswith(".zstd.parquet") for file in lines_df.inputFiles())


def test_standalone_load_uses_small_advisory_partition_size(
    spark, empty, tmp_path, monkeypatch
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    sizes = set()
    original_write = Table.write

    def record_partition_size(table, df, path):
        sizes.add(spark.conf.get(conf_key, None))
        original_write(table, df, path)

    monkeypatch.setattr(Table, "write", record_partition_size)
    run = Warehouse(spark, str(tmp_path / "warehouse")).start_run()
    load.load_extracts(run, write_extracts(spark, empty, tmp_path / "landing"))
    assert sizes == {"16m"} and spark.conf.get(conf_key, None) is None


def test_lineage_join_shuffles_wide_table_once(live, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    df = restatements.get_wide_table_with_lineage(live)
    assert sum("brand" in columns for columns in get_shuffled_columns(df)) == 1
    assert "to_json" not in get_query_plan(df)
    assert_same_rows(df.select("raw_rows", "landed_on"), [(1, None)] * 6)


@pytest.mark.parametrize("limit", [0, 2**20])
def test_null_safe_lookup_join_matches_null_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_rows = [(0, None, "a"), (None, 0, "b"), (None, None, "c")]
    expected = [*lookup_rows, (0, None, "a"), (0, 0, None)]
    df = create_df(spark, "x INT, y INT", [row[:2] for row in expected])
    lookup_df = create_df(spark, "x INT, y INT, label STRING", lookup_rows)
    assert_same_rows(joins.lookup_join_null_safe(df, lookup_df, ["x", "y"]), expected)


def test_campaign_rename_does_not_shuffle_wide_table(spark, tmp_path, writes):
    warehouse = build_test_warehouse(spark, tmp_path)
    raw_dfs = create_raw_dfs(
        spark,
        meta_ads_deliveries=[make_ad_row(1, 1, campaign_name="x", landed_on=day(2))],
    )
    wide_df = restatements.apply_restatements(warehouse, Deliveries.of(raw_dfs))[
        build.WIDE_MART.name
    ]
    table, df = writes[build.WIDE_MART.name]
    assert not table.gather_days and not any(
        "brand" in columns for columns in get_shuffled_columns(df)
    )
    assert_same_rows(
        wide_df.where("campaign_id = 1").select("campaign_name"), [("x",)] * 2
    )


def test_surrogate_key_is_derived_after_last_shuffle(spark, tmp_path, writes):
    fact_df = build_test_warehouse(spark, tmp_path).live()[build.AD_FACT.name]
    table, df = writes[build.AD_FACT.name]
    before_shuffle, rebalance, after_shuffle = get_query_plan(df).partition("REBALANCE")
    assert rebalance and not table.gather_days
    assert "md5" in after_shuffle and "md5" not in before_shuffle
    assert fact_df.select("ad_performance_sk").dropna().distinct().count() == 6


@pytest.mark.parametrize("campaigns", [50, 100])
def test_quality_check_partitions_scale_with_fact_table_size(
    spark, monkeypatch, campaigns
):
    monkeypatch.setattr(checks, "ROWS_PER_TASK", 10)
    raw_dfs = create_raw_dfs(
        spark, meta_ads_daily=[make_ad_row(n) for n in range(campaigns)]
    )
    report = checks.build_check_report(Star(raw_dfs))
    assert re.search(
        rf"key#\d+, {campaigns // 10}\), REPARTITION_BY_NUM", get_query_plan(report)
    )
    assert [result.violations for result in report.collect()] == [
        0,
        0,
        0,
        campaigns,
        0,
        0,
    ]
