"""Tests for physical plan properties that determine whether queries scale on a large cluster."""

import io
import re
from contextlib import redirect_stdout
from functools import partial

import pytest

from spendloom.catalog import QUERIES
from spendloom.jobs import load, runs
from spendloom.plans.star import Star
from spendloom.quality import checks
from spendloom.sources.tables import open_tables
from spendloom.storage.warehouse import Warehouse
from tests.odd_tables import DAYS
from tests.support import assert_same_table, run_reference_sql, settings

READ_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("plans", "reports", "quality")
]


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", get_query_plan(df)))
        )
    )


@pytest.fixture(scope="module")
def warehouse(spark, odd, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("warehouse"))
    raw = open_tables(spark, odd)
    runs.refresh(Warehouse(spark, root), partial(load.load_tables, tables=raw), raw)
    return root


@pytest.mark.parametrize("name", READ_QUERY_NAMES)
def test_queries_avoid_cartesian_products_nested_loops_and_python_udfs(
    spark, odd, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(QUERIES[name](spark, odd))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


def test_partial_deduplication_runs_before_shuffle(spark, odd):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(QUERIES["stg_google_ads"](spark, odd)),
    )


def test_aggregation_prunes_unused_columns(spark, odd):
    meta_cols = {"report_date", "campaign_id", "spend_usd", "currency", "conversions"}
    other_cols = {"impressions", "cost_micros", "clicks", "usd_per_unit", "brand"}
    assert (
        get_scanned_columns(QUERIES["blended_cpa_by_brand_month"](spark, odd))
        == meta_cols | other_cols
    )


def test_quality_checks_share_one_scan_of_ad_rows(spark, odd):
    plan = get_query_plan(QUERIES["data_quality_suite"](spark, odd))
    assert len(re.findall(r"Location: .*meta_ads_daily", plan)) == 1


def test_structural_checks_scan_only_platform_and_campaign_id(spark, warehouse):
    report_df = checks.build_check_report(
        Star.open(spark, warehouse), checks.STRUCTURAL_CHECKS
    )
    assert get_scanned_columns(report_df) == {"platform", "campaign_id"}


def test_dimension_filter_is_pushed_down_to_metadata_scan(spark, odd):
    filtered_df = QUERIES["dim_campaign"](spark, odd).where("brand = 'Alder'")
    assert "EqualTo(brand,Alder)" in get_query_plan(filtered_df)


def test_backfill_prunes_raw_partitions_after_default_load(spark, warehouse):
    df = open_tables(spark, warehouse)["meta_ads_daily"].where(
        f"report_date = DATE '{DAYS[0]}'"
    )
    assert re.search(rf"PartitionFilters: .*{DAYS[0]}", get_query_plan(df))


def test_dashboard_filters_are_pushed_down_to_stored_wide_table(spark, warehouse):
    wide_df = QUERIES["mart_campaign_performance"](spark, warehouse)
    plan = get_query_plan(
        wide_df.where(f"date_day = DATE '{DAYS[0]}' AND campaign_id = 1")
    )
    assert re.search(rf"PartitionFilters: .*{DAYS[0]}", plan)
    assert "EqualTo(campaign_id,1)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "blended_cpa_by_brand_month",
        "top_wow_spend_growth",
        "spend_vs_store_visits",
        "budget_overspend_flags",
        "performance_cube",
        "ctr_roas_by_campaign",
        "budget_runway",
    ],
)
def test_warehouse_queries_read_only_marts_and_match_reference_sql(
    spark, odd, warehouse, name
):
    df = QUERIES[name](spark, warehouse)
    assert not [file for file in df.inputFiles() if "/raw/" in file]
    assert_same_table(df, run_reference_sql(odd, name))
