"""End-to-end CLI tests, from extract files to query results, invoked as a scheduler would."""

import json
from pathlib import Path

import pytest

from spendloom.catalog import QUERIES
from spendloom.cli import main
from spendloom.streaming.ingest import build_ingest_report
from spendloom.streaming.live_tables import read_live_table
from tests.support import day, create_raw_dfs, to_tuples, write_raw_tables

# Synthetic extracts for a single campaign.
AD_LINE = "2025-01-06,2025-01-06 09:00:00,{campaign},Spring,s,a,sales,feed,100,5,100.0,CAD,2,50\n"
EXTRACTS = {
    "meta_ads_daily.csv": "header\n" + AD_LINE.format(campaign=1),
    "google_ads_daily.json": json.dumps(
        {
            "date": "2025-01-07",
            "campaign": {"id": 1},
            "metrics": {"cost_micros": "27000000"},
        }
    ),
    "store_visits.csv": "header\n2025-01-08,501,New York,40,7\n",
    "campaign_metadata.csv": "header\n1,Alder,Garden,National,2025-01-01,2025-01-31,80\n",
}


@pytest.fixture
def call(spark, capsys):
    """Provide a function that runs a command, checks its exit status and returns its output."""

    def run(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run


@pytest.fixture
def landing(tmp_path):
    for name, text in EXTRACTS.items():
        (tmp_path / name).write_text(text)
    return tmp_path


def test_deploy_prints_reports_and_failed_gate_preserves_them(call, landing):
    warehouse = landing / "warehouse"
    output = call("deploy", warehouse, "--extracts", landing).replace(" ", "")
    assert "|Alder|2025-01-01|100.0|2.0|50.0|" in output
    assert "|East|2025-01-06|100.0|40|2.5|" in output
    assert "|20.0|125.0|OVER_BUDGET|" in output

    (landing / "meta_ads_daily.csv").write_text("header\n" + AD_LINE.format(campaign=2))
    assert "fact_in_dimension" in call(
        "gated-run", warehouse, "--extracts", landing, status=1
    )
    assert "OVER_BUDGET" in call("sql", warehouse, "FROM marts_budget_overspend_flags")
    assert "fact_in_dimension: 0" in call("check", warehouse, "--volumes")
    assert "QualityError" in call("history", warehouse)
    assert "dim_campaign" in call("unused", warehouse)


def test_failed_deploy_can_be_inspected_and_repaired(call, landing):
    warehouse = landing / "warehouse"
    (landing / "meta_ads_daily.csv").write_text("header\n" + AD_LINE.format(campaign=2))
    assert "blended_cpa" not in call(
        "deploy", warehouse, "--extracts", landing, status=1
    )
    assert "no_metadata" in call("query", "campaign_coverage_gaps", warehouse)
    assert "unknown_campaign" in call("publish-sound", warehouse)
    call("check", warehouse)
    metadata_line = {
        "file_id": 1,
        "line_no": 2,
        "feed": "metadata",
        "line_text": "2,Birch,,,,,",
    }
    call(
        "readmit",
        warehouse,
        write_raw_tables(landing / "more", landing_lines=[metadata_line]),
    )
    query = (
        "SELECT brand, campaign_name, spend_usd FROM marts_mart_campaign_performance"
    )
    assert "|Birch|Spring|73.0|" in call("sql", warehouse, query).replace(" ", "")


@pytest.mark.parametrize("merge", ["apply-deliveries", "restate"])
def test_deliveries_and_fx_rate_correction_propagate_to_reports(
    spark, call, landing, merge
):
    warehouse = landing / "warehouse"
    output_dir = landing / "output"
    late_row = {
        "landed_on": day(3),
        "report_date": day(2),
        "campaign_id": 1,
        "spend_usd": 3.0,
    }
    rate = {"currency": "CAD", "usd_per_unit": 0.5, "note": "corrected"}
    updates_dir = write_raw_tables(
        landing / "more", meta_ads_deliveries=[late_row], fx_rates=[rate]
    )
    call("refresh", warehouse, "--extracts", landing)
    call("reprocess", warehouse, day(0), day(0), "--seeds", updates_dir)
    call(merge, warehouse, updates_dir, "--all-checks")
    call("query", "cpa_by_month", warehouse, "--output", output_dir)
    assert spark.read.parquet(str(output_dir)).first().total_spend_usd == 50 + 27 + 3
    call("share", warehouse)
    assert to_tuples(
        spark.sql("SELECT sum(spend_usd) FROM marts.fct_ad_performance_daily")
    ) == [(80,)]
    assert spark.table("quarantine.set_aside_meta_rows").isEmpty()


def test_volumes_flag_blocks_publishing_duplicated_export(call, landing):
    visit_lines = "".join(
        f"{day(offset)},501,New York,40,7\n" for offset in (*range(8), 7)
    )
    (landing / "store_visits.csv").write_text("header\n" + visit_lines)
    output = call(
        "gated-run", landing / "warehouse", "--extracts", landing, "--volumes", status=1
    )
    assert output == "data quality checks failed: daily_volume\n"
    assert "has no table" in call("sql", landing / "warehouse", "SELECT 1", status=2)


def test_refresh_reports_rejected_files(call, odd, tmp_path):
    assert "files were rejected" in call(
        "refresh", tmp_path, "--lines", odd, "--seeds", odd
    )


def test_streams_process_available_data_and_terminate(spark, call, tmp_path):
    duplicates = [
        {"report_date": day(0), "campaign_id": 1, "impressions": n} for n in (1, 2)
    ]
    line = {
        "file_id": 1,
        "line_no": 1,
        "feed": "google",
        "file_name": "a",
        "line_text": "{}",
    }
    rows_by_table = {"google_ads_daily": duplicates, "landing_lines": [line]}
    for table in rows_by_table:
        create_raw_dfs(spark, **rows_by_table)[table].write.parquet(
            str(tmp_path / table)
        )
    call("stream", "google_keep_best", tmp_path, tmp_path / "best")
    call("ingest", tmp_path / "landing_lines", tmp_path / "raw")
    deduplicated_df = read_live_table(spark, str(tmp_path / "best"))
    assert to_tuples(deduplicated_df.select("impressions", "copies")) == [(2, 2)]
    assert to_tuples(build_ingest_report(spark, str(tmp_path / "raw"))) == [
        (1, "google", 1, 0)
    ]


def test_list_prints_query_descriptions(call):
    assert "Blended cost per acquisition by month." in call("list")


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in docs] == []
