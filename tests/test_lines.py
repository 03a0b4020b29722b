"""Tests for landing file ingestion against a pure Python reference parser."""

import pytest

from spendloom.jobs import load, queries
from spendloom.sources.feeds import BAD_LINE_COLUMNS, FEEDS
from spendloom.sources.schemas import RAW_SCHEMAS
from spendloom.sources.tables import open_tables
from spendloom.storage.warehouse import Warehouse
from tests.odd_lines import validate_lines, get_loadable_rows
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_reference_sql,
    read_raw_rows,
    write_raw_tables,
)

LOAD_QUERIES = {
    "meta": queries.load_meta_csv,
    "google": queries.load_google_ndjson,
    "visits": queries.load_store_visits_csv,
    "metadata": queries.load_campaign_metadata_csv,
}


@pytest.mark.parametrize("feed", LOAD_QUERIES)
def test_loads_only_files_without_invalid_lines(spark, folder, feed):
    assert_same_rows(
        LOAD_QUERIES[feed](spark, folder),
        get_loadable_rows(read_raw_rows(folder, "landing_lines"), feed),
    )


def test_quarantine_lists_every_invalid_line_with_reason(spark, folder):
    invalid_lines = [
        line
        for line in validate_lines(read_raw_rows(folder, "landing_lines"))
        if line["reason"]
    ]
    expected = [[line[column] for column in BAD_LINE_COLUMNS] for line in invalid_lines]
    assert_same_rows(queries.quarantine_bad_lines(spark, folder), expected)


def test_rejected_files_are_reported(spark, odd, tmp_path):
    run = Warehouse(spark, str(tmp_path)).start_run()
    load.load_lines(run, open_tables(spark, odd)["landing_lines"])
    rejected_ids = {
        line["file_id"]
        for line in validate_lines(read_raw_rows(odd, "landing_lines"))
        if line["reason"]
    }
    assert sorted(
        row.file_id for row in load.get_rejected_files(run).collect()
    ) == sorted(rejected_ids)


def test_load_is_idempotent(spark, odd, tmp_path):
    first_df, second_df = (
        queries.load_store_visits_csv(spark, odd, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)


@pytest.mark.parametrize(
    ("feed", "line"),
    [
        ("visits", '2025-03-01,1,"' + 'a"",' * 50_000 + '",2,7'),
        ("google", '{"campaign":{"name":"' + 'a\\"' * 50_000 + '"}}'),
        ("google", "{" + '"x":1,' * 20_000 + '"campaign":{"id":1}}'),
    ],
    ids=["quotes", "escapes", "members"],
)
def test_very_long_lines_load_without_truncation(spark, tmp_path, feed, line):
    lines = [
        {
            "file_id": 1,
            "line_no": 2,
            "feed": feed,
            "file_name": "long",
            "line_text": line,
        }
    ]
    actual = LOAD_QUERIES[feed](spark, write_raw_tables(tmp_path, landing_lines=lines))
    assert_same_rows(actual, get_loadable_rows(lines, feed))
    assert actual.count() == 1


def test_double_overflow_rejects_only_affected_file(spark, tmp_path):
    numbers = ["1e999", '"1e999"', "-" + "9" * 400, "1.7e308", '"1e-999"']
    lines = [
        {
            "file_id": n,
            "line_no": 1,
            "feed": "google",
            "file_name": "a",
            "line_text": text,
        }
        for n, text in enumerate(
            f'{{"metrics":{{"conversions":{number}}}}}' for number in numbers
        )
    ]
    folder = write_raw_tables(tmp_path, landing_lines=lines)
    invalid_df = queries.quarantine_bad_lines(spark, folder).select("file_id", "reason")
    assert_same_rows(invalid_df, [(0, "value"), (1, "value"), (2, "value")])
    valid_df = queries.load_google_ndjson(spark, folder).select(
        "file_id", "conversions"
    )
    assert_same_rows(valid_df, [(3, 1.7e308), (4, 0.0)])


def test_daily_refresh_builds_marts_from_accepted_files(spark, folder, tmp_path):
    lines = read_raw_rows(folder, "landing_lines")
    accepted = {
        feed.table: [
            dict(zip(RAW_SCHEMAS[feed.table].names, row[2:]))
            for row in get_loadable_rows(lines, feed.name)
        ]
        for feed in FEEDS
    }
    raw_dir = write_raw_tables(
        tmp_path, fx_rates=read_raw_rows(folder, "fx_rates"), **accepted
    )
    expected = run_reference_sql(raw_dir, "mart_campaign_performance")
    assert_same_table(queries.daily_refresh(spark, folder), expected)
