"""Test that extract files round-trip losslessly and malformed records are rejected."""

import gzip
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spendloom.jobs import load, runs
from spendloom.quality.profiles import profile_columns
from spendloom.sources.extracts import extract_path, read_extract, write_extract
from spendloom.sources.feeds import FEEDS, GOOGLE, METADATA, VISITS
from spendloom.sources.schemas import flatten_google
from spendloom.sources.tables import open_tables
from spendloom.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    create_raw_dfs,
    settings,
    write_extracts,
)

# Synthetic strings that are prone to corruption during serialization.
EDGE_CASE_STRINGS = [
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\r\n",
        "end\r",
        " ",
        " both ",
        "\t",
        "a\tb",
    ),
    *(
        '"',
        '""',
        '"a"',
        'a"',
        '"a',
        ' "a" ',
        ",",
        '","',
        "\\",
        'a\\"',
        "\\n",
        "\\N",
        "'",
    ),
    *(
        "#note",
        "null",
        "NULL",
        "\ufeffmark",
        "a\x00b",
        "\x00",
        "\u2028",
        "\x85",
        "😀",
        "x" * 70_000,
    ),
]


def test_edge_case_tables_round_trip_through_export_and_load(spark, odd, tmp_path):
    run = Warehouse(spark, str(tmp_path / "warehouse")).start_run()
    load.load_extracts(run, write_extracts(spark, odd, tmp_path / "landing"))
    for feed in FEEDS:
        original = open_tables(spark, odd)[feed.table]
        assert run[feed.table].dtypes == original.dtypes
        expected = original if feed.is_nested else original.replace("", None)
        assert_same_rows(run[feed.table], expected)


@pytest.mark.parametrize(
    ("feed", "column"), [(METADATA, "brand"), (GOOGLE, "campaign_name")]
)
def test_edge_case_strings_and_all_null_rows_round_trip(spark, tmp_path, feed, column):
    rows = [
        {},
        {"budget_usd": 1e-6, "conversions": 1e21},
        *({column: t} for t in EDGE_CASE_STRINGS),
    ]
    original = create_raw_dfs(spark, **{feed.table: rows})[feed.table]
    write_extract(original, str(tmp_path), feed, rows_per_file=3)
    actual = read_extract(spark, str(tmp_path), feed)
    assert_same_rows(flatten_google(actual) if feed.is_nested else actual, original)


@pytest.mark.parametrize(
    ("feed", "column"), [(METADATA, "brand"), (GOOGLE, "campaign_name")]
)
def test_exports_are_compressed_and_round_trip(spark, tmp_path, feed, column):
    rows = [
        {"campaign_id": n, column: f"Alder | Spring sale | Año {n % 7}"}
        for n in range(4000)
    ]
    original = create_raw_dfs(spark, **{feed.table: rows})[feed.table]
    write_extract(original, str(tmp_path), feed, rows_per_file=1000)
    sizes = [file.stat().st_size for file in tmp_path.glob("*/part-*")]
    assert len(sizes) >= 4 and sum(sizes) < sum(len(row[column]) for row in rows) / 4
    actual = read_extract(spark, str(tmp_path), feed)
    assert_same_rows(flatten_google(actual) if feed.is_nested else actual, original)


@pytest.mark.parametrize("brand", ["B,b", "B\r\nb"])
def test_missing_budgets_in_metadata_csv_are_read_as_null(spark, tmp_path, brand):
    text = f'{",".join(METADATA.record.names)}\r\n1,A,,,,,\r\n2,"{brand}",,,,,""\r\n3,C,,,,,0\r\n'
    (tmp_path / "campaign_metadata.csv").write_bytes(text.encode())
    actual = read_extract(spark, str(tmp_path), METADATA).select("brand", "budget_usd")
    assert_same_rows(actual, [("A", None), (brand, None), ("C", 0.0)])


@pytest.mark.parametrize("line_breaks", [False, True])
def test_single_file_is_split_into_multiple_partitions(spark, tmp_path, line_breaks):
    texts = [
        text
        for text in EDGE_CASE_STRINGS[:-1]
        if line_breaks or not {"\n", "\r"} & set(text)
    ]
    rows = list(enumerate(texts * 30 + ['1,"x",,,,,\n' * 900] * line_breaks))
    records = "".join(f'{n},"{text.replace('"', '""')}",,,,,\n' for n, text in rows)
    (tmp_path / "campaign_metadata.csv").write_bytes(f"header\n{records}".encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = read_extract(spark, str(tmp_path), METADATA)
        assert actual.rdd.getNumPartitions() > 4
        assert_same_rows(actual.select("campaign_id", "brand"), rows)


@pytest.mark.parametrize("split_bytes", [300, 10**6])
def test_line_numbers_are_correct_across_batches_splits_and_files(
    spark, tmp_path, split_bytes
):
    folder = tmp_path / "campaign_metadata.csv"
    folder.mkdir()
    rows = [(n, "a" + "\nb" * (n % 4)) for n in range(120)]
    texts = [
        "header\n" + "".join(f'{n},"{t}",,,,,\n' for n, t in rows[k::3])
        for k in range(3)
    ]
    for file_index, text in enumerate(texts):
        (folder / f"{file_index}.csv").write_text(text)
    file_packing_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, file_packing_conf):
        actual = read_extract(spark, str(tmp_path), METADATA)
        assert_same_rows(actual.select("campaign_id", "brand"), rows)
        # The appended record is intentionally malformed.
        (folder / "1.csv").write_text(texts[1] + '0,"open,,,,,\n')
        with pytest.raises(
            ValueError, match=r"Unclosed quote in .*/1\.csv, from line 102$"
        ):
            read_extract(spark, str(tmp_path), METADATA)


# These records are intentionally malformed.
@pytest.mark.parametrize(
    ("feed", "record"),
    [
        (VISITS, "2025-02-30,1,a,2,7"),
        (VISITS, "2025-02-01,1,a,2.5,7"),
        (VISITS, "2025-02-01,1,a,2"),
        (VISITS, "2025-02-01,1,a,2,7,9"),
        (VISITS, '2025-02-01,1,"a"b",2,7'),
        (VISITS, " "),
        *(
            (METADATA, f"1,,,,,,{bad_budget}")
            for bad_budget in ("NaN", "Inf", "12f", "0x1p3", '"5', "1e999")
        ),
        (GOOGLE, '{"metrics":{"clicks":"many"}}'),
        (GOOGLE, '{"date":"2025-02-01"'),
        (GOOGLE, "[]"),
    ],
)
def test_read_fails_on_malformed_record(spark, tmp_path, feed, record):
    header = "" if feed.is_nested else ",".join(feed.record.names)
    with open(extract_path(str(tmp_path), feed), "w") as file:
        file.write(f"{header}\n{record}\n")
    with pytest.raises(
        (PySparkException, ValueError), match="Malformed record|Unclosed quote"
    ):
        read_extract(spark, str(tmp_path), feed).collect()


def test_failed_load_preserves_previous_tables(spark, empty, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loader = partial(
        load.load_extracts, landing=write_extracts(spark, empty, tmp_path / "landing")
    )
    first_run = runs.refresh(warehouse, loader)
    (tmp_path / "landing" / "google_ads_daily.json" / "late.json").write_text(
        "not JSON\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="late.json"):
        runs.refresh(warehouse, loader)
    assert warehouse.live().run_id == first_run.run_id
    assert not warehouse.history().first().succeeded


def test_read_fails_on_malformed_record_in_compressed_export(spark, tmp_path):
    df = create_raw_dfs(spark, store_visits=[{"dma_code": 1}])[VISITS.table]
    write_extract(df.coalesce(1), str(tmp_path), VISITS)
    (file,) = tmp_path.glob("*/part-*.csv.gz")
    # The appended record is intentionally malformed.
    malformed_csv = gzip.decompress(file.read_bytes()) + b"2025-02-30,1,a,2,7\n"
    file.with_name("late.csv.gz").write_bytes(gzip.compress(malformed_csv))
    with pytest.raises(PySparkException, match="Malformed record.*late.csv.gz"):
        read_extract(spark, str(tmp_path), VISITS).collect()


def test_profile_counts_code_points_and_exact_distinct_values(spark):
    rows = [
        ("😀", 1, None),
        ("a ", 1, None),
        ("a", None, None),
        ("a", 2, None),
        (None, 0, None),
    ]
    df = create_df(spark, "name STRING, number BIGINT, blank STRING", rows)
    expected = [("name", 5, 1, 3, 5), ("number", 5, 1, 3, None), ("blank", 5, 5, 0, 0)]
    assert_same_rows(profile_columns("t", df).drop("table_name"), expected)
    expected_empty = [
        ("name", 0, 0, 0, 0),
        ("number", 0, 0, 0, None),
        ("blank", 0, 0, 0, 0),
    ]
    assert_same_rows(
        profile_columns("t", df.limit(0)).drop("table_name"), expected_empty
    )
