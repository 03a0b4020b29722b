"""Test helpers for building small datasets and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom.definitions import build_relation_sql
from spendloom.sources.extracts import write_extract
from spendloom.sources.feeds import FEEDS
from spendloom.sources.schemas import RAW_SCHEMAS
from spendloom.sources.tables import open_tables

MONDAY = date(2025, 1, 6)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset)


def make_ad_row(campaign_id: int | None, offset: int = 0, **fields) -> dict:
    """Build a raw row for either ad platform."""
    return {"campaign_id": campaign_id, "report_date": day(offset), **fields}


def make_visit_row(dma_code: int, offset: int, visits: int | None, **fields) -> dict:
    return {
        "dma_code": dma_code,
        "report_date": day(offset),
        "attributed_visits": visits,
        **fields,
    }


def make_campaign_row(
    campaign_id: int,
    flight: Sequence[int] = (),
    budget_usd: float | None = None,
    **fields,
) -> dict:
    """Build a campaign metadata row; ``flight`` holds its start and end dates as day offsets."""
    dates = dict(zip(("campaign_start_date", "campaign_end_date"), map(day, flight)))
    return {"campaign_id": campaign_id, "budget_usd": budget_usd, **dates, **fields}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``'id BIGINT, name STRING'``."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_raw_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Create a raw Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[name]))


def create_raw_dfs(spark: SparkSession, **rows: Iterable[dict]) -> dict[str, DataFrame]:
    """Create a DataFrame for each raw table, empty unless rows are provided."""
    tables = {name: create_raw_table(name, rows.get(name, ())) for name in RAW_SCHEMAS}
    return {
        name: spark.createDataFrame(tables[name], RAW_SCHEMAS[name]) for name in tables
    }


def write_raw_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write each raw table to a Parquet file in ``folder``, empty unless rows are provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            create_raw_table(name, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_extracts(spark: SparkSession, folder: str, landing: Path) -> str:
    """Export the four feeds' raw tables from ``folder`` to extract files in ``landing``."""
    for feed in FEEDS:
        write_extract(open_tables(spark, folder)[feed.table], str(landing), feed)
    return str(landing)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping(owner: type, method: str, at_call: int) -> Iterator[None]:
    """Inject a failure on call number ``at_call`` of ``method`` and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == at_call:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call), pytest.raises(
        match="stopped by the test"
    ):
        yield


def read_raw_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in RAW_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement).arrow())


def run_reference_sql(folder: str, relation: str) -> pa.Table:
    """Run a relation's reference SQL against the raw tables in ``folder``."""
    return run_sql(folder, build_relation_sql(relation))


def query_reference_rows(folder: str, relation: str, statement: str) -> list[tuple]:
    """Run a DuckDB query against the raw tables, with ``relation`` available as a CTE."""
    return to_tuples(
        run_sql(
            folder, f"WITH {relation} AS ({build_relation_sql(relation)}) {statement}"
        )
    )


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    null_mask = [value is None for value in row]
    return [
        null_mask,
        non_floats,
        [round(value, 4) for value in row if isinstance(value, float)],
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert rows are equal as multisets, allowing floating-point error far below a cent."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert actual_table.schema.types == expected.schema.types
    assert_same_rows(actual_table, expected)
