"""Shared fixtures: one Spark session and three raw datasets."""

import pytest

from spendloom.catalog import QUERIES
from spendloom.session import get_or_create_session
from tests.odd_tables import generate_edge_case_rows
from tests.support import get_sample_dir, write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # Far from UTC, to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_or_create_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd", "empty", "sample"])
def folder(request) -> str:
    """Parametrize a test over the edge-case, empty and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on raw rows keyed by table name."""
    return lambda name, **rows_by_table: QUERIES[name](
        spark, write_raw_tables(tmp_path, **rows_by_table)
    )
