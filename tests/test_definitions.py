"""Test that every query with a reference SQL definition returns the same result as that SQL."""

from functools import partial

import pytest

from spendloom.catalog import QUERIES
from spendloom.definitions import find_sql_files
from spendloom.storage.concurrency import run_concurrently
from tests.support import assert_same_table, run_reference_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if name in find_sql_files()])
def test_query_matches_reference_sql(spark, odd, empty, sample, name):
    def assert_matches_reference(folder: str) -> None:
        assert_same_table(QUERIES[name](spark, folder), run_reference_sql(folder, name))

    run_concurrently(
        spark,
        [partial(assert_matches_reference, folder) for folder in (odd, empty, sample)],
    )
