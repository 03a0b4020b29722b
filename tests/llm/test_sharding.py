"""Tests for the shard lookup table's balance and stability, and for round trips through shard files."""

from collections import Counter

import pytest

from spendloom.llm import queries
from spendloom.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_shard_lookup,
    write_shards,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def test_lookup_is_balanced_and_independent_of_shard_order():
    lookup = build_shard_lookup(range(100))
    assert set(Counter(lookup).values()) == {655, 656}
    assert lookup == build_shard_lookup(range(99, -1, -1))


def test_removing_a_shard_reassigns_few_slots_of_remaining_shards():
    before = build_shard_lookup(range(50))
    after = build_shard_lookup(range(1, 50))
    assert (
        sum(0 != old != new for old, new in zip(before, after)) < 0.01 * DEFAULT_SLOTS
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9)]
)
def test_rejects_invalid_lookup_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_shard_lookup(shards, slots)


def test_edge_case_rows_round_trip_and_are_sharded_by_key(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(200)] + [(7, "copy")] * 100
    rows += [(None, None), (None, ""), (-1, "long " * 100_000)]
    sharded_df = assign_shards(
        with_clashing_columns(make_documents(spark, rows)), [3, 5, 8], slots=101
    )
    assert_extra_columns_preserved(sharded_df, ["slot", "shard"])
    actual = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert_same_rows([(row.doc_id, row.text) for row in actual], rows)
    lookup = build_shard_lookup([3, 5, 8], 101)
    assert all(row.shard == lookup[row.slot] for row in actual)
    assert len({(row.doc_id, row.slot) for row in actual}) == len(
        {row.doc_id for row in actual}
    )


def test_empty_table(spark, tmp_path):
    sharded_df = assign_shards(make_documents(spark, []), range(4))
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_query_on_sample_data(spark, sample):
    result_df = queries.document_shards(spark, sample)
    assert_same_rows(
        result_df.select("doc_id", "text"), load_sample_texts(sample).items()
    )
    assert result_df.select("shard").distinct().count() == len(queries.SHARDS)
