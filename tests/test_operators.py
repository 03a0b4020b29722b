"""Tests for generic operators against naive implementations, with a third of rows on a hot key."""

from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from spendloom.operators import joins
from spendloom.operators.apportion import apportion
from spendloom.operators.components import connected_components
from spendloom.operators.ranking import get_latest_value, add_global_rank
from spendloom.operators.timelines import forward_fill, add_decayed_sum, merge_intervals
from tests.support import assert_same_rows, day, create_df, settings, to_tuples

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def create_skewed_df(spark, hot_key: str, copies: bool = False):
    """Create 60,000 rows in one partition, with the hot key on every third row.

    If `copies` is true, the hot-key rows are exact duplicates.
    """
    return spark.range(0, 60_000, 1, 1).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key",
        f"if(id % 3 = 0 AND {copies}, 0, id) AS id",
    )


def get_max_partition_share(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id()).agg(F.count("*")).collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("distinct_by", [(), ("id",)])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_lookup_join_distributes_hot_key(spark, hot_key, distinct_by):
    df = create_skewed_df(spark, hot_key, copies=not distinct_by)
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS value")
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = joins.salted_lookup_join(df, lookup_df, "key", distinct_by)
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
        assert (
            get_max_partition_share(joined_df.where("value IS DISTINCT FROM 1")) < 0.2
        )


@pytest.mark.parametrize("distinct_by", [(), ("id",)])
def test_join_all_matches_distributes_hot_key_and_keeps_unmatched_rows_once(
    spark, distinct_by
):
    df = create_df(spark, "key BIGINT, label STRING", zip([7, 7, 1, 3, None], "abcde"))
    matches_df = create_skewed_df(spark, "7", copies=not distinct_by)
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = joins.join_all_matches(df, matches_df, "key", distinct_by)
        assert_same_rows(joined_df, df.join(matches_df, "key", "left"))
        assert get_max_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("is_small", [True, False])
def test_lookup_join_matches_left_join_with_or_without_broadcast(
    spark, monkeypatch, is_small
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: is_small)
    df = create_skewed_df(spark, "7")
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        joins.lookup_join(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
    )


def test_broadcast_size_counts_string_bytes_and_duplicate_rows(spark):
    df = spark.range(1000).selectExpr("repeat('é', 500) AS text")
    assert joins.fits_broadcast(df, limit=1_100_000)
    assert not joins.fits_broadcast(df, limit=1_000_000)
    assert joins.fits_broadcast(df.limit(0), limit=0)


def test_latest_value_ranks_nulls_last(spark):
    rows = [(1, "old", day(0)), (1, "a", day(1)), (1, "b", day(1)), (1, None, day(1))]
    rows += [
        (1, "z", None),
        (2, "named", day(0)),
        (2, None, day(1)),
        (3, "undated", None),
    ]
    actual = get_latest_value(
        create_df(spark, "id INT, name STRING, at DATE", rows), "id", "name", "at"
    )
    assert_same_rows(
        actual, [(1, day(1), "b"), (2, day(1), None), (3, None, "undated")]
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_global_rank_and_running_total_span_partitions(spark, size):
    df = spark.range(size).selectExpr("id", "if(id % 3 = 0, 50, id % 97) AS amount")
    with settings(spark, SHUFFLE_JOIN_CONF):
        actual = add_global_rank(df, [F.desc("amount"), "id"], "rank", amount="amount")
    ordered = sorted(to_tuples(df), key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(amount for _, amount in ordered))
    expected = [
        (*row, n + 1, running_totals[n], running_totals[-1])
        for n, row in enumerate(ordered)
    ]
    assert_same_rows(actual, expected)


def test_apportion_preserves_totals(spark):
    rows = [(1, 100, name, 1) for name in "abc"] + [(2, -5, "a", 1), (2, -5, "b", 3)]
    rows += [(3, 10**18, "a", 10**18), (3, 10**18, "b", 2 * 10**18)]
    weights_df = create_df(
        spark, "id INT, amount BIGINT, name STRING, weight BIGINT", rows
    )
    actual = apportion(weights_df, ["id"], "amount", "weight", "name").orderBy(
        "id", "name"
    )
    third = 10**18 // 3
    assert [row.share for row in actual.collect()] == [
        34,
        33,
        33,
        -1,
        -4,
        third,
        2 * third + 1,
    ]


def test_merges_adjacent_overlapping_and_nested_intervals(spark):
    intervals = [(0, 9), (2, 3), (5, 10), (11, 11), (13, 14)]
    df = create_df(
        spark,
        "id INT, a DATE, b DATE, n INT",
        [(1, day(a), day(b), 1) for a, b in intervals],
    )
    expected = [(1, day(0), day(11), 4), (1, day(13), day(14), 1)]
    assert_same_rows(merge_intervals(df, ["id"], "a", "b", ["n"]), expected)


def test_forward_fill_stops_at_next_row_or_max_age(spark):
    df = create_df(spark, "id INT, at DATE", [(1, day(0)), (1, day(2)), (1, day(9))])
    actual = forward_fill(df, ["id"], "at", max_age=2).select("as_of", "at")
    source_offsets = {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 9: 9, 10: 9, 11: 9}
    assert_same_rows(
        actual, [(day(as_of), day(source)) for as_of, source in source_offsets.items()]
    )


def test_decayed_sum_is_numerically_stable_over_decades(spark):
    rng = Random(1)
    offset = 0
    total = 0.0
    expected = []
    for step in range(6000):
        gap = 31 if step == 5000 else rng.choice([1, 1, 2, 29 if step % 50 == 0 else 3])
        amount = rng.uniform(0.01, 1000)
        offset = offset + gap
        total = amount + (total * 0.8**gap if gap <= 29 else 0)
        expected.append((1, day(offset), amount, total))
    df = create_df(
        spark, "id INT, at DATE, amount DOUBLE", [row[:3] for row in expected]
    )
    assert_same_rows(
        add_decayed_sum(df, ["id"], "at", "amount", 0.8, max_pause=28), expected
    )


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = Random(1).sample(range(300), 300)
    edges_df = create_df(
        spark, "a BIGINT, b BIGINT", [*pairwise(chain), (-1, -2), (-2, -1), (500, 500)]
    )
    star_edges_df = spark.range(1001, 201_000).selectExpr("1000L AS a", "id AS b")
    actual = connected_components(edges_df.union(star_edges_df))
    summary_df = actual.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [(0, 299, 300), (1000, 200_999, 200_000), (-2, -1, 2)]
    assert_same_rows(summary_df.drop("component"), expected)
