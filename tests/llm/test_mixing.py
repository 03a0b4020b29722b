"""Tests for Poisson resampling against the exact distribution and the target source weights."""

from collections import Counter
from itertools import accumulate, count, pairwise, product
from math import exp, lgamma, log

import pytest

from spendloom.llm import queries
from spendloom.llm.mixing import (
    RESULT_COLUMNS,
    poisson_quantile,
    resample_and_shuffle,
    compute_sampling_rates,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, to_tuples

RATE_SCHEMA = "source STRING, rate DOUBLE"


def quantile(mean: float, probability: float) -> int:
    cdf = accumulate(exp(n * log(mean) - mean - lgamma(n + 1)) for n in count())
    return (
        next(
            n for n, cumulative_prob in enumerate(cdf) if cumulative_prob > probability
        )
        if mean
        else 0
    )


def test_poisson_quantile_is_exact_for_small_and_large_means(spark):
    means = [0.0, 1e-9, 0.3, 1.0, 7.5, 90.0, 20_000.0]
    cases = list(product(means, [1e-7, 0.2, 0.5, 0.9, 0.99999]))
    cases_df = create_df(spark, "mean DOUBLE, level DOUBLE", cases)
    result_df = cases_df.withColumn(
        "count", poisson_quantile(cases_df["mean"], cases_df["level"])
    )
    assert_same_rows(result_df, [(*case, quantile(*case)) for case in cases])


def test_sampling_rates_match_hand_computed_values(spark):
    docs_df = make_documents(
        spark, [(1, "é" * 7, None, "a"), (2, None, None, "a"), (3, "abc", None, None)]
    )
    assert_same_rows(
        compute_sampling_rates(docs_df),
        [("a", 16, 2 / 3, 5 / 6), (None, 4, 1 / 3, 5 / 3)],
    )
    weighted_rates_df = compute_sampling_rates(
        docs_df, {None: 3, "absent": 9}, epochs=2
    )
    assert_same_rows(weighted_rates_df, [("a", 16, 0.0, 0.0), (None, 4, 1.0, 10.0)])


def test_mix_matches_weights_and_order_is_independent_of_partitioning(
    spark, nothing_is_small
):
    sources = ["hot"] * 6000 + [None] * 900 + ["rare"] * 10 + ["unlisted"] * 90
    docs_df = make_documents(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )
    rates_df = compute_sampling_rates(docs_df, {"hot": 2, None: 1, "rare": 1})
    mixed = to_tuples(
        resample_and_shuffle(docs_df, rates_df).select("source", "doc_id", "copy")
    )
    source_counts = Counter(source for source, _, _ in mixed)
    assert source_counts == pytest.approx(
        {"hot": 3500, None: 1750, "rare": 1750}, rel=0.08
    )
    assert len(set(mixed)) == len(mixed)
    assert sum(a[0] != b[0] for a, b in pairwise(mixed)) > 0.55 * len(mixed)
    assert (
        to_tuples(
            resample_and_shuffle(docs_df.coalesce(1), rates_df).select(
                "source", "doc_id", "copy"
            )
        )
        == mixed
    )
    assert (
        to_tuples(
            resample_and_shuffle(docs_df, rates_df, seed=1).select(
                "source", "doc_id", "copy"
            )
        )
        != mixed
    )


def test_edge_case_rows_are_resampled_normally(spark):
    rows = [(None, None), (1, ""), (2, "long " * 50_000), (3, "twice"), (3, "twice")]
    docs_df = with_clashing_columns(
        make_documents(spark, [*rows, (4, "no rate", None, "null")])
    )
    mixed_df = resample_and_shuffle(
        docs_df, create_df(spark, RATE_SCHEMA, [(None, 20.0)])
    )
    assert_extra_columns_preserved(mixed_df, RESULT_COLUMNS)
    row_counts = Counter(to_tuples(mixed_df.select("doc_id", "text", "copy")))
    assert {row[:2] for row in row_counts} == set(rows)
    assert all(
        occurrences == rows.count(row[:2]) for row, occurrences in row_counts.items()
    )


def test_empty_table(spark):
    docs_df = make_documents(spark, [])
    assert (
        resample_and_shuffle(docs_df, compute_sampling_rates(docs_df)).collect() == []
    )


def test_query_returns_approximately_one_epoch(spark, sample):
    expected = queries.read_table(spark, sample, "documents").count()
    assert queries.source_mix(spark, sample).count() == pytest.approx(expected, rel=0.1)
