"""Tests for MinHash deduplication against a brute-force pairwise comparison."""

from random import Random

import pyarrow as pa
import pytest

from spendloom.llm import queries
from spendloom.llm.minhash import drop_near_duplicates, find_near_duplicates
from spendloom.llm.shingles import (
    build_probe_orders,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tests.llm.brute_force import reference_document_dedup
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    random_words,
    random_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("size", [8, 80, 2000])
def test_signatures_estimate_jaccard_similarity_regardless_of_sparsity(size):
    rng = Random(size)
    probe_orders = build_probe_orders(240)
    match_rates = []
    for _ in range(30):
        words = [str(rng.random()) for _ in range(size)]
        texts = [
            " ".join(tokens).encode() for tokens in (words, words[: size * 3 // 4])
        ]
        full_sig, subset_sig = compute_minhash_signatures(
            *compute_shingle_sets(pa.array(texts), 1), probe_orders
        )
        match_rates.append((full_sig == subset_sig).mean())
    assert sum(match_rates) / len(match_rates) == pytest.approx(0.75, abs=0.02)


def test_edge_cases_transitive_matches_and_skewed_groups_match_brute_force(
    spark, nothing_is_small
):
    rng = Random(1)
    boundary, chain, base = (random_words(rng, count) for count in (104, 700, 200))
    long_text = random_text(rng, 50_000)
    passage = random_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
    ]
    texts += [
        " ".join(boundary),
        " ".join(boundary[:79]),
        " ".join(boundary[26:]),
        long_text,
        f"{long_text} more",
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 12)]
    texts += [f"{passage} {random_text(rng, rng.randint(8, 30))}" for _ in range(150)]
    texts += [" ".join([*base, word]) for word in [""] * 99 + random_words(rng, 150)]
    texts_by_id = dict(zip(rng.sample(range(10**12), len(texts)), texts))
    result_df = find_near_duplicates(
        with_clashing_columns(make_documents(spark, texts_by_id.items()))
    )
    assert_same_rows(result_df, reference_document_dedup(texts_by_id))


def test_finds_edges_between_leaves_dissimilar_to_every_centre(spark):
    rng = Random(2)
    passage = random_text(rng, 104)
    other_passage = random_text(rng, 50)
    centre_texts = [
        f"{passage} {other_passage} {word}" for word in random_words(rng, 30)
    ]
    centre_texts += [f"{random_text(rng, 50)} {passage}" for _ in range(3)]
    texts = dict(
        enumerate(
            [f"{passage} {random_text(rng, 15)}" for _ in range(2)] + centre_texts
        )
    )
    result_df = find_near_duplicates(make_documents(spark, texts.items()))
    assert_same_rows(result_df, reference_document_dedup(texts))
    assert result_df.where("component_id = 0").count() == 2


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (random_text(Random(seed), 80) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (6, f"{text_a} x"),
        (None, text_a),
        (None, text_b),
        (5, text_c),
        (9, None),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, rows))
    )
    assert_extra_columns_preserved(deduped_df, ())
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(5, text_a), (None, text_b), (5, text_c), (9, None)],
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample):
    expected = reference_document_dedup(load_sample_texts(sample))
    assert_same_rows(queries.near_duplicate_documents(spark, sample), expected)
