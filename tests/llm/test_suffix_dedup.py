"""Tests for suffix-array deduplication against a brute-force reference that tracks seen substrings."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm import queries
from spendloom.llm.suffix_buckets import compute_bucket_pointers, split_into_pieces
from spendloom.llm.suffix_dedup import RESULT_COLUMNS, remove_repeated_passages
from tests.llm.brute_force import reference_substring_dedup
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows

REPETITIVE_BYTES = st.lists(st.sampled_from([b"a", b"\0", b"abcab", b"a" * 9])).map(
    b"".join
)


def results(df) -> dict:
    return {
        row.doc_id: (list(map(tuple, row.removed)), row.kept_bytes)
        for row in df.collect()
    }


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(8, 40))
def test_bucket_pointers_rank_suffixes_up_to_depth(data, depth):
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    ranked = sorted(
        {
            (pointers[offset], data[offset : offset + depth])
            for offset in range(len(data) - depth + 1)
        }
    )
    assert [window for _, window in ranked] == sorted({window for _, window in ranked})
    assert len({pointer for pointer, _ in ranked}) == len(ranked)


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES), st.integers(1, 12))
def test_pieces_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_bytes
):
    pieces = zip(*split_into_pieces(pa.array(texts, pa.binary()), 12, anchor_bytes))
    covered_windows = [
        (row, offset, anchor)
        for row, start, end, anchor in pieces
        for offset in range(start, end)
    ]
    expected_windows = [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]
    assert [window[:2] for window in covered_windows] == expected_windows
    window_anchors = {
        (texts[row][offset : offset + 12], anchor)
        for row, offset, anchor in covered_windows
    }
    assert len(window_anchors) == len({window for window, _ in window_anchors})


def test_edge_cases_and_skewed_buckets_match_brute_force(spark, nothing_is_small):
    rng = Random(1)
    passage = random_text(rng, 60, "aéb€c😀")
    long_text = random_text(rng, 60_000)
    at_limit = random_text(rng, 40)[:100]
    below_limit = random_text(rng, 40)[:99]
    texts = [
        None,
        "",
        at_limit,
        f"<{at_limit}>",
        f"({below_limit})",
        f"[{below_limit}]",
        at_limit[:50],
        at_limit[50:],
    ]
    texts += [
        "a" * 5000,
        "ab" * 70,
        long_text,
        f"{long_text[200_000:]} {long_text[:9000]} {long_text[500:700]}",
    ]
    texts += [
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}" for _ in range(300)
    ]
    texts_by_id = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result_df = remove_repeated_passages(
        with_clashing_columns(make_documents(spark, texts_by_id.items())), max_bucket=10
    )
    assert_extra_columns_preserved(result_df, RESULT_COLUMNS)
    assert results(result_df) == reference_substring_dedup(texts_by_id, 100)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = random_text(Random(2), 50)
    other_text = random_text(Random(3), 50)
    rows = [(7, text), (7, text), (None, text), (8, other_text), (8, f"{other_text}!")]
    result_df = remove_repeated_passages(make_documents(spark, rows)).selectExpr(
        "doc_id", "size(removed)"
    )
    assert_same_rows(result_df, [(7, 0), (7, 0), (None, 1), (8, 0), (8, 1)])


def test_whole_characters_preserves_valid_utf8(spark):
    # In UTF-8, the leading characters share their last byte and the trailing characters share their first.
    rows = [(1, "é0123456789ä"), (2, "©0123456789ö")]
    actual = results(
        remove_repeated_passages(
            make_documents(spark, rows), length=10, whole_characters=True
        )
    )
    assert actual[2] == ([(2, 12)], "©ö".encode())


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_rejects_windows_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_passages(make_documents(spark, []), length=7)


def test_query_on_sample_data(spark, sample):
    texts = load_sample_texts(sample)
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (removed_spans, kept_bytes) in reference_substring_dedup(
            texts, 100
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, sample), expected)
