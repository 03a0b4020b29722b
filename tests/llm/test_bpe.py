"""Tests comparing chunked BPE encoding with the tokenizer's output on whole texts."""

from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendloom.llm import bpe, queries
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df

# Strings whose splitting or merging depends on the surrounding text.
EDGE_CASE_STRINGS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2003",
    ),
    *(
        "\u3000",
        "\u180e",
        "'s",
        "'ll",
        "'",
        "<|endoftext|>",
        "<|",
        "|>",
        "the",
        "ing",
        "A",
        "12",
    ),
    *("...", "é", "e\u0301", "ß", "©", "漢字", "あ", "😀", "\ufffd"),
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.get_tokenizer_path())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("shared_bytes", [0, 3000, 2**24])
def test_encode_matches_tokenizer_on_edge_cases(spark, tokenizer, shared_bytes):
    rng = Random(1)

    def make_edge_case_text(count: int) -> str:
        return "".join(rng.choices(EDGE_CASE_STRINGS, k=count))

    passages = [
        make_edge_case_text(800),
        random_text(rng, 500),
        "".join(rng.choices("漢字仮名交", k=3000)),
    ]
    texts = [None, "", " ", "x", "a" * 20_000, " " * 3000, random_text(rng, 50_000)]
    texts += [
        make_edge_case_text(200) + rng.choice(passages) + make_edge_case_text(200)
        for _ in range(100)
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    input_df = with_clashing_columns(make_documents(spark, rows))
    result = bpe.encode(
        input_df, queries.get_tokenizer_path(), shared_bytes, round_trip=True
    )
    assert_extra_columns_preserved(result, ["token_ids", "decoded"])
    result = result.collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.token_ids, row.decoded) == (
            encode_token_ids(tokenizer, row.text),
            row.text or "",
        )


def test_chunk_boundaries_are_stable_when_text_is_shifted():
    passage = random_text(Random(2), 2000)

    def split_chunks(text: str) -> set[str]:
        offsets = bpe.find_chunk_offsets(
            np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])
        )
        return {text[start:end] for start, end in zip(offsets, offsets[1:])}

    assert len(split_chunks(passage)) > 20
    assert (
        len(
            split_chunks(passage)
            - split_chunks(f"shifted by some bytes {passage} and more")
        )
        <= 3
    )


def test_decoding_handles_split_characters_and_missing_ids(spark, tokenizer):
    token_id_lists = [
        [],
        encode_token_ids(tokenizer, "😀")[:1],
        [50256, 262],
        [262, 60_000],
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in token_id_lists
    ]
    input_df = create_df(
        spark,
        "n INT, token_ids ARRAY<INT>",
        enumerate([*token_id_lists, None, [None, -5, 262]]),
    )
    result_df = bpe.decode(input_df, queries.get_tokenizer_path()).drop("token_ids")
    assert_same_rows(result_df, enumerate([*expected, "", " the"]))


def test_rejects_non_byte_level_tokenizer(spark):
    word_level_path = Path(queries.get_tokenizer_path()).with_name("word_bpe_49k.json")
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        bpe.encode(make_documents(spark, []), str(word_level_path))


def test_empty_table(spark):
    assert (
        bpe.encode(make_documents(spark, []), queries.get_tokenizer_path()).collect()
        == []
    )


def test_query_matches_tokenizer_on_sample(spark, sample, tokenizer):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    encoded = (
        (doc_id, text, encode_token_ids(tokenizer, text))
        for doc_id, text in load_sample_texts(sample).items()
    )
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.token_digests(spark, sample), expected)
