"""Tests for each pipeline stage on the previous stage's output. All texts, including toxic ones, are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spendloom.llm.queries import get_tokenizer_path
from spendloom.storage.scratch import scratch_table
from tests.llm.support import make_documents, random_text, with_clashing_columns
from tests.support import create_df

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
RNG = Random(1)
SHARED_PASSAGE = random_text(RNG, 60, "aéöst")
CLEAN_DOCS = [(n, random_text(RNG, 100), "en", f"source {n % 2}") for n in range(200)]
TOXIC_DOCS = [
    (n, f"{random_text(RNG, 100)} you stupid idiot", "en", "forum")
    for n in range(200, 260)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (300, *CLEAN_DOCS[1][1:]),
    (301, f"{CLEAN_DOCS[2][1]} and more", None, None),
]
SHARED_PASSAGE_DOCS = [
    (n, f"{random_text(RNG, 90)}{n}{SHARED_PASSAGE}", None, None) for n in (310, 311)
]
EDGE_CASE_DOCS = [
    (320, None),
    (321, ""),
    (None, random_text(RNG, 100)),
    (322, random_text(RNG, 40_000)),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS[::2] + TOXIC_DOCS[:50]
    ]
    create_df(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            CLEAN_DOCS
            + TOXIC_DOCS
            + DUPLICATE_DOCS
            + SHARED_PASSAGE_DOCS
            + EDGE_CASE_DOCS,
        )
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    expected_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = scratch_table(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def count_id_text_pairs(rows) -> Counter:
    return Counter(tuple(row[:2]) for row in rows)


def test_removes_only_toxic_documents(stages):
    assert count_id_text_pairs(stages["toxicity"]) == count_id_text_pairs(
        CLEAN_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS + EDGE_CASE_DOCS
    )


def test_keeps_one_document_per_duplicate_group(stages):
    assert count_id_text_pairs(stages["minhash_near_dedup"]) == count_id_text_pairs(
        CLEAN_DOCS + SHARED_PASSAGE_DOCS + EDGE_CASE_DOCS
    )


def test_keeps_only_first_occurrence_of_repeated_passage(stages):
    rows = stages["suffix_array_dedup"]
    trimmed_doc = (311, SHARED_PASSAGE_DOCS[1][1].removesuffix(SHARED_PASSAGE))
    assert count_id_text_pairs(rows) == count_id_text_pairs(
        [*CLEAN_DOCS, SHARED_PASSAGE_DOCS[0], trimmed_doc, *EDGE_CASE_DOCS]
    )
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)


def test_mixing_samples_input_documents_with_replacement(stages):
    mixed_counts = count_id_text_pairs(stages["source_mixing"])
    assert (
        set(mixed_counts) < set(count_id_text_pairs(stages["suffix_array_dedup"]))
        and max(mixed_counts.values()) > 1
    )


def test_tokenizes_every_resampled_row(stages):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = stages["bpe_encoding"]
    assert count_id_text_pairs(rows) == count_id_text_pairs(stages["source_mixing"])
    assert all(row.token_ids == tokenizer.encode(row.text or "").ids for row in rows)


def test_empty_tables(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
