"""Pipeline that turns raw documents into a shuffled, tokenised training corpus.

The stages filter toxic documents, drop near duplicates, remove repeated passages, resample the
sources to their target weights, and tokenise the text. Each stage takes a session, the previous
stage's output, and the directory of input tables. All stages but the last preserve their input
columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm import bpe, minhash, mixing, suffix_dedup
from spendloom.llm.batches import configure_arrow_batch_size
from spendloom.llm.columns import packed, unpack_original
from spendloom.llm.queries import (
    read_table,
    train_and_score_toxicity,
    get_tokenizer_path,
)
from spendloom.storage.scratch import scratch_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on ``labels``; null text counts as empty."""
    configure_arrow_batch_size(spark)
    return unpack_original(
        train_and_score_toxicity(packed(docs), sf_dir).where("predicted = 0")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Texts without words are all kept."""
    configure_arrow_batch_size(spark)
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages from each text and update ``n_chars``, keeping all rows.

    Multi-byte characters are never split. A text may end up empty, and a null text stays null.
    """
    configure_arrow_batch_size(spark)
    deduped_df = suffix_dedup.remove_repeated_passages(
        packed(docs), whole_characters=True
    )
    text = F.col("kept_bytes").cast("string")
    updated_row = F.col("original").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.size("removed") > 0, updated_row).otherwise(F.col("original"))
    return unpack_original(deduped_df.withColumn("original", output_row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upweighting small sources. Repeated rows keep their ``doc_id``."""
    return unpack_original(
        mixing.resample_and_shuffle(
            packed(docs, "source"), mixing.compute_sampling_rates(docs)
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to each row; null or empty text yields no tokens."""
    configure_arrow_batch_size(spark)
    encoded_df = bpe.encode(docs, get_tokenizer_path())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
