"""Run the corpus operators with production settings on a directory of ``<table>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm import (
    bpe,
    embedding_dedup,
    language_id,
    line_quality,
    minhash,
    mixing,
    sharding,
    suffix_dedup,
    toxicity,
    url_filters,
)
from spendloom.llm.columns import text_or_empty
from spendloom.storage.scratch import create_scratch_folder

TOKENIZER_FILENAME = "byte_bpe_50k.json"
SHARDS = range(64)
# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def get_tokenizer_path() -> str:
    """Return the production vocabulary path, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def train_and_score_toxicity(documents: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table with a 20% holdout, then score the documents."""
    train_labels = read_table(documents.sparkSession, data_dir, "labels").where(
        ~in_fold(0, 5)
    )
    return toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, train_labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scored = train_and_score_toxicity(
        read_table(spark, data_dir, "documents"), data_dir
    )
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), *toxicity.RESULT_COLUMNS
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(documents, get_tokenizer_path(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.hash_token_ids(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passage deduplication counts and a digest of its remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return suffix_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and boilerplate counts, and whether it is kept."""
    return line_quality.evaluate_quality(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *line_quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster, and whether it is kept."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, based on the rule matching it or an alias."""
    rules = url_filters.create_rules_df(spark, URL_RULES)
    verdicts = url_filters.filter_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", *url_filters.RESULT_COLUMNS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and read them back with their slot and shard."""
    sharded = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return sharding.write_shards(
        sharded, f"{create_scratch_folder(spark, 'shards')}/documents"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.resample_and_shuffle(
        documents, mixing.compute_sampling_rates(documents)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = language_id.fit_language_model(documents.where(~held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the representative."""
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
