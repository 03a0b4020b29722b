"""Detect duplicate keys in large tables where duplicates are rare."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.storage.scratch import scratch_table


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their ``count``. Nulls compare as equal."""
    return df.groupBy(*keys).count().where("count > 1")


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows whose key may be duplicated, with their ``count``.

    Only a 64-bit hash of the key is shuffled for the full table. There are no false negatives,
    but hash collisions can produce false positives, which grouping by key will reveal.
    """
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes = scratch_table(
        find_duplicate_keys(hashed, ["_key_hash"]).drop("count")
    )
    return (
        hashed.join(duplicate_hashes, "_key_hash", "left_semi")
        .groupBy(*df.columns)
        .count()
    )
