"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
claim their next free slot round-robin. Slot counts differ by at most one, and adding or removing a
shard moves few rows between the others. Assigning a row takes one hash and one lookup.
"""

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.literals import array_literal_sql
from spendloom.llm.columns import pack_columns
from spendloom.storage.layout import parquet_writer

DEFAULT_SLOTS = 65_537
# Caps the broadcast lookup table, whose size is independent of the input data.
MAX_SLOTS = 2**21


def build_shard_lookup(shards: Sequence[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard assigned to each slot. The result is independent of the order of ``shards``."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("give between one shard and one per slot, each of them once")
    preferences = {
        shard: _iter_slot_preferences(shard, slots) for shard in sorted(shards)
    }
    shard_by_slot: dict[int, int] = {}
    for shard in islice(cycle(preferences), slots):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def _iter_slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Iterate slots in the shard's preference order. Any stride covers all, as ``slots`` is prime."""
    digest = blake2b(str(shard).encode(), digest_size=16).digest()
    offset = int.from_bytes(digest[:8])
    stride = int.from_bytes(digest[8:]) % (slots - 1) + 1
    return (position % slots for position in count(offset % slots, stride))


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    key_columns: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, determined only by ``key_columns``.

    No shuffle is needed. Rows with equal keys, including null keys, share a shard, and none are
    dropped. Texts of any length pass through, and empty input returns an empty result.
    """
    lookup_sql = array_literal_sql(build_shard_lookup(shards, slots), "INT")
    lookup = df.sparkSession.sql(f"SELECT posexplode({lookup_sql}) AS (slot, shard)")
    slot = F.pmod(F.xxhash64(*key_columns), F.lit(slots)).cast("int")
    return (
        df.select(pack_columns(df, lookup.columns), slot.alias("slot"))
        .join(F.broadcast(lookup), "slot", "left")
        .select("row.*", "slot", "shard")
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write :func:`assign_shards` output to a new ``path``, partitioned by shard, and read it back.

    Files are sorted by slot. A small shard gets one file, while a shard skewed by a hot key is
    written by several tasks.
    """
    rebalanced = df.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")
    parquet_writer(rebalanced).partitionBy("shard").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
