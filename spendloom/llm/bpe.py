"""BPE encoding and decoding, with a broadcast cache for chunks shared across documents.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same
chunks regardless of its position. Chunks are counted across the corpus; those that occur in
multiple documents are encoded once and broadcast, most frequent first, up to a size budget. Tasks
encode the remaining chunks locally. A chunk boundary may fall inside a token, so boundaries are
then re-encoded until the result exactly matches encoding the whole text. The shared chunks are the
only text that is shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.batches import (
    binary_array,
    flatten_binary_array,
    list_array,
    lengths_to_offsets,
    find_parent_indices,
    map_texts,
    find_in_sorted,
    expand_spans,
    releasing_memory,
    run_starts,
    slice_by_bytes,
    struct_array,
)
from spendloom.llm.byte_bpe import (
    NO_TOKEN,
    Encoder,
    read_vocabulary,
    decode_to_bytes,
    find_word_offsets,
)
from spendloom.llm.columns import expand_struct, columns_except, text_or_empty
from spendloom.llm.hashing import rolling_hashes, span_hashes
from spendloom.storage.scratch import scratch_table, working_tables

HASHED_BYTES = 16
MIN_CHUNK_BYTES = 32
MEAN_CHUNK_BYTES = 256
# Larger batches have a lower proportion of distinct words to tokenize.
_ENCODE_BATCH_BYTES = 2**21


def encode(
    documents: DataFrame,
    tokenizer_file: str,
    shared_bytes: int = 2**24,
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column that matches the tokenizer's own output for the full ``text``.

    No tokens are added, and there is no truncation or padding; special tokens already in the text
    are recognized. ``shared_bytes`` limits the text size of the broadcast chunks and does not
    affect the result. ``round_trip`` also adds a ``decoded`` column, as produced by :func:`decode`.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD before
    encoding. Duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    sc = documents.sparkSession.sparkContext
    get_encoder = _make_encoder_provider(sc, tokenizer_file)
    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    chunk_cache = sc.broadcast(
        _build_chunk_cache(documents.select(text), get_encoder, shared_bytes)
    )
    # Arrow would otherwise retain the memory of the collected chunks for the rest of the job.
    pa.default_memory_pool().release_unused()

    def make_batch_fn():
        return partial(
            _encode_texts, get_encoder(), chunk_cache.value.combine_chunks(), round_trip
        )

    output_types = {"token_ids": "ARRAY<INT>"} | (
        {"decoded": "STRING"} if round_trip else {}
    )
    encoded = map_texts(
        make_batch_fn,
        ", ".join(map(" ".join, output_types.items())),
        text,
        _ENCODE_BATCH_BYTES,
    )
    return documents.select(
        *columns_except(documents, output_types), expand_struct(encoded)
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    token_bytes = df.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)[1]
    )

    @F.arrow_udf("STRING")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, token_bytes.value)

    return df.select(
        *columns_except(df, ["decoded"]), decode_udf("token_ids").alias("decoded")
    )


def hash_token_ids(ids: Column) -> Column:
    """Return the SHA-256 hex digest of the comma-separated decimal ids."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)


def _make_encoder_provider(
    sc: SparkContext, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Return a getter that caches an encoder in each worker's broadcast copy, across tasks."""
    vocabulary = sc.broadcast(read_vocabulary(tokenizer_file))
    encoder_cache = sc.broadcast([])

    def get_encoder() -> Encoder:
        if not encoder_cache.value:
            encoder_cache.value.append(Encoder(*vocabulary.value))
        return encoder_cache.value[0]

    return get_encoder


@working_tables()
def _build_chunk_cache(
    texts: DataFrame, encoder: Callable[[], Encoder], budget: int
) -> pa.Table:
    """Encode the most frequently shared chunks that fit within ``budget`` bytes.

    Return a table of ``fingerprint`` and packed ``ids``, sorted by fingerprint.
    """
    # Cache savings are proportional to a chunk's document frequency. Counts and tie-breakers are
    # coarsely bucketed so that the number of distinct priorities stays small for any corpus.
    priority = F.expr(
        "64 * floor(4 * log2(sum(n_documents))) + pmod(fingerprint, 64) AS priority"
    )
    chunk_stats = scratch_table(
        texts.mapInArrow(
            _count_chunks, "fingerprint BIGINT, n_bytes BIGINT, n_documents BIGINT"
        )
        .groupBy("fingerprint")
        .agg(
            F.expr("max(n_bytes) AS n_bytes"),
            F.expr("sum(n_documents) AS holders"),
            priority,
        )
        .where("holders > 1")
    )
    bucket_sizes = sorted(
        chunk_stats.groupBy("priority").sum("n_bytes").collect(), reverse=True
    )
    cumulative_bytes = accumulate(n_bytes for _, n_bytes in bucket_sizes)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(bucket_sizes, cumulative_bytes)
            if total > budget
        ),
        -1,
    )
    selected = (
        chunk_stats.where(F.col("priority") > cutoff).select("fingerprint").toArrow()
    )
    fingerprints = texts.sparkSession.sparkContext.broadcast(
        np.sort(selected["fingerprint"].to_numpy())
    )

    def make_batch_fn():
        return partial(_packed_ids, encoder())

    return (
        texts.mapInArrow(
            partial(_filter_chunks_by_fingerprint, wanted=fingerprints),
            "fingerprint BIGINT, chunk BINARY",
        )
        .dropDuplicates(["fingerprint"])
        .orderBy("fingerprint")
        .select(
            "fingerprint",
            map_texts(make_batch_fn, "BINARY", F.col("chunk")).alias("ids"),
        )
        .toArrow()
    )


def _packed_ids(encoder: Encoder, chunks: pa.Array) -> pa.Array:
    """Encode each chunk and pack its ids as bytes, using the smallest dtype for the vocabulary."""
    ids = _to_id_lists(encoder.encode(chunks), flatten_binary_array(chunks)[1])
    compact_ids = ids.values.to_numpy().astype(encoder.id_type)
    return binary_array(
        compact_ids.view(np.uint8), ids.offsets.to_numpy() * compact_ids.itemsize
    )


def _unpack_ids(encoder: Encoder, packed: pa.Array) -> pa.Array:
    data, offsets = flatten_binary_array(packed)
    compact_ids = data.view(encoder.id_type)
    return list_array(compact_ids.astype(np.int32), offsets // compact_ids.itemsize)


def find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return content-defined chunk boundaries merged with the text boundaries in ``offsets``."""
    hashes = rolling_hashes(data[:-1], HASHED_BYTES)
    cut_points = np.flatnonzero(hashes < 2**32 // MEAN_CHUNK_BYTES) + HASHED_BYTES
    cut_points = cut_points[data[cut_points] & 0xC0 != 0x80]
    cut_points = cut_points[
        cut_points - offsets[find_parent_indices(offsets, cut_points)]
        >= MIN_CHUNK_BYTES
    ]
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= MIN_CHUNK_BYTES], offsets
    )


def _split_into_chunks(texts: pa.Array) -> pa.RecordBatch:
    """Return one record per ``chunk``, in order, with its source ``row`` and ``fingerprint``."""
    data, offsets = flatten_binary_array(texts)
    chunk_offsets = find_chunk_offsets(data, offsets)
    return pa.record_batch(
        {
            "row": find_parent_indices(offsets, chunk_offsets[:-1]),
            "fingerprint": span_hashes(
                data, chunk_offsets[:-1], np.diff(chunk_offsets)
            ).view(np.int64),
            "n_bytes": np.diff(chunk_offsets),
            "chunk": binary_array(data, chunk_offsets),
        }
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _split_into_chunks(batch["text"][row_slice])
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


@releasing_memory
def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunks in _iter_chunks(batches):
        yield from (
            pa.table(
                chunks.filter(pc.greater_equal(chunks["n_bytes"], MIN_CHUNK_BYTES))
            )
            .group_by(["fingerprint", "n_bytes"], use_threads=False)
            .aggregate([("row", "count_distinct")])
            .to_batches()
        )


@releasing_memory
def _filter_chunks_by_fingerprint(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunks in _iter_chunks(batches):
        match_indices, _ = find_in_sorted(
            wanted.value, chunks["fingerprint"].to_numpy()
        )
        yield chunks.select(["fingerprint", "chunk"]).take(match_indices)


def _encode_texts(
    encoder: Encoder, shared: pa.Table, round_trip: bool, texts: pa.Array
) -> pa.Array:
    data, offsets = flatten_binary_array(texts)
    chunks = _split_into_chunks(texts)
    tokens = _tokenize_chunks(encoder, shared, chunks)
    _reencode_chunk_boundaries(
        encoder,
        tokens,
        data,
        offsets,
        lengths_to_offsets(chunks["n_bytes"].to_numpy())[:-1],
    )
    ids = _to_id_lists(tokens, offsets)
    if round_trip:
        return struct_array(token_ids=ids, decoded=_decode_ids(ids, encoder.spellings))
    return struct_array(token_ids=ids)


def _tokenize_chunks(
    encoder: Encoder, shared: pa.Table, chunks: pa.RecordBatch
) -> np.ndarray:
    """Tokenize each chunk independently and return the tokens indexed by byte offset.

    Cached ids are reused only if they decode to the chunk's bytes.
    """
    hit_indices, cache_indices = find_in_sorted(
        shared["fingerprint"].to_numpy(), chunks["fingerprint"].to_numpy()
    )
    cached_ids = _unpack_ids(
        encoder, shared["ids"].take(cache_indices).combine_chunks()
    )
    is_match = pc.equal(
        decode_to_bytes(cached_ids, encoder.spellings),
        chunks["chunk"].take(hit_indices),
    )
    is_cached = np.zeros(len(chunks), bool)
    is_cached[hit_indices] = is_match.to_numpy(zero_copy_only=False)
    cached_byte_mask = np.repeat(is_cached, chunks["n_bytes"].to_numpy())
    tokens = np.empty(len(cached_byte_mask), np.int32)
    tokens[cached_byte_mask] = encoder.laid_out(
        cached_ids.filter(is_match).flatten().to_numpy()
    )
    tokens[~cached_byte_mask] = encoder.encode(chunks["chunk"].filter(~is_cached))
    return tokens


def _reencode_chunk_boundaries(
    encoder: Encoder,
    tokens: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_starts: np.ndarray,
) -> None:
    """Re-encode a growing window around each chunk boundary in place until ``tokens`` is stable.

    Windows are aligned to word boundaries, so convergence guarantees an exact result.
    """
    word_offsets = find_word_offsets(data, offsets)
    low = find_parent_indices(word_offsets, chunk_starts)
    low = low[word_offsets[low] < chunk_starts]
    low = low[run_starts(low)]
    high = low + 1
    while len(low):
        lengths = word_offsets[high] - word_offsets[low]
        window = expand_spans(word_offsets[low], lengths)
        starts = lengths_to_offsets(lengths)
        reencoded = encoder.encode(binary_array(data[window], starts))
        changed = np.logical_or.reduceat(reencoded != tokens[window], starts[:-1])
        tokens[window] = reencoded
        low, high = low[changed], high[changed]
        row = find_parent_indices(offsets, word_offsets[low])
        low = low - (word_offsets[low] > offsets[row])
        high = high + (word_offsets[high] < offsets[row + 1])


def _to_id_lists(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    starts = np.flatnonzero(tokens != NO_TOKEN)
    return list_array(tokens[starts], np.searchsorted(starts, offsets))


def _decode_ids(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    texts = [
        text.decode(errors="replace")
        for text in decode_to_bytes(ids, token_bytes).to_pylist()
    ]
    return pa.array(texts, pa.string())
