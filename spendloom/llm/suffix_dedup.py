"""Exact substring deduplication across a corpus, using a bucketed suffix array.

A suffix array of a whole corpus would be many times its size. Suffixes are instead partitioned into
buckets by an anchor q-gram (see :mod:`suffix_buckets`), and only buckets with multiple members are
sorted:

1. Shuffle the anchors without their text. Windows whose anchor repeats are duplicate *candidates*.
2. Fetch the candidates' bytes and deduplicate identical regions and pieces, keeping the earliest.
3. Split buckets still skewed by boilerplate using longer anchors, and finally whole windows.
4. Refine each bucket within a single task and emit each window's first occurrence.

A candidate that is not a first occurrence is a duplicate. Hashes are used only for partitioning;
matches are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.batches import (
    binary_array,
    releasing_memory,
    run_offsets,
    slice_by_bytes,
    repartition_and_sort,
    text_bytes,
    rebatch_by_group,
)
from spendloom.llm.columns import (
    DOCUMENT_KEY,
    pack_columns,
    document_key,
    expand_struct,
)
from spendloom.llm.suffix_buckets import (
    GRAM_BYTES,
    split_into_pieces,
    find_first_occurrences,
)
from spendloom.operators.joins import lookup_join
from spendloom.session import get_shuffle_partitions
from spendloom.storage.scratch import scratch_table, stored_result

RESULT_COLUMNS = ("removed", "kept_bytes")
# Bytes of input text per shard of anchors, which bounds a task's memory usage.
SHARD_BYTES = 2**23
_COMBINE_BUFFER_BYTES = 2**22
_OCCURRENCE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("anchor", *DOCUMENT_KEY, "span")]
)
_SPAN_SCHEMA = "doc BIGINT, variant BIGINT, span BIGINT"
_REGION_SCHEMA = "doc BIGINT, variant BIGINT, start BIGINT, bytes BINARY"
_PIECE_SCHEMA = f"{_REGION_SCHEMA}, anchor BIGINT"

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 100,
    max_bucket: int = 2000,
    whole_characters: bool = False,
) -> DataFrame:
    """Return every row of ``documents`` (``doc_id``, ``text``) with repeated passages removed.

    Texts are processed as UTF-8 bytes. A byte is removed if it is covered by a ``length``-byte
    substring that also starts earlier: in a document with a smaller id, or earlier in the same
    one. Substrings are matched against the original input, may overlap, and never cross documents.

    Adds ``removed``, the maximal removed ranges from ``start`` to ``end``, and ``kept_bytes``. With
    ``whole_characters``, partially covered characters are kept so that the output is valid UTF-8.
    Buckets with more than ``max_bucket`` pieces are split; this does not affect the result.

    Null texts are treated as empty. Null ids sort last, and different texts with the same id are
    ordered by their hash. Rows with the same id and text count as one document, and each gets its
    result. Long texts are not truncated. Empty input gives an empty result.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}")
    document_spans = _find_candidate_and_first_spans(
        documents.select(*document_key(), text_bytes()), length, max_bucket
    )

    @F.arrow_udf("removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY")
    @releasing_memory
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for chunk in slice_by_bytes(columns[0]):
                yield _remove_duplicate_spans(
                    *(column[chunk] for column in columns), length, whole_characters
                )

    return (
        documents.select(pack_columns(documents, RESULT_COLUMNS), *document_key())
        .join(document_spans, list(DOCUMENT_KEY), "left")
        .withColumn("text", F.col("row.text"))
        .select(
            "row.*", expand_struct(remove_spans(text_bytes(), "suspects", "firsts"))
        )
    )


@stored_result
def _find_candidate_and_first_spans(
    texts: DataFrame, length: int, max_bucket: int
) -> DataFrame:
    """Return candidate spans (``suspects``) and the first occurrences among them (``firsts``).

    The result has one row per document that has candidates.
    """
    anchor_bytes, *longer_anchor_widths = length // 3, length * 4 // 5, length
    candidates = scratch_table(_find_candidate_spans(texts, length, anchor_bytes))
    # Materialize the regions to free the texts' shuffle data before the pieces need the space.
    regions = scratch_table(
        texts.join(candidates, list(DOCUMENT_KEY)).mapInArrow(
            partial(_extract_candidate_regions, length=length), _REGION_SCHEMA
        )
    )
    split_regions = partial(_split_regions, length=length, anchor_bytes=anchor_bytes)
    pieces = _deduplicate_passages(regions, "bytes").mapInArrow(
        split_regions, _PIECE_SCHEMA
    )
    first_occurrences = (
        repartition_and_sort(
            _build_bounded_buckets(pieces, length, longer_anchor_widths, max_bucket),
            "anchor",
        )
        .mapInArrow(partial(_find_first_occurrence_spans, length=length), _SPAN_SCHEMA)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("span").alias("firsts"))
    )
    return candidates.join(first_occurrences, list(DOCUMENT_KEY), "left")


def _find_candidate_spans(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return each document's spans of windows whose anchor occurs more than once in the corpus."""
    total_bytes = texts.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
    shards = max(
        total_bytes // SHARD_BYTES, 8 * get_shuffle_partitions(texts.sparkSession)
    )
    emit_occurrences = partial(
        _emit_anchor_occurrences,
        length=length,
        anchor_bytes=anchor_bytes,
        shards=shards,
    )
    return (
        texts.mapInArrow(
            emit_occurrences, "shard BIGINT, is_settled BOOLEAN, sightings BINARY"
        )
        .groupBy("shard")
        .applyInArrow(_find_repeated_anchors, _SPAN_SCHEMA)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("span").alias("suspects"))
    )


def _build_bounded_buckets(
    pieces: DataFrame, length: int, anchor_widths: list[int], max_bucket: int
) -> DataFrame:
    """Deduplicate pieces and split buckets so that each anchor has at most ``max_bucket`` pieces."""
    bounded_buckets = []
    for anchor_bytes in anchor_widths:
        unique_pieces = scratch_table(_deduplicate_passages(pieces, "anchor", "bytes"))
        skewed_anchors = scratch_table(
            unique_pieces.groupBy("anchor").count().where(f"count > {max_bucket}")
        )
        if skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, bounded_buckets, unique_pieces)
        with_counts = lookup_join(
            unique_pieces,
            skewed_anchors,
            "anchor",
            distinct_by=[*DOCUMENT_KEY, "start"],
        )
        bounded_buckets.append(with_counts.where("count IS NULL").drop("count"))
        split_regions = partial(
            _split_regions, length=length, anchor_bytes=anchor_bytes
        )
        pieces = with_counts.where("count IS NOT NULL").mapInArrow(
            split_regions, _PIECE_SCHEMA
        )
    return reduce(
        DataFrame.unionByName,
        bounded_buckets,
        _deduplicate_passages(pieces, "anchor", "bytes"),
    )


def _deduplicate_passages(passages: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the earliest passage per key, since later copies cannot contain a first occurrence."""
    return (
        passages.groupBy(*key_columns)
        .agg(F.min(F.struct(*DOCUMENT_KEY, "start")).alias("earliest"))
        .select("earliest.*", *key_columns)
    )


def _pack_span(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Pack the range of window starts ``[start, end)`` into a single 64-bit integer."""
    return start << 32 | end


def _unpack_spans(spans: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Unpack spans encoded by :func:`_pack_span` into starts and ends, sorted by start."""
    return np.divmod(np.array(sorted(spans or ()), np.int64), 2**32)


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. Both ``starts`` and ``ends`` must be ascending."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(zip([*starts[:1], *starts[gaps + 1]], [*ends[gaps], *ends[-1:]]))


def _combine_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrences of repeated anchors, and one representative occurrence per anchor.

    A representative that has already been emitted gets span 0, so it can be combined again
    without being emitted twice.
    """
    ordered = occurrences.take(np.argsort(occurrences["anchor"]))
    group_offsets = run_offsets(ordered["anchor"])
    sizes = np.diff(group_offsets)
    representatives = ordered.take(group_offsets[:-1])
    representatives["span"][sizes > 1] = 0
    return (
        ordered[np.repeat(sizes > 1, sizes) & (ordered["span"] != 0)],
        representatives,
    )


@releasing_memory
def _emit_anchor_occurrences(
    batches: Batches, length: int, anchor_bytes: int, shards: int
) -> Batches:
    """Yield anchor occurrences packed by shard, after a map-side combine.

    An anchor's shard receives one representative per chunk, however often the anchor occurs.
    """
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _COMBINE_BUFFER_BYTES):
            pieces = split_into_pieces(batch["text"][chunk], length, anchor_bytes)
            keys = (batch[name][chunk].to_numpy()[pieces.row] for name in DOCUMENT_KEY)
            occurrences = np.column_stack(
                [pieces.anchor, *keys, _pack_span(pieces.first, pieces.end)]
            )
            repeated, representatives = _combine_occurrences(
                occurrences.view(_OCCURRENCE_DTYPE).ravel()
            )
            yield _pack_by_shard(
                repeated, repeated["variant"] + repeated["doc"], shards, True
            )
            yield _pack_by_shard(
                representatives, representatives["anchor"], shards, False
            )


def _pack_by_shard(
    occurrences: np.ndarray, keys: np.ndarray, shards: int, is_known_repeat: bool
) -> pa.RecordBatch:
    # Keep a document's occurrences together to improve shuffle compression.
    order = np.argsort(keys % shards << 24 | occurrences["variant"] & 0xFFFFFF)
    shard_ids = keys[order] % shards
    packed = occurrences.take(order).view(np.uint8)
    offsets = run_offsets(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "is_settled": np.full(len(offsets) - 1, is_known_repeat),
            "sightings": binary_array(packed, offsets * _OCCURRENCE_DTYPE.itemsize),
        }
    )


@releasing_memory
def _find_repeated_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's occurrences of repeated anchors.

    Only one representative per anchor is kept in memory between batches.
    """
    representatives = np.empty(0, _OCCURRENCE_DTYPE)
    for batch in batches:
        known_repeats, unresolved = (
            np.frombuffer(
                b"".join(batch["sightings"].filter(mask).to_pylist()), _OCCURRENCE_DTYPE
            )
            for mask in (batch["is_settled"], pc.invert(batch["is_settled"]))
        )
        new_repeats, representatives = _combine_occurrences(
            np.concatenate([representatives, unresolved])
        )
        repeated = np.concatenate([known_repeats, new_repeats])
        yield pa.record_batch(
            {name: repeated[name] for name in (*DOCUMENT_KEY, "span")}
        )


@releasing_memory
def _extract_candidate_regions(batches: Batches, length: int) -> Batches:
    """Yield the bytes covered by each run of candidate windows, with the run's ``start``."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            rows, starts, regions = [], [], []
            for row, document in enumerate(batch[chunk].to_pylist(), chunk.start):
                for start, end in _merge_intervals(
                    *_unpack_spans(document["suspects"])
                ):
                    rows.append(row)
                    starts.append(start)
                    regions.append(document["text"][start : end + length - 1])
            keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            yield pa.record_batch({**keys, "start": starts, "bytes": regions})


@releasing_memory
def _split_regions(batches: Batches, length: int, anchor_bytes: int) -> Batches:
    """Split regions into pieces, each with its own ``start``, ``bytes`` and ``anchor``."""
    for batch in batches:
        for regions in (batch[chunk] for chunk in slice_by_bytes(batch["bytes"])):
            pieces = split_into_pieces(regions["bytes"], length, anchor_bytes)
            texts = regions["bytes"].to_pylist()
            piece_bounds = zip(
                pieces.row.tolist(), pieces.first.tolist(), pieces.end.tolist()
            )
            piece_bytes = [
                texts[row][start : end + length - 1] for row, start, end in piece_bounds
            ]
            yield pa.record_batch(
                {
                    **{name: regions[name].take(pieces.row) for name in DOCUMENT_KEY},
                    "start": regions["start"].to_numpy()[pieces.row] + pieces.first,
                    "bytes": pa.array(piece_bytes, pa.binary()),
                    "anchor": pieces.anchor,
                }
            )


@releasing_memory
def _find_first_occurrence_spans(batches: Batches, length: int) -> Batches:
    """Yield the spans of first occurrences. The input pieces must be sorted by anchor."""

    def build_span_batch(
        pieces: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        return pieces.select(DOCUMENT_KEY).append_column(
            "span", pa.array(_pack_span(starts, ends))
        )

    for batch in rebatch_by_group(batches, "anchor", rows=1024):
        bucket_sizes = np.diff(run_offsets(batch["anchor"].to_numpy()))
        is_singleton = np.repeat(bucket_sizes == 1, bucket_sizes)
        singletons = batch.filter(is_singleton)
        piece_starts = singletons["start"].to_numpy()
        window_counts = pc.binary_length(singletons["bytes"]).to_numpy() - length + 1
        yield build_span_batch(singletons, piece_starts, piece_starts + window_counts)
        to_refine = batch.filter(~is_singleton)
        to_refine = to_refine.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
        )
        rows, starts, ends = find_first_occurrences(to_refine["bytes"], length)
        piece_starts = to_refine["start"].to_numpy()[rows]
        yield build_span_batch(
            to_refine.take(rows), piece_starts + starts, piece_starts + ends
        )


def _remove_duplicate_spans(
    texts: pa.Array,
    candidate_spans: pa.Array,
    first_spans: pa.Array,
    length: int,
    whole_characters: bool,
) -> pa.Array:
    results = []
    for text, *spans in zip(
        texts.to_pylist(), candidate_spans.to_pylist(), first_spans.to_pylist()
    ):
        ranges = _find_duplicate_ranges(*spans, length) if spans[0] else []
        if whole_characters:
            ranges = [
                (
                    _align_to_char_boundary(text, start, 1),
                    _align_to_char_boundary(text, end, -1),
                )
                for start, end in ranges
            ]
        bounds = [
            0,
            *(bound for byte_range in ranges for bound in byte_range),
            len(text),
        ]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results.append((ranges, kept_bytes))
    range_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"removed": pa.list_(range_type), "kept_bytes": pa.binary()})
    )


def _find_duplicate_ranges(
    candidate_spans: list[int], first_spans: list[int] | None, length: int
) -> list[tuple[int, int]]:
    """Return the byte ranges covered by candidate windows that are not first occurrences.

    ``first_spans`` must be contained in ``candidate_spans``.
    """
    (starts, ends), (first_starts, first_ends) = _unpack_spans(
        candidate_spans
    ), _unpack_spans(first_spans)
    starts = np.sort(np.concatenate([starts, first_ends]))
    ends = np.sort(np.concatenate([ends, first_starts]))
    return _merge_intervals(starts[starts < ends], ends[starts < ends] + length - 1)


def _align_to_char_boundary(text: bytes, position: int, step: int) -> int:
    """Return the nearest UTF-8 character boundary in the direction of ``step``."""
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += step
    return position
