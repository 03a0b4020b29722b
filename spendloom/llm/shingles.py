"""Executor-side helpers for MinHash deduplication: word shingle sets and banded signatures."""

import numpy as np
import pyarrow as pa
import xxhash

from spendloom.llm.batches import (
    flatten_binary_array,
    list_array,
    lengths_to_offsets,
    expand_spans,
    run_starts,
    struct_array,
    find_true_runs,
)
from spendloom.llm.hashing import GOLDEN_64, splitmix64_mix, span_hashes


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes, with offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``size`` words produces one shingle, and a text with no words produces none.
    """
    data, offsets = flatten_binary_array(texts)
    starts, lengths = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_hashes = span_hashes(
        np.frombuffer(data.tobytes().lower(), np.uint8), starts, lengths
    )
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    shingle_starts = expand_spans(word_offsets[:-1], n_shingles)
    text_ends = np.repeat(word_offsets[1:], n_shingles)
    shingle_hashes = np.zeros(len(shingle_starts), np.uint64)
    for position in range(size):
        word_hash = word_hashes.take(shingle_starts + position, mode="clip") * (
            shingle_starts + position < text_ends
        )
        shingle_hashes = shingle_hashes * GOLDEN_64 + word_hash
    sorted_shingles = map(
        np.sort, np.split(splitmix64_mix(shingle_hashes), np.cumsum(n_shingles)[:-1])
    )
    shingle_sets = [shingles[run_starts(shingles)] for shingles in sorted_shingles]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return one signature row per set, using one-permutation hashing with optimal densification.

    Following Shrivastava (2017), the hash range is split into bins, and each bin keeps its minimum
    shingle hash. An empty bin copies the first non-empty bin in its own random ``probes`` order,
    which is shared by all sets. Two sets then match in any bin with probability equal to their
    Jaccard similarity.
    """
    n_bins, sizes = len(probes), np.diff(offsets)
    bins = ((shingles >> 32) * np.uint64(n_bins) >> 32).astype(np.int64)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + bins
    min_positions = run_starts(flat_indices)
    signatures = np.zeros((len(sizes), n_bins), np.uint64)
    is_filled = np.zeros(signatures.shape, bool)
    (
        signatures.ravel()[flat_indices[min_positions]],
        is_filled.ravel()[flat_indices[min_positions]],
    ) = (shingles[min_positions], True)
    rows, empty_bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for probe_bins in probes:
        if not len(rows):
            break
        is_hit = is_filled[rows, probe_bins[empty_bins]]
        signatures[rows[is_hit], empty_bins[is_hit]] = signatures[
            rows[is_hit], probe_bins[empty_bins[is_hit]]
        ]
        rows = rows[~is_hit]
        empty_bins = empty_bins[~is_hit]
    return signatures


def build_probe_orders(n_bins: int) -> np.ndarray:
    """Return the bin to probe per ``[attempt, bin]``. Columns are permutations, so probing terminates."""
    sort_keys = splitmix64_mix(
        (np.arange(n_bins * n_bins, dtype=np.uint64) + 1) * GOLDEN_64
    )
    return np.argsort(sort_keys.reshape(n_bins, n_bins), axis=0)


def sketches(texts: pa.Array, size: int, bands: int, probes: np.ndarray) -> pa.Array:
    """Return each text's ``n_shingles``, 128-bit shingle set ``digest`` and LSH bucket per band."""
    shingles, offsets = compute_shingle_sets(texts, size)
    banded_signatures = compute_minhash_signatures(shingles, offsets, probes).reshape(
        len(texts), bands, -1
    )
    buckets = np.arange(bands, dtype=np.uint64) * GOLDEN_64
    for values in banded_signatures.transpose(2, 0, 1):
        buckets = splitmix64_mix(buckets + values)
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    return struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        buckets=list_array(
            buckets.ravel().view(np.int64), np.arange(len(texts) + 1) * bands
        ),
    )


def shingle_lists(texts: pa.Array, size: int) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, size)
    return list_array(shingles.view(np.int64), offsets)
