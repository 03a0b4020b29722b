"""Executor-side helpers for suffix-array deduplication: text splitting and bucket refinement.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* (minimizer) is the q-gram inside
it with the smallest hash, the leftmost on a tie, so identical windows have the same anchor at the
same offset. A *piece* is a run of consecutive windows that share one occurrence of an anchor. The
windows of a piece are all distinct, since each contains the anchor at a different offset.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendloom.llm.batches import (
    flatten_binary_array,
    find_parent_indices,
    expand_spans,
    run_offsets,
    run_starts,
    find_true_runs,
)
from spendloom.llm.hashing import eight_grams, rolling_hashes, span_hashes

GRAM_BYTES = 8
# Windows per block in the anchor search, sized so that the working arrays fit in the CPU cache.
_BLOCK_SIZE = 2**15


class Pieces(NamedTuple):
    """Parallel arrays of each piece's source row, window starts ``[first, end)`` and anchor hash."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def split_into_pieces(texts: pa.Array, length: int, anchor_bytes: int) -> Pieces:
    """Split texts into pieces so that every window belongs to exactly one piece."""
    data, offsets = flatten_binary_array(texts)
    boundaries, anchor_positions = _find_anchor_runs(data, length, anchor_bytes)
    starts = np.sort(
        np.concatenate([boundaries, offsets[:-1][np.diff(offsets) >= length]])
    )
    rows = find_parent_indices(offsets, starts)
    ends = np.minimum(np.append(starts, len(data))[1:], offsets[rows + 1] - length + 1)
    rows, starts, ends = (column[ends > starts] for column in (rows, starts, ends))
    hashes = span_hashes(
        data,
        anchor_positions[find_parent_indices(boundaries, starts)],
        np.full_like(rows, anchor_bytes),
    )
    return Pieces(
        rows, starts - offsets[rows], ends - offsets[rows], hashes.view(np.int64)
    )


def _find_anchor_runs(data: np.ndarray, length: int, anchor_bytes: int) -> np.ndarray:
    """Return the window starts where the anchor changes and the position of each new anchor."""
    grams_per_window = length - anchor_bytes + 1
    hashed_bytes = 1 << anchor_bytes.bit_length() - 1
    runs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        block = data[start : start + _BLOCK_SIZE + length - 1]
        hashes = rolling_hashes(block, hashed_bytes)[: len(block) - anchor_bytes + 1]
        rolling_min = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        boundaries = run_starts(rolling_min)
        runs.append(start + np.stack([boundaries, rolling_min[boundaries] % 2**31]))
    all_runs = np.concatenate(runs, axis=1)
    return all_runs[:, run_starts(all_runs[1])]


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Uses bucket-pointer refinement (Schuermann and Stoye, 2007). Suffixes are first bucketed by
    their leading q-gram. Each bucket is then sorted by the pointers of the suffixes at a fixed
    offset ahead, and split where those differ. The updated pointers are the next pass's sort keys,
    so the sorted depth doubles with each pass. Singleton buckets need no further sorting. The last
    offset is capped to end at exactly ``depth``, so each bucket is one group of identical windows.
    """
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = positions = np.arange(len(data))
    keys = eight_grams(data).astype(np.uint64)
    sorted_bytes = GRAM_BYTES
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_offsets = run_offsets(keys[order])
        sizes = np.diff(bucket_offsets)
        pointers[suffixes] = np.repeat(positions[bucket_offsets[:-1]], sizes)
        if sorted_bytes == depth:
            break
        needs_refinement = np.repeat(sizes > 1, sizes)
        suffixes = suffixes[needs_refinement]
        positions = positions[needs_refinement]
        offset = min(sorted_bytes, depth - sorted_bytes)
        keys = pointers[suffixes] * len(data) + pointers[suffixes + offset]
        sorted_bytes += offset
    return pointers[: len(data)]


def find_first_occurrences(
    pieces: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each run of windows not found in an earlier piece."""
    data, offsets = flatten_binary_array(pieces)
    window_starts = expand_spans(offsets[:-1], np.diff(offsets) - length + 1)
    buckets = compute_bucket_pointers(data, length)[window_starts]
    first_positions = np.full(len(data), len(data))
    np.minimum.at(first_positions, buckets, window_starts)
    is_first = np.zeros(len(data), bool)
    is_first[first_positions[buckets]] = True
    starts, counts = find_true_runs(is_first, offsets)
    rows = find_parent_indices(offsets, starts)
    return rows, starts - offsets[rows], starts + counts - offsets[rows]
