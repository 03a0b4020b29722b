"""Vectorized hashing of byte strings, deterministic across machines and runs."""

import numpy as np

from spendloom.llm.batches import lengths_to_offsets, expand_spans

# Odd multipliers: 2**64 and 2**32 divided by the golden ratio.
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_32 = np.uint32(0x9E3779B1)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def eight_grams(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a big-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the 32-bit polynomial hash of every window of ``width`` symbols.

    ``width`` must be a power of two: instead of rolling one symbol at a time, each step merges
    adjacent windows to double their width. Only the high bits are well mixed.
    """
    hashes = (symbols.astype(np.uint32) + 1) * GOLDEN_32
    current_width = 1
    while current_width < width:
        multiplier = np.uint32(pow(int(GOLDEN_32), current_width, 2**32))
        hashes = hashes[:-current_width] * multiplier + hashes[current_width:]
        current_width *= 2
    return hashes


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    windows = eight_grams(data)

    def read_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return windows[positions] >> (8 * np.maximum(8 - remaining, 0)).view(np.uint64)

    hashes = (
        splitmix64_mix(read_blocks(starts, lengths))
        + lengths.view(np.uint64) * GOLDEN_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * expand_spans(np.ones_like(long_spans), n_extra_blocks)
    extra_blocks = read_blocks(
        starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
    )
    block_hashes = splitmix64_mix(
        extra_blocks ^ block_offsets.view(np.uint64) * GOLDEN_64
    )
    hashes[long_spans] += np.add.reduceat(
        block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
    )
    return hashes
