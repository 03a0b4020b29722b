"""Utilities for processing Arrow batches in size-bounded slices within Spark tasks.

Sequences of texts or lists are stored as one flat array with ``offsets``: item ``i`` spans
``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.columns import text_or_empty

# Sized so that working arrays with one or two numbers per input byte fit in the CPU cache.
SLICE_BYTES = 2**17
# Per-row overhead added to the text size, so that slices of very short texts are bounded too.
_ROW_BYTES = 256
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's maximum Arrow batch size to 2 MB unless it is already configured.

    Spark's default 64 MB batch is held in several copies, off-heap and in each worker, and has no
    benefit when tasks process slices. The batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "2m")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task's generator to release unused memory to the OS once it is exhausted.

    Workers are reused across tasks, and the Arrow and NumPy allocators retain freed memory.
    Without this, every idle worker would stay at the peak memory usage of its largest task.
    """

    @wraps(task)
    def wrapper(batches: Iterator, **kwargs) -> Iterator:
        yield from task(batches, **kwargs)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def map_texts(
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    texts: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to one value using an Arrow UDF.

    Each task calls ``mapper_factory`` once to create the function applied to its slices.
    """

    @releasing_memory
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            yield from (
                mapper(batch[row_slice])
                for row_slice in slice_by_bytes(batch, slice_bytes)
            )

    return F.arrow_udf(apply, result_type)(texts)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices of about ``target_bytes``. A longer text ends its slice, unsplit."""
    starts = flatten_binary_array(texts)[1][:-1] + _ROW_BYTES * np.arange(len(texts))
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // target_bytes).tolist())
    ]


def repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort within partitions by ``key``, as :func:`rebatch_by_group` requires."""
    return rows.repartition(key).sortWithinPartitions(key)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``rows`` rows each without splitting a group."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        group_starts = run_starts(batch[key].to_numpy())
        boundaries = np.union1d(
            group_starts[run_starts(group_starts // rows)], group_starts[-1:]
        ).tolist()
        yield from (batch[start:end] for start, end in pairwise(boundaries))
        carryover = [batch[start:] for start in boundaries[-1:]]
    yield from carryover


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a binary array that contains no nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_array(**columns) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 texts to code points and offsets, padding each with a space on both sides."""
    decoded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return code_points.astype(np.intp), lengths_to_offsets(
        [len(text) for text in decoded]
    )


def build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all characters up to the maximum of ``code_points``, and their lowercase code points.

    Both arrays are indexed by code point, for building lookup tables of any character property.
    """
    lowercase = np.arange(code_points.max(initial=127) + 1, dtype=np.uint32)
    characters = lowercase.copy().view("U1")
    is_upper = np.strings.isupper(characters)
    lowercase[is_upper] = [
        ord(char.lower()[0]) for char in characters[is_upper].tolist()
    ]
    return characters, lowercase


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_in_sorted(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``hashes`` in ``sorted_hashes`` and return the indices of the matches in each."""
    prefilter = np.zeros(2**16, bool)
    prefilter[sorted_hashes & 0xFFFF] = True
    candidates = np.flatnonzero(prefilter[hashes & 0xFFFF])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, hashes[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positions covered by each span, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(run_starts(values), len(values))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values, splitting runs at item boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
