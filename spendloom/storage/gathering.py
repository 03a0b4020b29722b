"""Rebalance a DataFrame by one column, compressing rows to reduce shuffle size."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

BUFFER_BYTES = 32 * 2**20


def rebalance_compressed(
    df: DataFrame,
    column: str,
    sort_by: Sequence[str] = (),
    buffer_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """Rebalance by a low-cardinality ``column`` with a compressed shuffle. Useful for large tables.

    Each task buffers ``buffer_bytes`` of rows at a time and shuffles the rows for each value as a
    single Parquet blob. Values that repeat when sorted by ``sort_by`` compress very well.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def encode_buffer(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).sort_by(
            [(k, "ascending") for k in (column, *sort_by)]
        )
        values, counts = pc.value_counts(table[column]).flatten()
        sizes, blobs = counts.to_pylist(), []
        for start, size in zip(accumulate(sizes, initial=0), sizes):
            sink = pa.BufferOutputStream()
            pq.write_table(
                table.slice(start, size), sink, compression="zstd", use_dictionary=False
            )
            blobs.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            {"value": values, "content": pa.array(blobs, pa.binary())}
        )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            size += batch.nbytes
            if size >= buffer_bytes:
                yield encode_buffer(buffer)
                buffer, size = [], 0
        if buffer:
            yield encode_buffer(buffer)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["content"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(blob.as_buffer()))
                yield from parquet_file.iter_batches(use_threads=False)

    blob_schema = (
        StructType()
        .add("value", df.schema[column].dataType)
        .add("content", BinaryType())
    )
    return (
        df.mapInArrow(compress, blob_schema)
        .hint("rebalance", "value")
        .mapInArrow(decompress, df.schema)
    )
