"""Read or replay raw tables as file streams, and start streaming queries on them."""

import math
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendloom.session import get_local_shuffle_conf, unless_configured
from spendloom.sources.schemas import RAW_SCHEMAS
from spendloom.storage.folders import Folder
from spendloom.storage.layout import parquet_writer
from spendloom.storage.scratch import create_scratch_folder

# A streaming query copies the session config on start, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()

_MIN_ROWS_PER_TASK = 100_000
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State is never evicted, so it is kept on the executors' disks rather than on their heaps.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local or mounted disk, a plain rename is atomic and much cheaper than the default commit.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the raw table's declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str] = ("*",),
    batches: int = 3,
) -> DataFrame:
    """Replay a raw table as a stream of about ``batches`` micro-batches, e.g. for a backfill.

    Every row is emitted once, unchanged. Files are read in place unless there are too few to split
    into batches, in which case the required ``columns`` are first copied to smaller files.
    """

    def read_table(folder: str) -> DataFrame:
        return spark.read.schema(RAW_SCHEMAS[table]).parquet(folder)

    min_files = 2 * batches
    if len(read_table(path).inputFiles()) < min_files:
        df = read_table(path).selectExpr(*columns)
        path = f"{create_scratch_folder(spark, 'replay')}/{table}"
        num_rows = df.count()
        cores = spark.sparkContext.defaultParallelism
        num_files = max(min_files, min(num_rows // _MIN_ROWS_PER_TASK, batches * cores))
        parquet_writer(df).option(
            "maxRecordsPerFile", math.ceil(num_rows / num_files)
        ).parquet(path)
    return read_file_stream(
        spark, path, table, math.ceil(len(read_table(path).inputFiles()) / batches)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: Folder,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``.

    The query checkpoints under ``root`` and polls for new files every ``interval``, such as
    '1 minute'. Without an interval, it processes the available data and stops. After a restart,
    ``process_batch`` may receive the last batch again.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # Each shuffle partition opens a state store, and the default count is too high for one machine.
    conf = _ROCKSDB_STATE_CONF | get_local_shuffle_conf(root.spark)
    conf |= _CHECKPOINT_MANAGER_CONF if root.is_on_disk() else {}
    with _QUERY_START_LOCK, unless_configured(root.spark, conf):
        return writer.start(checkpointLocation=(root / "progress").path)
