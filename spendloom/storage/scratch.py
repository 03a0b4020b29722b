"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from spendloom.session import is_single_machine, unless_configured
from spendloom.storage.folders import Folder
from spendloom.storage.layout import parquet_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a single-machine session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not path:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="spendloom-")
    if not current_dir:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    return get_checkpoint_folder(spark).temporary_child(prefix).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results that are read repeatedly."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table so that join planning uses its actual size.

    Spark then broadcasts it if the files are under the broadcast threshold, and otherwise uses a
    shuffle join that can split skewed keys at runtime. The upstream shuffle files are never read
    again, so Spark is configured to clean them up immediately. ``options`` are passed to the
    Parquet writer.
    """
    return _stored(_cleanup_stack.get(), rows, **options)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that this thread wrote inside the block.

    Yields a function that materializes a table in the enclosing scope, so it outlives the block.
    """
    materialize = partial(_stored, _cleanup_stack.get())
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield materialize


def stored_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to return its result as a scratch table and delete its intermediates."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with working_tables() as materialize:
            return materialize(compute(*args, **kwargs))

    return wrapper


def _stored(removals: ExitStack | None, rows: DataFrame, **options: str) -> DataFrame:
    spark = rows.sparkSession
    path = (
        get_checkpoint_folder(spark).temporary_child("table", removals) / "rows"
    ).path
    with unless_configured(spark, _SHUFFLE_CLEANUP_CONF):
        parquet_writer(rows).options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
