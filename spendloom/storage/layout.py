"""Parquet table layouts: partitioned by date and clustered by filter columns."""

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from spendloom.session import unless_configured
from spendloom.storage.folders import Folder
from spendloom.storage.gathering import rebalance_compressed

_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that skips checksum files on local or mounted disks.

    They double the file count, and Parquet has its own checksums. Other file systems are not
    affected.
    """
    return df.write.options(**_NO_CHECKSUM_OPTIONS)


def _compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd writer for persistent tables that dictionary-encodes only string columns.

    Numeric values repeat too rarely to benefit from dictionary encoding.
    """
    dict_key = "parquet.enable.dictionary"
    string_options = {
        f"{dict_key}#{name}": "true" for name, dtype in df.dtypes if dtype == "string"
    }
    return (
        parquet_writer(df)
        .option(dict_key, "false")
        .options(compression="zstd", **string_options)
    )


def date_partition_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes Spark for writing or listing date-partitioned tables.

    Opening a file costs more than processing a small partition, so small partitions are not all
    coalesced into one task. Listing a folder costs less than starting a task, so each task lists
    several. Compressed shuffle data expands tenfold when sorted, so the advisory partition size is
    reduced.
    """
    cores = spark.sparkContext.defaultParallelism
    return unless_configured(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        },
    )


@dataclass(frozen=True)
class Table:
    """A table's warehouse location and physical layout.

    Disable ``gather_days`` to skip the shuffle when the input is already partitioned by date.
    Enable ``packed`` to shuffle the rows as compressed Parquet blobs.
    """

    layer: str
    name: str
    day_column: str | None = None
    cluster_by: tuple[str, ...] = ()
    gather_days: bool = True
    packed: bool = False

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by date, keeping each small partition in one task and splitting large ones."""
        if self.packed:
            return rebalance_compressed(df, self.day_column, self.cluster_by)
        return df.hint("rebalance", self.day_column)

    def write(self, df: DataFrame, path: str) -> None:
        """Write the DataFrame to a path that does not exist yet."""
        self._writer(df).parquet(path)

    def overwrite_days(
        self, df: DataFrame, path: str, days_to_clear: Iterable[date] = ()
    ) -> None:
        """Overwrite the date partitions present in ``df`` and truncate those in ``days_to_clear``,
        leaving all other partitions unchanged."""
        if self.day_column is None:
            raise ValueError(f"{self.name} is not partitioned by day")
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite"
        )
        for day in days_to_clear:
            empty_df = df.drop(self.day_column).limit(0)
            empty_df.write.parquet(
                f"{path}/{self.day_column}={day.isoformat()}", "overwrite"
            )

    def is_by_day(self, spark: SparkSession, path: str) -> bool:
        """Return whether the stored data, if any, is partitioned by date."""
        return not any(
            name.endswith(".parquet") for name in Folder(spark, path).names()
        )

    def days(self, spark: SparkSession, path: str) -> list[date]:
        """List the partition dates without reading any data."""
        partition_pattern = re.compile(rf"{self.day_column}=(\d{{4}}-\d\d-\d\d)")
        matches = map(partition_pattern.fullmatch, Folder(spark, path).names())
        return [date.fromisoformat(match[1]) for match in matches if match]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.day_column is None:
            clustered_df = (
                df.sortWithinPartitions(*self.cluster_by) if self.cluster_by else df
            )
            return _compact_writer(clustered_df)
        if self.gather_days:
            df = self.gathered(df)
        # Sorting keeps Parquet min/max ranges narrow, enabling data skipping on the cluster keys.
        clustered_df = df.sortWithinPartitions(self.day_column, *self.cluster_by)
        return _compact_writer(clustered_df).partitionBy(self.day_column)
