"""Load tables from a warehouse or a plain Parquet folder."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.schemas import RAW_SCHEMAS
from spendloom.storage.folders import Folder
from spendloom.storage.warehouse import Release, Warehouse

Tables = Mapping[str, DataFrame]


class ParquetTables(Tables):
    """Raw tables stored as ``<folder>/<name>.parquet``, read lazily with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def __contains__(self, name: object) -> bool:
        return name in RAW_SCHEMAS and Folder(self._spark, self.path(name)).exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in RAW_SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, folder: str) -> Release | ParquetTables:
    """Return the live warehouse tables in ``folder``, falling back to its raw Parquet tables."""
    return Warehouse(spark, str(folder)).live() or ParquetTables(spark, str(folder))
