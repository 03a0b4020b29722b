"""Three strategies for incrementally maintaining a table from a stream.

None uses a watermark, because platforms report and restate rows weeks late and no row may be
dropped. Results therefore do not depend on batching, arrival order or restarts. A job's folder
holds its checkpoint (``progress``), output (``table``) and any running aggregates (``totals``).
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendloom.storage.folders import Folder
from spendloom.storage.scratch import checkpoint
from spendloom.streaming.arrivals import start_foreach_batch
from spendloom.streaming.upserts import UpsertTable


def read_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a streaming job's output table in ``folder`` as of its latest committed batch."""
    table = UpsertTable(Folder(spark, folder) / "table")
    if not table.exists:
        raise FileNotFoundError(f"no batch has been stored in {folder} yet")
    return table.read()


@dataclass(frozen=True)
class LiveTable(ABC):
    """Base class for applying a stream's micro-batches to an output table."""

    stream: DataFrame
    key: Sequence[str]

    def start(self, folder: str, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query in ``folder``; see ``arrivals.start_foreach_batch``."""
        root = Folder(self.stream.sparkSession, folder)
        return start_foreach_batch(
            self.stream,
            partial(self._absorb, *self._tables(root)),
            root,
            trigger_interval,
        )

    def catch_up(self, folder: str) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        spark = self.stream.sparkSession
        self.start(folder).awaitTermination()
        try:
            return read_live_table(spark, folder)
        except FileNotFoundError:
            return self._result(spark.createDataFrame([], self.stream.schema))

    def _tables(self, root: Folder) -> tuple[UpsertTable, UpsertTable]:
        return UpsertTable(root / "totals"), UpsertTable(root / "table")

    def _looked_up_by(self, folder: Folder, columns: Sequence[str]) -> UpsertTable:
        """Return a table bucketed for lookups, unless a date column allows file skipping."""
        has_date = any(
            dtype == "date" for _, dtype in self.stream.select(*columns).dtypes
        )
        return UpsertTable(folder, bucket_by=() if has_date else columns)

    def _result(self, df: DataFrame) -> DataFrame:
        return df

    @abstractmethod
    def _absorb(
        self,
        totals: UpsertTable,
        table: UpsertTable,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Apply a batch to the stored tables. Must be idempotent, as batches can be replayed."""


def _checkpoint_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return checkpoint(df.select(*columns).distinct())


def _upsert_aggregates(
    table: UpsertTable, batch_df: DataFrame, batch_id: int, key: Sequence[str]
) -> None:
    if table.has_batch(batch_id):
        # Spark saves aggregation state only when the batch is computed.
        batch_df.write.format("noop").save(mode="append")
    else:
        table.upsert(batch_id, batch_df, key)


@dataclass(frozen=True)
class AggregateTable(LiveTable):
    """A table that stores the rows of a streaming aggregation grouped by ``key``."""

    def _absorb(
        self,
        totals: UpsertTable,
        table: UpsertTable,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        _upsert_aggregates(table, batch_df, batch_id, self.key)


@dataclass(frozen=True)
class DerivedTable(LiveTable):
    """A table computed by applying ``derive`` to a streaming aggregation grouped by ``key``.

    ``derive`` must process each ``group`` independently, so that only the groups affected by a
    batch are recomputed. Rows that such a group no longer produces are deleted. For
    ``partition_by`` see :meth:`UpsertTable.read`; its columns must not be heavily skewed.
    """

    group: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()

    def _tables(self, root: Folder) -> tuple[UpsertTable, UpsertTable]:
        return self._looked_up_by(root / "totals", self.group), UpsertTable(
            root / "table"
        )

    def _result(self, df: DataFrame) -> DataFrame:
        return self.derive(df)

    def _absorb(
        self,
        totals: UpsertTable,
        table: UpsertTable,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        _upsert_aggregates(totals, batch_df, batch_id, self.key)
        if table.has_batch(batch_id):
            return
        changed_groups_df = (
            _checkpoint_distinct(totals.latest_changes(), self.group)
            if table.exists
            else None
        )
        derived_df = self.derive(totals.read(changed_groups_df, self.partition_by))
        table.upsert(batch_id, derived_df, self.group, cleared=changed_groups_df)


@dataclass(frozen=True)
class MergedTable(LiveTable):
    """A table with the same schema as its stream, whose rows ``fold`` merges per ``key``.

    The table doubles as the state: each batch is merged with the stored rows for its keys.
    """

    fold: Callable[[DataFrame], DataFrame]

    def _tables(self, root: Folder) -> tuple[UpsertTable, UpsertTable]:
        return UpsertTable(root / "totals"), self._looked_up_by(
            root / "table", self.key
        )

    def _result(self, df: DataFrame) -> DataFrame:
        return self.fold(df)

    def _absorb(
        self,
        totals: UpsertTable,
        table: UpsertTable,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        if table.has_batch(batch_id):
            return
        if table.exists:
            batch_df = table.read(_checkpoint_distinct(batch_df, self.key)).unionByName(
                batch_df
            )
        table.upsert(batch_id, self.fold(batch_df), self.key)
