"""Exactly-once upserts from a stream into plain Parquet.

Each batch writes only its changed rows to a new folder, then a commit record listing the folders
that make up the table. Readers take each key from the latest folder containing it (merge-on-read).
A committed batch that Spark replays after a restart is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.operators.joins import semi_join_null_safe
from spendloom.session import get_shuffle_partitions
from spendloom.storage.folders import Folder
from spendloom.storage.layout import parquet_writer

MIN_BUCKETS = 8


class UpsertTable:
    """A table in which each batch replaces all rows for the keys it contains.

    Whenever ``fold_at`` folders cover the same number of batches, they are compacted into one.
    Reads then open few folders, and a row is rewritten only a logarithmic number of times.

    ``bucket_by`` names the key columns used for lookups. Each folder is hash-bucketed on them,
    and a lookup reads only the buckets for its keys. The first batch fixes the layout, with one
    bucket per shuffle partition and at least ``MIN_BUCKETS``.
    """

    def __init__(self, folder: Folder, fold_at: int = 8, bucket_by: Sequence[str] = ()):
        self._folder = folder
        self._fold_at = fold_at
        self._commit = (folder / "_commits").read_latest()
        if self.exists:
            self._buckets = self._commit.get("buckets")
        else:
            num_buckets = max(MIN_BUCKETS, get_shuffle_partitions(folder.spark))
            self._buckets = (
                {"by": list(bucket_by), "count": num_buckets} if bucket_by else None
            )

    @property
    def exists(self) -> bool:
        return self._commit is not None

    def has_batch(self, batch_id: int) -> bool:
        return self.exists and self._commit["number"] >= batch_id

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert a batch. Keys in ``cleared`` that have no row in ``df`` are deleted."""
        changes_df = df.selectExpr("*", "true AS _present")
        if cleared is not None and self.exists:
            changes_df = changes_df.unionByName(cleared, allowMissingColumns=True)
        changes_df = changes_df.selectExpr("*", f"{batch_id}L AS _batch")
        new_part = self._write(changes_df, batch_id, batches=1)
        parts = [*(self._commit["parts"] if self.exists else []), new_part]
        commit = {
            "key": list(key),
            "schema": changes_df.schema.jsonValue(),
            "newest": new_part,
        }
        while len(tier_parts := self._like_last(parts)) == self._fold_at:
            compacted_df = _get_latest_rows(self._scan(commit, tier_parts), key)
            num_batches = sum(part["batches"] for part in tier_parts)
            parts[-len(tier_parts) :] = [
                self._write(compacted_df, batch_id, num_batches)
            ]
        self._commit = (self._folder / "_commits").write_numbered(
            batch_id, {**commit, "parts": parts, "buckets": self._buckets}
        )

    def read(
        self, keys_df: DataFrame | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current rows. ``keys_df`` filters on columns that must be immutable per key.

        ``partition_by`` names the key columns that the caller will group by, so that one shuffle
        serves both the grouping and the selection of the latest rows.
        """
        parts = self._commit["parts"]
        df = self._scan(self._commit, parts, keys_df)
        if keys_df is not None:
            df = semi_join_null_safe(_prune_by_min_date(df, keys_df), keys_df)
        if partition_by:
            df = df.repartition(*partition_by)
        if len(parts) > 1:
            df = _get_latest_rows(df, self._commit["key"])
        return _drop_tombstones(df)

    def latest_changes(self) -> DataFrame:
        """Return the rows upserted by the latest batch."""
        return _drop_tombstones(self._scan(self._commit, [self._commit["newest"]]))

    @staticmethod
    def _like_last(parts: Sequence[dict]) -> list[dict]:
        return [part for part in parts if part["batches"] == parts[-1]["batches"]]

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(*self._buckets["by"]), F.lit(self._buckets["count"])
        ).alias("_bucket")

    def _write(self, df: DataFrame, batch_id: int, batches: int) -> dict:
        part = self._folder.new_child(f"batch-{batch_id}")
        if self._buckets:
            repartitioned_df = df.repartition(
                self._buckets["count"], *self._buckets["by"]
            )
            writer = parquet_writer(
                repartitioned_df.select("*", self._bucket())
            ).partitionBy("_bucket")
        else:
            writer = parquet_writer(df)
        writer.parquet(part.path)
        return {"name": part.path.rpartition("/")[2], "batches": batches}

    def _scan(
        self, commit: dict, parts: Sequence[dict], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read ``parts``, pruning buckets that cannot match ``keys_df`` if it is given."""
        folders = [self._folder / part["name"] for part in parts]
        if self._buckets:
            bucket_ids = range(self._buckets["count"])
            if keys_df is not None:
                bucket_ids = [
                    bucket_id
                    for (bucket_id,) in keys_df.select(self._bucket())
                    .distinct()
                    .collect()
                ]
            bucket_dirs = {f"_bucket={bucket_id}" for bucket_id in bucket_ids}
            folders = [
                part / name
                for part in folders
                for name in part.names()
                if name in bucket_dirs
            ]
        reader = self._folder.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*(folder.path for folder in folders))


def _get_latest_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    latest_batch = F.max("_batch").over(Window.partitionBy(*key))
    return (
        df.withColumn("_newest", latest_batch).where("_batch = _newest").drop("_newest")
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where("_present").drop("_batch", "_present")


def _prune_by_min_date(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter on the minimum dates in ``keys_df`` so that the scan can skip older files."""
    for name in (name for name, dtype in keys_df.dtypes if dtype == "date"):
        df = df.where(
            F.isnull(name) | (F.col(name) >= keys_df.agg(F.min(name)).scalar())
        )
    return df
