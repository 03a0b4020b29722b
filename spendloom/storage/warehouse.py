"""Write-audit-publish for Parquet tables, with atomic multi-table releases.

A run writes each table to its own version folder, which is not yet visible to readers. Publishing
writes a small manifest listing the folder of every live table, so readers switch atomically from
one complete set of tables to the next and are unaffected by failed or rejected runs::

    <root>/raw/<table>/<version>/       <root>/_releases/<number>.json
    <root>/marts/<table>/<version>/     <root>/_runs/<run id>/{attempts,tables,steps}/
                                        <root>/_shares/<number>.json

A warehouse supports a single writer and any number of concurrent readers.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendloom.storage.folders import Folder
from spendloom.storage.layout import Table, date_partition_conf
from spendloom.storage.sharing import create_view_over_path

LAYERS = ("raw", "staging", "marts", "quarantine")
_ABANDONED = "abandoned"

STEP_SCHEMA = (
    "run_id STRING, attempt INT, number INT, step STRING, succeeded BOOLEAN, "
    "started_at TIMESTAMP, seconds DOUBLE, error STRING"
)


class MissingTable(KeyError):
    """Raised when a table required by a job or query is not in the warehouse."""

    def __str__(self) -> str:
        return f"the warehouse has no table {self.args[0]}"


@dataclass(frozen=True)
class Version:
    """Metadata for a fully written version of a table.

    Jobs that update it in place track their progress in ``notes`` and increment ``edits``.
    """

    layer: str
    location: str
    schema: dict
    attempt: int
    notes: dict[str, str] = field(default_factory=dict)
    edits: int = 0

    @property
    def run_id(self) -> str:
        """The ID of the run that wrote this version."""
        return _parse_run_id(self.location.rpartition("/")[2])

    def edited(self, **changes) -> "Version":
        return replace(self, edits=self.edits + 1, **changes)


def _parse_run_id(version_folder: str) -> str:
    return version_folder.rpartition(".")[0]


class TableSet(Mapping[str, DataFrame]):
    """Stored tables by name. Each is loaded lazily and reused, so its files are listed once."""

    def __init__(self, root: Folder, versions: dict[str, Version]):
        self._root = root
        self._opened: dict[str, DataFrame] = {}
        self.versions = versions

    def version(self, name: str) -> Version:
        if name not in self.versions:
            raise MissingTable(name)
        return self.versions[name]

    def path(self, name: str) -> str:
        return (self._root / self.version(name).location).path

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            schema = StructType.fromJson(self.version(name).schema)
            with date_partition_conf(self._root.spark):
                df = self._root.spark.read.schema(schema).parquet(self.path(name))
            self._opened[name] = df.selectExpr(*schema.names)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.versions

    def __iter__(self) -> Iterator[str]:
        return iter(self.versions)

    def __len__(self) -> int:
        return len(self.versions)


class Release(TableSet):
    """The set of tables visible to readers, as published by the run ``run_id``."""

    def __init__(
        self, root: Folder, number: int, run_id: str | None, tables: dict[str, dict]
    ):
        super().__init__(
            root, {name: Version(**version) for name, version in tables.items()}
        )
        self.number = number
        self.run_id = run_id


class Warehouse:
    """The layers, releases and run metadata under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def create_layers(self) -> None:
        for layer in LAYERS:
            (self.root / layer).create()

    def live(self) -> Release:
        """Return the latest release, or an empty release if nothing has been published."""
        manifest = (self.root / "_releases").read_latest()
        return (
            Release(self.root, **manifest)
            if manifest
            else Release(self.root, 0, None, {})
        )

    def publish(self, run_id: str, versions: Mapping[str, Version]) -> Release:
        """Publish the versions atomically, leaving other live tables unchanged.

        Shared views in this session's catalog are then updated to point to the new release.
        """
        previous = self.live()
        tables = {
            name: asdict(v) for name, v in {**previous.versions, **versions}.items()
        }
        record = {"run_id": run_id, "tables": tables}
        manifest = (self.root / "_releases").write_numbered(previous.number + 1, record)
        for prefix in self._shares():
            if self.spark.catalog.databaseExists(f"`{prefix}marts`"):
                self.share(prefix)
        return Release(self.root, **manifest)

    def share(self, prefix: str = "") -> None:
        """Create or replace a persistent view ``<prefix><layer>.<table>`` for each live table."""
        release = self.live()
        for name, version in release.versions.items():
            # After in-place updates, only partitions rewritten by deliveries contain landed_on.
            df = release[name].drop("landed_on") if version.edits else release[name]
            create_view_over_path(prefix + version.layer, name, df, release.path(name))
        shares = self._shares() | {
            prefix: [v.location for v in release.versions.values()]
        }
        shares_dir = self.root / "_shares"
        shares_dir.write_numbered(
            len(shares_dir.record_names()) + 1, {"locations": shares}
        )

    def _shares(self) -> dict[str, list[str]]:
        """Return the table locations referenced by shared views, keyed by prefix."""
        record = (self.root / "_shares").read_latest()
        return record["locations"] if record else {}

    def start_run(self, run_id: str | None = None) -> "Run":
        """Start a new run, or a new attempt if ``run_id`` already exists."""
        now = datetime.now(timezone.utc)
        return Run(self, run_id or f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}")

    def history(self) -> DataFrame:
        """Return the recorded steps of all runs, with outcome and duration, newest first."""
        runs_dir = self.root / "_runs"
        step_dirs = [runs_dir / run_id / "steps" for run_id in runs_dir.names()]
        paths = [step_dir.path for step_dir in step_dirs if step_dir.exists()]
        steps_df = self.spark.read.schema(STEP_SCHEMA).json(paths)
        return steps_df.orderBy("started_at", "number", ascending=False)

    def abandon(self, run_id: str) -> None:
        """Abandon an unpublished run, so it cannot be resumed and its tables count as unused."""
        run_dir = self.root / "_runs" / run_id
        if _ABANDONED not in run_dir.record_names():
            run_dir.write_record(_ABANDONED, {})

    def unused_versions(self) -> list[str]:
        """List version folders not needed by the live release, a shared view or a resumable run.

        They are never deleted automatically; retention is the operator's responsibility.
        """
        releases = self.root / "_releases"
        runs = self.root / "_runs"
        published = {
            releases.read_record(name)["run_id"] for name in releases.record_names()
        }
        unpublished = set(runs.names()) - published
        resumable = {
            run for run in unpublished if _ABANDONED not in (runs / run).record_names()
        }
        in_use = {version.location for version in self.live().versions.values()}
        in_use.update(*self._shares().values())
        for tables in (runs / run / "tables" for run in resumable):
            in_use.update(
                tables.read_record(name)["location"] for name in tables.record_names()
            )
        return [
            (self.root / layer / name / version).path
            for layer in LAYERS
            for name in (self.root / layer).names()
            for version in (self.root / layer / name).names()
            if f"{layer}/{name}/{version}" not in in_use
            and _parse_run_id(version) not in resumable
        ]


class Run(TableSet):
    """The tables completed by a run, across its current and previous attempts."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.run_id = run_id
        self._records = warehouse.root / "_runs" / run_id
        if _ABANDONED in self._records.record_names():
            raise ValueError(f"run {run_id} was abandoned; start one with another id")
        self.attempt = len((self._records / "attempts").record_names()) + 1
        (self._records / "attempts").write_numbered(self.attempt, {})
        tables_dir = self._records / "tables"
        versions = {
            name: Version(**tables_dir.read_record(name))
            for name in tables_dir.record_names()
        }
        super().__init__(warehouse.root, versions)

    def store(self, table: Table, rows: DataFrame, **notes: str) -> None:
        """Write the table and mark it complete, unless a previous attempt already did.

        Data without a completion record is never read: the next attempt writes to a new folder.
        """
        if table.name in self:
            return
        location = f"{table.layer}/{table.name}/{self.run_id}.{self.attempt}"
        table.write(rows, (self._root / location).path)
        version = Version(
            table.layer, location, rows.schema.jsonValue(), self.attempt, notes
        )
        self.record(table.name, version)

    def record(self, name: str, version: Version) -> None:
        """Persist the table's completion record."""
        (self._records / "tables").write_record(name, asdict(version))
        self.versions[name] = version

    def publish(self) -> Release:
        """Publish all of the run's tables atomically."""
        return self.warehouse.publish(self.run_id, self.versions)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Record the block as a step in the run history, whether it succeeds or fails."""
        started_at = datetime.now(timezone.utc)
        error = None
        try:
            with date_partition_conf(self.spark):
                yield
        except BaseException as exc:
            error = f"{type(exc).__name__}: {exc}".splitlines()[0]
            raise
        finally:
            steps_dir = self._records / "steps"
            step_record = {
                "run_id": self.run_id,
                "attempt": self.attempt,
                "step": name,
                "succeeded": error is None,
                "started_at": started_at.isoformat(),
                "seconds": (datetime.now(timezone.utc) - started_at).total_seconds(),
                "error": error,
            }
            steps_dir.write_numbered(len(steps_dir.record_names()) + 1, step_record)
