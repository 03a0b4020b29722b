"""Read and write small JSON records on any file system that Spark supports."""

import json
import uuid
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def is_on_disk(self) -> bool:
        """Return whether the path is on a local or mounted disk rather than distributed storage."""
        fs, _ = self._locate()
        return fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def new_child(self, prefix: str) -> "Folder":
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex[:12]}"

    def temporary_child(
        self, prefix: str, cleanup_stack: ExitStack | None = None
    ) -> "Folder":
        """Create a temporary subfolder.

        It is deleted when ``cleanup_stack`` closes, or on application exit if no stack is given.
        """
        child = self.new_child(prefix)
        fs, hadoop_path = child._locate()
        fs.mkdirs(hadoop_path)
        if cleanup_stack:
            cleanup_stack.callback(fs.delete, hadoop_path, True)
        else:
            fs.deleteOnExit(hadoop_path)
        return child

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith("."))

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a JSON record atomically. The name must not already exist."""
        fs, target_path = (self / f"{name}.json")._locate()
        if fs.exists(target_path):
            raise FileExistsError(f"{self.path} already holds a record named {name}")
        _, temp_path = self.new_child(f".{name}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            raise OSError(f"could not store the record {name} in {self.path}")

    def read_record(self, name: str) -> dict[str, Any]:
        fs, hadoop_path = (self / f"{name}.json")._locate()
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def record_names(self) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in self.names()
            if name.endswith(".json")
        ]

    def write_numbered(self, number: int, record: dict[str, Any]) -> dict[str, Any]:
        """Add a ``number`` field to a record, write it under that sequence number and return it."""
        numbered = {"number": number, **record}
        self.write_record(f"{number:012d}", numbered)
        return numbered

    def read_latest(self) -> dict[str, Any] | None:
        """Return the record with the highest sequence number, or None if there are no records."""
        names = self.record_names()
        return self.read_record(names[-1]) if names else None
