"""Partitioned Parquet tables with atomic incremental updates.

Spark cannot atomically update multiple partitions of a plain Parquet table, so a failed job would
leave a partial update. Instead, each update is written to a new directory and becomes visible only
once it is committed to a small manifest:

    <table>/data/write=000007-1f3a9c2e/day=2024-06-30/part-*.parquet
    <table>/listings/000007.json

Files are never overwritten or deleted, so concurrent reads are safe. Each table supports only one
writer at a time.
"""

import json
from collections.abc import Iterable
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from tallyard.sources.folders import Folder
from tallyard.sources.readers import literal_table
from tallyard.sources.schemas import SchemaError, parse_schema


class Load(NamedTuple):
    """Identifies an input batch. A table tracks the highest committed version for each name.

    Versions for a given name must arrive in order and be assigned by a single ``origin``.
    """

    name: str
    version: int = 0
    origin: str | None = None


class LoadOriginMismatchError(ValueError):
    """Raised when a load's origin differs from earlier loads, making versions incomparable."""


class StoredTable:
    """A table whose partitions are identified by non-null string values, such as ``2024-06-30``.

    Set ``summary`` for tables with few rows per partition to write one file per partition.
    Otherwise Spark sizes the files and splits large partitions across multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str,
        summary: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = parse_schema(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._summary = summary
        self._listings = Folder(spark, f"{path}/listings")
        layout = {"schema": self.schema.simpleString(), "partition_by": partition_by}
        empty_manifest = {"number": 0, "layout": layout, "partitions": {}, "loads": {}}
        self._listing = _read_latest_manifest(self._listings) or empty_manifest
        if self._listing["layout"] != layout:
            raise SchemaError(f"{path} holds {self._listing['layout']}, not {layout}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the schema and partition column in its manifest."""
        manifest = _read_latest_manifest(Folder(spark, f"{path}/listings"))
        if manifest is None:
            raise FileNotFoundError(f"no table is stored at {path}")
        return cls(spark, path, **manifest["layout"])

    def partitions(self) -> list[str]:
        """Return the committed partition values, including those of empty partitions."""
        return sorted(self._current()["partitions"])

    def has(self, load: Load) -> bool:
        manifest = self._current()
        if (
            origin := manifest.get("origins", {}).get(load.name, load.origin)
        ) != load.origin:
            raise LoadOriginMismatchError(
                f"{self.path} was filled by {load.name} {origin}, not {load.origin}; "
                "restore that checkpoint or start a new output"
            )
        return manifest["loads"].get(load.name, -1) >= load.version

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        folders = self._folders(self.partitions() if partitions is None else partitions)
        if not folders:
            return literal_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*folders).select(*self.schema.names)

    def append(self, df: DataFrame, load: Load | None = None) -> list[str]:
        """Append ``df`` and return the partitions written to."""
        return self.replace([], df, load)

    def replace(
        self, partitions: Iterable[str], df: DataFrame | None, load: Load | None = None
    ) -> list[str]:
        """Atomically truncate ``partitions``, append ``df`` and mark ``load`` as committed."""
        manifest = self._current()
        version = manifest["number"] + 1
        write_id = f"{version:06d}-{uuid4().hex[:8]}"
        written = (
            [] if df is None else self._write(df, f"{self.path}/data/write={write_id}")
        )
        writes = manifest["partitions"] | {partition: [] for partition in partitions}
        writes |= {
            partition: [*writes.get(partition, []), write_id] for partition in written
        }
        loads = manifest["loads"] | ({load.name: load.version} if load else {})
        new_manifest = manifest | {
            "number": version,
            "partitions": writes,
            "loads": loads,
        }
        if load and load.origin:
            new_manifest["origins"] = manifest.get("origins", {}) | {
                load.name: load.origin
            }
        self._listings.publish_text(_manifest_name(version), json.dumps(new_manifest))
        self._listing = new_manifest
        return written

    def compact(self, most_writes: int = 32) -> None:
        """Rewrite partitions that are fragmented across more than ``most_writes`` directories."""
        writes = self._current()["partitions"]
        if fragmented := [name for name in writes if len(writes[name]) > most_writes]:
            self.replace(fragmented, self._compacted(self.read(fragmented)))

    def unlisted_folders(self) -> list[str]:
        """Return the orphaned directories left by superseded or uncommitted writes.

        They are safe to delete once every job that started before this call has finished.
        """
        data_dir = f"{self.path}/data"
        referenced = set(self._folders(self.partitions()))
        write_dirs = [
            f"{data_dir}/{name}" for name in Folder(self.spark, data_dir).names()
        ]
        folders = [
            f"{write_dir}/{self.partition_by}={partition}"
            for write_dir in write_dirs
            for partition in self._partitions_in(write_dir)
        ]
        return [folder for folder in folders if folder not in referenced]

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _folders(self, partitions: Iterable[str]) -> list[str]:
        writes = self._current()["partitions"]
        return [
            f"{self.path}/data/write={write_id}/{self.partition_by}={partition}"
            for partition in sorted(set(partitions))
            for write_id in writes.get(partition, [])
        ]

    def _partitions_in(self, write_dir: str) -> list[str]:
        prefix = f"{self.partition_by}="
        names = Folder(self.spark, write_dir).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _write(self, df: DataFrame, path: str) -> list[str]:
        df = df.select(*self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise SchemaError(f"{df.schema.simpleString()} does not fit {self.path}")
        if self._summary:
            # Use a hash, or Spark would merge this into an earlier shuffle coalesced to one task.
            num_tasks = self.spark.sparkContext.defaultParallelism
            df = df.repartition(num_tasks, xxhash64(self.partition_by))
        else:
            df = df.hint("rebalance", self.partition_by)
        df.write.partitionBy(self.partition_by).parquet(path)
        return self._partitions_in(path)

    def _current(self) -> dict:
        while self._listings.holds(name := _manifest_name(self._listing["number"] + 1)):
            self._listing = json.loads(self._listings.read_text(name))
        return self._listing


def _manifest_name(version: int) -> str:
    return f"{version:06d}.json"


def _read_latest_manifest(manifest_dir: Folder) -> dict | None:
    versions = [
        int(name[:-5]) for name in manifest_dir.names() if name.endswith(".json")
    ]
    return (
        json.loads(manifest_dir.read_text(_manifest_name(max(versions))))
        if versions
        else None
    )
