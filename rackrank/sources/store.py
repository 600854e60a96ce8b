"""Atomic table commits, so that readers never see a partial update.

A job's output folder holds plain Parquet or CSV folders and versioned manifests that list the
current ones. Data is always written to a new folder first and becomes visible, for all tables in
the commit at once, when the next manifest is created. A job that stops before then has no visible effect.

    <path>/_commits/00000002.json
    <path>/rows/00000002-5d41402abc4b/part-*.parquet
    <path>/quarantine/00000002-7d793037a076/part-*.parquet

Each output folder supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, row_number
from pyspark.sql.types import StructType

from rackrank.errors import InputError
from rackrank.sources.files import HadoopPath, ManagedFolder
from rackrank.sources.measures import ObservedFrame

MAIN = "rows"
MANIFESTS = "_commits"
COMMIT_COLUMN = "_commit"
MAX_UPSERT_FOLDERS = 16
FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": True, "escape": '"'}}


@dataclass(frozen=True)
class TableEntry:
    """Manifest metadata for one table.

    `folders` are relative to the output folder, while `adopted` lists external paths. If `key` is
    set, reads return only the latest row per key.
    """

    folders: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    format: str = "parquet"
    key: list[str] = field(default_factory=list)


class Snapshot:
    """The tables and metadata (`notes`) of an output folder as of one commit."""

    def __init__(
        self,
        store: Store,
        number: int,
        tables: dict[str, TableEntry],
        notes: dict[str, Any],
    ):
        self.store = store
        self.number = number
        self.tables = tables
        self.notes = notes

    def folders(self, name: str = MAIN) -> list[str]:
        """Return a table's data folders, for tools that read the files directly."""
        if name not in self.tables:
            raise InputError(
                f"No table '{name}' has been published at {self.store.root}."
            )
        return [*self.tables[name].adopted, *self._written_folders(name)]

    def read(self, name: str = MAIN) -> DataFrame:
        """Read a table as of this snapshot."""
        folders = self.folders(name)
        entry = self.tables[name]
        # External data may be partitioned into subfolders, so it cannot share a scan with other folders.
        path_groups = [[folder] for folder in entry.adopted] + [
            self._written_folders(name)
        ]
        scans = (self._scan(entry, paths) for paths in path_groups if paths)
        df = reduce(lambda left, right: left.unionByName(right), scans)
        if entry.key and len(folders) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*entry.key).orderBy(desc(COMMIT_COLUMN))
            )
            df = df.withColumn("_age", version_rank).filter(col("_age") == 1)
        return df.drop("_age", COMMIT_COLUMN)

    def read_newest(self, name: str = MAIN) -> DataFrame:
        """Read only the rows from a table's most recent write."""
        return self._scan(self.tables[name], self._written_folders(name)[-1:]).drop(
            COMMIT_COLUMN
        )

    def _written_folders(self, name: str) -> list[str]:
        root = str(self.store.root)
        return [f"{root}/{folder}" for folder in self.tables[name].folders]

    def _scan(self, entry: TableEntry, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        return self.store.spark.read.load(
            folders, entry.format, schema, **FORMAT_OPTIONS[entry.format]
        )


class Commit(Snapshot):
    """An in-progress snapshot that can read its own uncommitted writes.

    Each write returns its row count under "rows", along with any additional metrics requested.
    """

    def __init__(self, previous: Snapshot):
        super().__init__(
            previous.store,
            previous.number + 1,
            dict(previous.tables),
            dict(previous.notes),
        )
        self.written: list[ManagedFolder] = []

    def replace(
        self, name: str, rows: DataFrame, format: str = "parquet", **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite the table with `rows`."""
        return self._write(name, TableEntry(format=format), rows, metrics)

    def append(self, name: str, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append rows, adding any new columns to the schema, without rewriting existing files."""
        if name not in self.tables:
            return self.replace(name, rows, **metrics)
        aligned_df = (
            self.read(name).limit(0).unionByName(rows, allowMissingColumns=True)
        )
        return self._write(name, self.tables[name], aligned_df, metrics)

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], **metrics: Column
    ) -> dict[str, Any]:
        """Insert rows, replacing existing rows with the same key.

        Only the changes are written. They are merged on read and compacted at `MAX_UPSERT_FOLDERS` folders.
        """
        empty_entry = TableEntry(key=list(key))
        if len(self.tables.get(name, empty_entry).folders) >= MAX_UPSERT_FOLDERS:
            self._write(
                name,
                empty_entry,
                self.read(name).withColumn(COMMIT_COLUMN, lit(self.number - 1)),
                {},
            )
        updates_df = rows.withColumn(COMMIT_COLUMN, lit(self.number))
        return self._write(
            name, self.tables.get(name, empty_entry), updates_df, metrics
        )

    def adopt(self, name: str, paths: Sequence[str], schema: StructType) -> None:
        """Register existing Parquet data as a table. The data is never copied or modified."""
        external_paths = [str(HadoopPath(self.store.spark, path)) for path in paths]
        self.tables[name] = TableEntry(
            adopted=external_paths, schema=schema.jsonValue()
        )

    def _write(
        self, name: str, base: TableEntry, rows: DataFrame, metrics: dict[str, Column]
    ) -> dict[str, Any]:
        """Write rows to a new folder and set the table's entry to `base` plus that folder."""
        folder = ManagedFolder(self.store.root, f"{name}/{self.number:08d}")
        self.written.append(folder)
        observed = ObservedFrame(rows, {"rows": count("*"), **metrics})
        observed.rows.write.save(
            str(folder), base.format, **FORMAT_OPTIONS[base.format]
        )
        self.tables[name] = replace(
            base, folders=[*base.folders, folder.name], schema=rows.schema.jsonValue()
        )
        return observed.values(lambda: self.read_newest(name))


class Store:
    """A versioned table store in a job's output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self._own_folders: list[ManagedFolder] = []

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty snapshot numbered 0 if there is none."""
        manifest_path = self.root.last_match(f"{MANIFESTS}/*.json")
        if manifest_path is None:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(manifest_path.read_text())
        tables = {
            name: TableEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, manifest["number"], tables, manifest["notes"])

    def read(self, name: str = MAIN) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.latest().read(name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit all writes in the block on exit, or roll them back if it raises."""
        previous = self.latest()
        commit = Commit(previous)
        try:
            yield commit
        except Exception:
            for folder in commit.written:
                folder.remove()
            raise
        tables = {name: asdict(entry) for name, entry in commit.tables.items()}
        manifest = {"number": commit.number, "notes": commit.notes, "tables": tables}
        (self.root / f"{MANIFESTS}/{commit.number:08d}.json").create_text(
            json.dumps(manifest, indent=1)
        )
        self._own_folders += commit.written
        self._drop_own_superseded_folders(previous, commit)

    def _drop_own_superseded_folders(self, *retained: Snapshot) -> None:
        """Delete this writer's unreferenced folders to limit storage in long runs. Other runs' folders are kept."""
        referenced = {
            folder
            for snapshot in retained
            for entry in snapshot.tables.values()
            for folder in entry.folders
        }
        for folder in self._own_folders:
            if folder.name not in referenced:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in referenced
        ]
