"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot overwrite a table while reading it, and a failed overwrite loses the existing data.
Every change is therefore written to new directories, then committed with a small manifest that
lists the directories of each table::

    <root>/data/<table>/<id>/...      immutable Parquet data
    <root>/versions/00000007.json     manifest of every table's directories in version 7
    <root>/streams/<name>/            checkpoints of the streams that write to the tables

A job that stops before writing its manifest leaves the tables unchanged. A store supports a single
writer and any number of readers. It never deletes data; `Store.unused_folders` lists the
directories that a retention job can remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirescope.operators.frames import create_empty_df
from hirescope.schemas import require_columns
from hirescope.scratch import create_scratch_dir
from hirescope.sources.files import HadoopPath

PARTITION_COLUMN = "store_part"

_RESERVED_DIRS = {"data", "versions", "streams"}
_VERSION_FILE_PATTERN = re.compile(r"([0-9]+)\.json")


class UnreadableStoreError(RuntimeError):
    """Raised when the store's path exists but does not contain a readable store."""


class Version:
    """A snapshot of a store's tables, with job progress metadata in `notes`."""

    def __init__(
        self, root: HadoopPath, version_number: int, tables: dict, notes: dict[str, Any]
    ):
        self.spark = root.spark
        self.number = version_number
        self.notes = notes
        self._root = root
        self._tables = tables

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def is_partitioned(self, table: str) -> bool:
        return table in self and self._tables[table]["partitioned"]

    def folders(self, table: str) -> dict[str, str]:
        """Map each part of a table (a partition or an appended batch) to its directory."""
        parts = self._tables[table]["parts"] if table in self else {}
        root = str(self._root)
        return {
            part_id: f"{root}/{relative_path}"
            for part_id, relative_path in parts.items()
        }

    def read(self, table: str, part_ids: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given parts."""
        if table not in self:
            raise KeyError(f"{self._root} has no table {table}")
        paths = self.folders(table)
        selected_paths = [
            paths[part_id]
            for part_id in paths
            if part_ids is None or part_id in part_ids
        ]
        return self._scan(selected_paths, self._schema(table))

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        # Override the session config: a merge that skipped a corrupt file would lose its rows.
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.schema(schema).parquet(*paths)


class Transaction(Version):
    """The next, uncommitted version of a store.

    Each write returns a DataFrame that reads the new files, so downstream steps use the persisted
    data instead of recomputing it.
    """

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`."""
        self._register(
            table, df.schema, {uuid.uuid4().hex: self._write(table, df)}, keep=False
        )
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table, creating the table if it does not exist."""
        part_id = uuid.uuid4().hex
        self._register(table, df.schema, {part_id: self._write(table, df)}, keep=True)
        return self.read(table, [part_id])

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        If `schema` is given, readers of the table see only those columns.
        """
        rebalanced_df = df.withColumn(PARTITION_COLUMN, partition_expr).hint(
            "rebalance", PARTITION_COLUMN
        )
        written_parts = self._write_parts(table, rebalanced_df)
        self._register(
            table, schema or df.schema, written_parts, keep=True, partitioned=True
        )
        paths = self.folders(table)
        return self._scan([paths[part_id] for part_id in written_parts], df.schema)

    def route(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> dict[str, DataFrame]:
        """Write to several tables in one pass, such as the accepted and rejected rows of a load.

        `columns_by_table` lists the columns of each table that `target_table` can evaluate to.
        """
        written_parts = self._write_parts(
            "routed", df.withColumn(PARTITION_COLUMN, target_table)
        )
        part_id = uuid.uuid4().hex
        for table, column_names in columns_by_table.items():
            schema = StructType([df.schema[name] for name in column_names])
            parts = {part_id: written_parts[table]} if table in written_parts else {}
            self._register(table, schema, parts, keep=append)
        return {table: self.read(table, [part_id]) for table in columns_by_table}

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        relative_path = f"data/{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._root}/{relative_path}", partitionBy=partition_by)
        return relative_path

    def _write_parts(self, name: str, df: DataFrame) -> dict[str, str]:
        relative_path = self._write(name, df, PARTITION_COLUMN)
        partition_dirs = [
            entry
            for entry in (self._root / relative_path).names()
            if entry.startswith(PARTITION_COLUMN)
        ]
        return {
            entry.removeprefix(f"{PARTITION_COLUMN}="): f"{relative_path}/{entry}"
            for entry in partition_dirs
        }

    def _register(
        self,
        table: str,
        schema: StructType,
        parts: dict[str, str],
        keep: bool,
        partitioned: bool = False,
    ) -> None:
        if table in self and self.is_partitioned(table) != partitioned:
            raise ValueError(
                f"{table} has to be written by partition either always or never"
            )
        if keep and table in self:
            require_columns(
                schema, self._schema(table), f"Rows for {table}", exact=True
            )
            self._tables[table]["parts"].update(parts)
        else:
            metadata = {"schema": schema.jsonValue(), "partitioned": partitioned}
            self._tables[table] = {**metadata, "parts": dict(parts)}


class Store:
    """A directory of versioned tables. A nonexistent path is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self._last_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> Store:
        """Create a store in the shared scratch directory that lasts until the application exits."""
        return cls(spark, create_scratch_dir(spark, label))

    def latest(self) -> Version:
        """Return the latest committed version."""
        return Version(self.root, *self._load())

    def read(self, table: str) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.latest().read(table)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an error.

        The commit raises `FileExistsError` if another writer has committed in the meantime.
        """
        version_number, tables, notes = self._load()
        txn = Transaction(self.root, version_number + 1, tables, notes)
        yield txn
        self._version_file(txn.number).create_text(
            json.dumps({"tables": tables, "notes": notes})
        )

    def compact(self, table: str, sort_by: Sequence[str] = ()) -> None:
        """Compact a table built from many small appends into evenly sized files.

        Sort by a stream's lookup key to keep data skipping effective for that stream.
        """
        if self.latest().is_partitioned(table):
            raise ValueError(
                f"{table} needs no compacting: its partitions are rewritten whole"
            )
        with self.update() as txn:
            df = txn.read(table)
            txn.replace(
                table, df.orderBy(*sort_by) if sort_by else df.hint("rebalance")
            )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed updates. Unsafe during writes."""
        _, tables, _ = self._load()
        referenced_paths = {
            directory
            for table in tables.values()
            for directory in table["parts"].values()
        }

        def find_unreferenced(directory: str) -> Iterator[str]:
            for name in (self.root / directory).names():
                path = f"{directory}/{name}"
                if any(
                    referenced.startswith(f"{path}/") for referenced in referenced_paths
                ):
                    yield from find_unreferenced(path)
                elif path not in referenced_paths and not name.startswith(("_", ".")):
                    yield f"{self.root}/{path}"

        return list(find_unreferenced("data"))

    def _version_file(self, version_number: int) -> HadoopPath:
        return self.root / f"versions/{version_number:08d}.json"

    def _latest_number(self) -> int:
        """Return the latest version number, listing manifests once and then probing for newer."""
        if not self._last_seen:
            matches = map(
                _VERSION_FILE_PATTERN.fullmatch, (self.root / "versions").names()
            )
            self._last_seen = max(
                (int(match[1]) for match in matches if match), default=0
            )
        while self._version_file(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen

    def _load(self) -> tuple[int, dict, dict]:
        version_number = self._latest_number()
        if version_number == 0:
            unexpected_entries = sorted(set(self.root.names()) - _RESERVED_DIRS)
            if unexpected_entries:
                raise UnreadableStoreError(
                    f"{self.root} is not a store: it holds {unexpected_entries[0]}"
                )
            return 0, {}, {}
        try:
            manifest = json.loads(self._version_file(version_number).read_text())
            return version_number, manifest["tables"], manifest["notes"]
        except Exception as error:
            raise UnreadableStoreError(
                f"Version {version_number} of {self.root} cannot be read"
            ) from error
