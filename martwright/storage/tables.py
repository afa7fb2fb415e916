"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and a job cannot overwrite a directory it is reading. Each write
therefore goes to a new directory, followed by a numbered JSON commit file listing the table's directories.
Readers see the previous version until that file exists, so a job that fails earlier changes nothing.
The commit file also stores writer metadata (``notes``), such as a high-water mark, so data and
metadata stay consistent. Writes never delete files, and a table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.errors import LoadOrderError
from martwright.storage.files import Folder
from martwright.storage.sizes import input_bytes

Audit = Callable[[DataFrame], None]

# Partition discovery treats these directories as values of a partition column, which is dropped on read.
_WRITE_DIR_PREFIX = "write_id=w"
_UNPARTITIONED = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_written_in_this_run: set[str] = set()


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. Version 0 represents a table that has never been written."""

    number: int = 0
    schema: dict[str, Any] | None = None
    partition_by: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders_of(self, partitions: Iterable[object] | None = None) -> list[str]:
        """Return the directories of the given partitions, or of all partitions by default."""
        keys = (
            self.folders
            if partitions is None
            else sorted({_format_partition_value(value) for value in partitions})
        )
        return [folder for key in keys for folder in self.folders.get(key, [])]


class StoredTable:
    """A table under ``path``, optionally partitioned by one date, integer, boolean or string column.

    Rows are rebalanced by partition before writing, which coalesces a small partition into one file
    and splits a large one across many tasks. Disable ``rebalance`` if each write only targets one
    or two partitions.

    An instance is pinned to the version it first loaded and advances only on its own commits. Methods that
    write rows accept an ``audit`` callback, which receives the written rows and may raise to abort the
    commit. Additional keyword arguments are merged into the table's ``notes`` metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.rebalance = rebalance
        self._commits = Folder(spark, f"{path}/_commits")
        self._current = self._load(self._latest_version())
        self.partition_by = self._current.partition_by if self.exists else partition_by

    @property
    def exists(self) -> bool:
        return self._current.number > 0

    @property
    def version(self) -> int:
        return self._current.number

    @property
    def notes(self) -> dict[str, Any]:
        return self._current.notes

    def read(
        self, partitions: Iterable[object] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table. If ``partitions`` is given, all others are pruned before file listing."""
        snapshot = self._current if version is None else self._load(version)
        if snapshot.schema is None:
            raise LoadOrderError(f"Nothing has been written to {self.path} yet.")
        return self._read_folders(
            snapshot.folders_of(partitions), StructType.fromJson(snapshot.schema)
        )

    def read_or(self, template_df: DataFrame) -> DataFrame:
        """Read the table if it exists, otherwise return an empty DataFrame with the schema of ``template_df``."""
        return self.read() if self.exists else template_df.limit(0)

    def declare(self, schema_ddl: str) -> None:
        """Create an empty table from a DDL schema string if the table does not exist."""
        if not self.exists:
            self._commit(StructType.fromDDL(schema_ddl).jsonValue(), {}, {})

    def write(self, df: DataFrame, audit: Audit | None = None, **notes: Any) -> None:
        """Overwrite the table with ``df``."""
        self._exchange(self._current.folders_of(), df, audit, notes)

    def append(self, df: DataFrame, audit: Audit | None = None, **notes: Any) -> None:
        """Append rows. Call ``compact`` periodically on tables that receive many small appends."""
        self._exchange([], df, audit, notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object],
        audit: Audit | None = None,
        **notes: Any,
    ) -> None:
        """Truncate ``partitions`` and append ``df`` in one commit, leaving all other files unchanged."""
        self._exchange(self._current.folders_of(partitions), df, audit, notes)

    def note(self, **notes: Any) -> None:
        """Commit a metadata-only update."""
        self._commit(self._current.schema, self._current.folders, notes)

    def partitions_of(self, df: DataFrame) -> list[object]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def changed_since(self, version: int) -> list[str]:
        """Return the partitions whose files have changed since ``version``."""
        previous = self._load(version).folders
        current = self._current.folders
        return sorted(
            key
            for key in previous.keys() | current.keys()
            if previous.get(key) != current.get(key)
        )

    def stored_bytes(self) -> int:
        """Return the size of the current version's files in bytes."""
        return input_bytes(self.read())

    def superseded_folders(self) -> list[str]:
        """Return write directories unreferenced by the current version, safe to delete once no job needs them."""
        referenced = {folder.split("/")[0] for folder in self._current.folders_of()}
        write_dirs = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(_WRITE_DIR_PREFIX)
        ]
        return [f"{self.path}/{name}" for name in write_dirs if name not in referenced]

    def remove_own_superseded(self) -> list[str]:
        """Delete superseded directories written by the current run, and return those left by earlier runs."""
        superseded = self.superseded_folders()
        for path in _written_in_this_run.intersection(superseded):
            Folder(self.spark, path).remove()
        return [path for path in superseded if path not in _written_in_this_run]

    def compact(self) -> None:
        """Rewrite each partition that spans multiple write directories."""
        fragmented = [
            partition
            for partition, folders in self._current.folders.items()
            if len(folders) > 1
        ]
        if fragmented:
            self.replace(self.read(fragmented), fragmented)

    def _exchange(
        self,
        old_folders: list[str],
        df: DataFrame,
        audit: Audit | None,
        notes: dict[str, Any],
    ) -> None:
        """Write and audit ``df``, then commit a version in which it replaces ``old_folders``."""
        added = self._write_files(df, _WRITE_DIR_PREFIX + uuid.uuid4().hex)
        if audit:
            audit(self._read_folders(added.values(), df.schema))
        folders = defaultdict(list)
        removed = set(old_folders)
        existing = [
            (partition, folder)
            for partition, paths in self._current.folders.items()
            for folder in paths
        ]
        for partition, folder in [*existing, *added.items()]:
            if folder not in removed:
                folders[partition].append(folder)
        self._commit(df.schema.jsonValue(), dict(folders), notes)

    def _read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        options = {"basePath": self.path} if paths else {}
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _write_files(self, df: DataFrame, batch: str) -> dict[str, str]:
        """Write ``df`` to the new directory ``batch`` and return a mapping of partition value to directory."""
        path = f"{self.path}/{batch}"
        _written_in_this_run.add(path)
        if self.partition_by is None:
            df.write.parquet(path)
            return {_UNPARTITIONED: batch}
        if self.rebalance:
            df = df.hint("rebalance", self.partition_by)
        df.write.partitionBy(self.partition_by).parquet(path)
        prefix = f"{self.partition_by}="
        partition_dirs = [
            name for name in Folder(self.spark, path).names() if name.startswith(prefix)
        ]
        return {
            unquote(name.removeprefix(prefix)): f"{batch}/{name}"
            for name in partition_dirs
        }

    def _commit(
        self, schema: dict | None, folders: dict[str, list[str]], notes: dict[str, Any]
    ) -> None:
        snapshot = TableVersion(
            self.version + 1,
            schema,
            self.partition_by,
            folders,
            {**self.notes, **notes},
        )
        if not self._commits.create_file(
            _commit_file_name(snapshot.number), json.dumps(asdict(snapshot)).encode()
        ):
            raise LoadOrderError(
                f"Another writer committed version {snapshot.number} of {self.path} first."
            )
        self._current = snapshot

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids listing the commit log."""
        upper_bound = 1
        while self._commits.has(_commit_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._commits.has(_commit_file_name(number)),
        )

    def _load(self, number: int) -> TableVersion:
        return (
            TableVersion(
                **json.loads(self._commits.read_text(_commit_file_name(number)))
            )
            if number
            else TableVersion()
        )


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _format_partition_value(value: object) -> str:
    """Format a partition value as Spark does in directory names."""
    if value is None:
        return _NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)
