"""Versioned Parquet tables with atomic multi-table commits.

Data files are immutable. A transaction writes new folders and then publishes a small commit
file that lists the folders belonging to each table::

    <root>/tables/page_links-<unique>/part-*.parquet
    <root>/commits/7.json

Readers use the latest commit, so they never see a partial refresh, and DataFrames from earlier
snapshots remain valid. A warehouse supports only one writer at a time.
"""

import dataclasses
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.operators.changes import DELETED_COLUMN, apply_changes
from pagelag.operators.ranking import top_per_group
from pagelag.schemas import public_table_name
from pagelag.sources.files import Folder, OwnFolder
from pagelag.sources.scratch import create_scratch_folder
from pagelag.sources.tables import create_small_dataframe

# Compact a table after this many merges or appends, respectively, to keep reads cheap.
MAX_CHANGE_FOLDERS = 8
MAX_ROW_FOLDERS = 64

_SEQUENCE = "_sequence"


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the warehouse."""


@dataclasses.dataclass(frozen=True)
class TableSnapshot:
    """One table version: base data folders (``rows``) and delta folders (``changes``) merged on ``key``."""

    schema: str
    rows: list[str]
    changes: list[str] = dataclasses.field(default_factory=list)
    key: list[str] = dataclasses.field(default_factory=list)


class Warehouse:
    """The tables stored under ``root``. Defaults to scratch space that lasts until the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, root or create_scratch_folder(spark, "warehouse").path
        )

    @property
    def root(self) -> str:
        return self.folder.path

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables as of the latest commit."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        commit = json.loads(self.folder.read_text(_get_commit_path(version)))
        tables = {
            name: TableSnapshot(**entry) for name, entry in commit["tables"].items()
        }
        return Snapshot(self, version, tables, commit["marks"])

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table and return a DataFrame over the stored data."""
        with self.transaction() as transaction:
            return transaction.replace(name, rows)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the block's writes atomically on exit. Roll back on error; skip the commit if nothing changed."""
        base_snapshot = self.snapshot()
        transaction = Transaction(
            self,
            base_snapshot.version + 1,
            dict(base_snapshot.tables),
            dict(base_snapshot.marks),
            base_snapshot,
        )
        try:
            yield transaction
        except Exception:
            transaction.discard()
            raise
        if (transaction.tables, transaction.marks) != (
            base_snapshot.tables,
            base_snapshot.marks,
        ):
            tables = {
                name: dataclasses.asdict(table)
                for name, table in transaction.tables.items()
            }
            commit = json.dumps(
                {"tables": tables, "marks": transaction.marks}, indent=1
            )
            self.folder.publish_text(_get_commit_path(transaction.version), commit)

    def write_files(self, name: str, rows: DataFrame) -> OwnFolder:
        """Write rows for table ``name`` to a new folder, invisible to readers until a commit references it."""
        folder = self.folder.new_subfolder(f"tables/{name}")
        try:
            rows.write.parquet(folder.path)
        except Exception:
            folder.remove()
            raise
        return folder

    def superseded_folders(self) -> list[str]:
        """List the data folders not referenced by the latest commit, for cleanup by a retention policy."""
        tables = self.snapshot().tables.values()
        referenced_folders = {
            folder for table in tables for folder in (*table.rows, *table.changes)
        }
        return [
            f"{self.root}/{name}"
            for name in self.folder.glob("tables/*")
            if name not in referenced_folders
        ]

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing all commits.
        version, step = 0, 1
        while step:
            if self.folder.contains(_get_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


@dataclasses.dataclass
class Snapshot:
    """A consistent view of a warehouse. ``marks`` track job progress, such as a stream's last batch ID."""

    warehouse: Warehouse
    version: int
    tables: dict[str, TableSnapshot]
    marks: dict[str, int | str]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingTableError(
                f"The warehouse at {self.warehouse.root} has no table {name}."
            )
        table = self.tables[name]
        rows = self._scan(table.rows, table.schema)
        if not table.changes:
            return rows
        changes = self._scan(
            table.changes, f"{table.schema}, {DELETED_COLUMN} boolean, {_SEQUENCE} int"
        )
        if len(table.changes) > 1:
            changes = top_per_group(changes, table.key, [F.desc(_SEQUENCE)], 1)
        return apply_changes(rows, changes, table.key)

    def read_or_empty(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given columns if it does not exist yet."""
        return (
            self.read(name)
            if name in self.tables
            else create_small_dataframe(self.warehouse.spark, [], columns)
        )

    def register_views(self, names: Iterable[str]) -> None:
        """Register tables as temporary views. Base tables are prefixed with ``wiki_``."""
        for name in names:
            self.read(name).createOrReplaceTempView(public_table_name(name))

    def _scan(self, folders: Sequence[str], schema: str) -> DataFrame:
        # Managed folders are relative to the root; attached (external) folders are full URIs.
        paths = [
            name if ":/" in name else f"{self.warehouse.root}/{name}"
            for name in folders
        ]
        return self.warehouse.spark.read.schema(schema).parquet(*paths)


@dataclasses.dataclass
class Transaction(Snapshot):
    """The next, uncommitted version of a warehouse, with read-your-writes semantics."""

    start: Snapshot
    _written: list[OwnFolder] = dataclasses.field(default_factory=list)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table and return a DataFrame over the stored data."""
        self.tables[name] = TableSnapshot(
            rows.schema.toNullable().toDDL(), [self._write(name, rows)]
        )
        return self.read(name)

    def replace_if(
        self, name: str, rows: DataFrame, is_valid: Callable[[], bool]
    ) -> None:
        """Write ``rows`` first, then replace the table if ``is_valid()`` is true. Otherwise delete the new files."""
        folder = self.warehouse.write_files(name, rows)
        self._written.append(folder)
        if is_valid():
            self.tables[name] = TableSnapshot(
                rows.schema.toNullable().toDDL(), [folder.name]
            )
        else:
            folder.remove()

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet files as an external table. The files are never copied or modified."""
        self.tables[name] = TableSnapshot(
            schema, [Folder(self.warehouse.spark, path).path]
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows read from storage."""
        if name not in self.tables:
            return self.replace(name, rows)
        table = self.tables[name]
        if table.changes:
            raise ValueError(
                f"Table {name} is keyed by {table.key}: merge into it instead of appending."
            )
        folder = self._write(name, rows)
        self.tables[name] = dataclasses.replace(table, rows=[*table.rows, folder])
        if len(table.rows) >= MAX_ROW_FOLDERS:
            self.replace(name, self.read(name))
        return self._scan([folder], table.schema)

    def merge(self, name: str, changes: DataFrame, key: Sequence[str]) -> None:
        """Upsert one row per ``key``, or delete the key if the optional column ``_deleted`` is true.

        Only the changes are written (merge-on-read), so cost scales with their count rather than table size.
        """
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        if name not in self.tables:
            self.replace(
                name, changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            )
            return
        table = self.tables[name]
        folder = self._write(
            name, changes.withColumn(_SEQUENCE, F.lit(len(table.changes)))
        )
        self.tables[name] = dataclasses.replace(
            table, changes=[*table.changes, folder], key=list(key)
        )
        if len(self.tables[name].changes) > MAX_CHANGE_FOLDERS:
            self.replace(name, self.read(name))

    def discard(self) -> None:
        """Roll back the transaction's changes so far and delete the folders it wrote."""
        self.tables, self.marks = dict(self.start.tables), dict(self.start.marks)
        while self._written:
            self._written.pop().remove()

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = self.warehouse.write_files(name, rows)
        self._written.append(folder)
        return folder.name


def _get_commit_path(version: int) -> str:
    return f"commits/{version}.json"
