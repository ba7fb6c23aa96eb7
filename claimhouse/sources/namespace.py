"""Named Parquet tables in one directory, with atomic multi-table commits.

Overwriting plain Parquet is not atomic: a failed job leaves a partial table, and a job cannot
overwrite its own input. Each write therefore goes to a new directory, and a numbered JSON commit
file records which directories make up each table. Changes are visible only once that file exists.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from threading import RLock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimhouse.operators.changes import update_where
from claimhouse.operators.combine import null_safe_join_condition, union_all
from claimhouse.operators.key_ranges import build_key_range_filter
from claimhouse.operators.latest import get_latest_rows
from claimhouse.operators.skew import hint_hash_join_if_small
from claimhouse.runtime.files import ManagedFolder, HadoopPath
from claimhouse.runtime.scratch import materialize, scratch_location
from claimhouse.runtime.session import run_concurrently
from claimhouse.sources.layout import DEFAULT_LAYOUT, TableLayout

# Tiered compaction: this many append or upsert directories in one tier merge into one in the next.
# The directory count grows logarithmically with writes, and the base directory is left untouched.
CHANGES_PER_MERGE = 8

_COMMITS_FOLDER = "_commits"
_MATCHED = "_matched"
_REVISION = "_revision"
_TABLE_FOLDER = re.compile(r"\w+-[0-9a-f]{32}")


class ConcurrentModificationError(RuntimeError):
    """Another writer changed the namespace after this one opened it."""


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict[str, Any]
    folders: list[str]
    layout: TableLayout = DEFAULT_LAYOUT
    upserts: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    append_count: int = 0
    upsert_count: int = 0

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Namespace:
    """A snapshot of the tables at ``location`` when opened, plus this instance's own writes.

    A namespace supports one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._root = HadoopPath(spark, self.location)
        self._lock = RLock()
        self._open_transactions = 0
        self._own_folders: list[ManagedFolder] = []
        self._unused_since: dict[str, float] = {}
        self._commit = 0
        self._tables: dict[str, _TableMetadata] = {}
        self._notes: dict[str, Any] = {}
        commits = [
            name
            for name in (self._root / _COMMITS_FOLDER).names()
            if name.endswith(".json")
        ]
        if commits:
            self._load(int(commits[-1].removesuffix(".json")))

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Namespace:
        """Open the namespace at ``location``, defaulting to a new one in scratch storage."""
        return cls(spark, location or scratch_location(spark, "namespace"))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def read(
        self, name: str, only: DataFrame | None = None, **partition_filters: int
    ) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result.

        ``only`` holds distinct values of one key column to filter on as early as the layout allows:
        a table bucketed by that key is not shuffled, and a table upserted by it reads only the
        Parquet pages near those values. ``partition_filters`` prunes partitions.
        """
        if name not in self:
            raise LookupError(f"There is no table {name} in {self.location}")
        table = self._tables[name]
        if (
            only is not None
            and only.columns == [table.layout.bucket_key]
            and not partition_filters
        ):
            return self._join_buckets(table, only, "left_semi")

        df = self._scan(table, table.folders)
        for column, value in partition_filters.items():
            df = df.filter(F.col(column) == value)
        filter_by_keys = _make_key_filter(only)
        df = filter_by_keys(df.drop(*table.layout.partitions))
        if not table.upserts:
            return df
        changes = filter_by_keys(self._scan_upserts(table, table.upserts))
        unchanged_df = df.join(
            changes, null_safe_join_condition(df, changes, table.keys), "left_anti"
        )
        if len(table.upserts) > 1:
            changes = _get_latest_revisions(changes, table.keys)
        return unchanged_df.unionByName(changes.drop(_REVISION))

    def reload(self) -> None:
        """Refresh to the latest commit, picking up changes from other runs."""
        while self._commit_file(self._commit + 1).exists():
            self._load(self._commit + 1)

    def folders(self, name: str) -> list[str]:
        """Return the table's Parquet directories, excluding upserts that are not yet compacted."""
        return self._paths(self._tables[name].folders)

    def note(self, key: str, default: Any = None) -> Any:
        """Return a small JSON metadata value stored with the tables, such as load progress."""
        return self._notes.get(key, default)

    def set_note(self, key: str, value: Any) -> None:
        with self._lock, self.transaction():
            self._notes[key] = value

    def replace(
        self, name: str, rows: DataFrame, layout: TableLayout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the stored rows."""
        folder = self._write(name, layout.arrange(rows), layout)
        self._set_table(name, _TableMetadata(rows.schema.jsonValue(), [folder], layout))
        return self.read(name)

    def replace_all(
        self, tables: Mapping[str, DataFrame], layout: TableLayout = DEFAULT_LAYOUT
    ) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [
            partial(self.replace, name, df, layout) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def append(
        self, name: str, rows: DataFrame, layout: TableLayout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Append rows and return them as stored, creating the table with ``layout`` if needed."""
        if name not in self:
            return self.replace(name, rows, layout)
        table = self._tables[name]

        def write(df: DataFrame) -> str:
            return self._write(
                name, table.layout.arrange(_conform_to_schema(df, table)), table.layout
            )

        folder = write(rows)
        count = table.append_count + 1
        folders = _compact_folders(
            [*table.folders, folder], count, lambda f: write(self._scan(table, f))
        )
        self._set_table(name, replace(table, folders=folders, append_count=count))
        return _conform_to_schema(self._scan(table, [folder]), table)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert one row per key using null-safe equality, and return those rows as stored.

        Uses merge-on-read: only the given rows are written, sorted by key. This suits frequent
        small updates; prefer ``rewrite_with`` for read-heavy tables.
        """
        if name not in self:
            return self.replace(name, rows.sortWithinPartitions(*keys))
        table = self._tables[name]

        def merge(folders: list[str]) -> str:
            latest_df = _get_latest_revisions(self._scan_upserts(table, folders), keys)
            return self._write(name, latest_df.orderBy(*keys), DEFAULT_LAYOUT)

        count = table.upsert_count + 1
        changes = _conform_to_schema(rows, table).withColumn(
            _REVISION, F.lit(count).cast("long")
        )
        folder = self._write(name, changes.sortWithinPartitions(*keys), DEFAULT_LAYOUT)
        upserts = _compact_folders([*table.upserts, folder], count, merge)
        self._set_table(
            name, replace(table, upserts=upserts, keys=list(keys), upsert_count=count)
        )
        return self._scan_upserts(table, [folder]).drop(_REVISION)

    def rewrite_with(self, name: str, rows: DataFrame) -> None:
        """Upsert one row per bucket key using copy-on-write, without shuffling unchanged rows."""
        table = self._tables[name]
        changes = materialize(_conform_to_schema(rows, table))
        unchanged_df = self._join_buckets(table, changes, "left_anti")
        self._rewrite(name, unchanged_df, changes, table.layout)

    def amend(
        self,
        name: str,
        updates: DataFrame,
        values: Mapping[str, Column],
        inserts: DataFrame,
        layout: TableLayout,
    ) -> None:
        """Set ``values`` on the rows that match ``updates``, and append ``inserts``.

        The join key is the bucket key of ``layout``, and ``values`` may reference both sides.
        The table is written once and shuffled only if it is not already bucketed by that key.
        """
        table = self._tables[name]
        join_key = layout.bucket_key
        if table.layout.bucket_key == join_key:
            layout, scans = replace(
                layout, buckets=table.layout.buckets
            ), self._scan_buckets(table)
        else:
            scans = [layout.arrange(self.read(name))]
        updates = _align_to_buckets(updates.withColumn(_MATCHED, F.lit(True)), layout)
        joined_df = union_all(scan.join(updates, join_key, "left") for scan in scans)
        updated_df = update_where(joined_df, F.col(_MATCHED), values)
        self._rewrite(
            name,
            _conform_to_schema(updated_df, table),
            _conform_to_schema(inserts, table),
            layout,
        )

    def compact(self, name: str) -> DataFrame:
        """Merge pending upserts into the base table so that reads are plain scans again."""
        df, table = self.read(name), self._tables[name]
        return self.replace(name, df.orderBy(*table.keys)) if table.upserts else df

    def sink_location(self, name: str, schema: StructType) -> str:
        """Return the table's path for a streaming file sink, creating the table if needed."""
        if name not in self:
            self._set_table(
                name, _TableMetadata(schema.jsonValue(), [self._new_folder(name).name])
            )
        return self.folders(name)[0]

    def drop(self, *names: str) -> None:
        """Drop tables from the namespace, ignoring any that do not exist."""
        with self._lock, self.transaction():
            for name in names:
                self._tables.pop(name, None)

    def reset(self) -> None:
        """Drop all tables and clear the metadata notes."""
        with self._lock, self.transaction():
            self._tables, self._notes = {}, {}

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back on failure."""
        snapshot = dict(self._tables), dict(self._notes)
        self._open_transactions += 1
        try:
            yield
            if self._open_transactions == 1 and (self._tables, self._notes) != snapshot:
                self._publish()
        except BaseException:
            self._tables, self._notes = snapshot
            raise
        finally:
            self._open_transactions -= 1

    def release(self, retention_seconds: float = 0) -> None:
        """Delete directories written by this instance that no table references any more.

        Deletion breaks DataFrames that still read them, so each is retained for
        ``retention_seconds`` after a call first finds it unreferenced. Directories from other runs
        are never deleted; ``unused_folders`` lists them.
        """
        if self._open_transactions:
            raise RuntimeError("Folders cannot be released inside a transaction")
        self.reload()
        referenced = self._used_folders()
        now = time.monotonic()
        for folder in [f for f in self._own_folders if f.name not in referenced]:
            if (
                now - self._unused_since.setdefault(folder.name, now)
                >= retention_seconds
            ):
                folder.remove()
                self._own_folders.remove(folder)
                del self._unused_since[folder.name]

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites, drops or partial writes, for retention cleanup."""
        orphaned = (
            set(filter(_TABLE_FOLDER.fullmatch, self._root.names()))
            - self._used_folders()
        )
        return [f"{self.location}/{name}" for name in sorted(orphaned)]

    def _used_folders(self) -> set[str]:
        return {
            name
            for table in self._tables.values()
            for name in table.folders + table.upserts
        }

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.location}/{folder}" for folder in folders]

    def _scan(self, table: _TableMetadata, folders: Sequence[str]) -> DataFrame:
        return table.layout.scan(self.spark, self._paths(folders), table.columns())

    def _scan_upserts(self, table: _TableMetadata, folders: Sequence[str]) -> DataFrame:
        return DEFAULT_LAYOUT.scan(
            self.spark, self._paths(folders), table.columns().add(_REVISION, "long")
        )

    def _scan_buckets(self, table: _TableMetadata) -> list[DataFrame]:
        scan = partial(table.layout.scan_buckets, self.spark, schema=table.columns())
        return [scan(folder) for folder in self._paths(table.folders)]

    def _join_buckets(
        self, table: _TableMetadata, keys: DataFrame, how: str
    ) -> DataFrame:
        layout = table.layout
        schema = table.columns()
        join_key = table.layout.bucket_key
        keys = _align_to_buckets(
            keys.select(F.col(join_key).cast(schema[join_key].dataType)), layout
        )
        scans = self._scan_buckets(table)
        return union_all(
            scan.join(keys, join_key, how).select(*schema.names) for scan in scans
        )

    def _new_folder(self, name: str) -> ManagedFolder:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a lower-case table name")
        folder = self._root.new_folder(name)
        self._own_folders.append(folder)
        return folder

    def _write(self, name: str, rows: DataFrame, layout: TableLayout) -> str:
        folder = self._new_folder(name)
        layout.write(rows, str(folder))
        return folder.name

    def _rewrite(
        self, name: str, bucketed_df: DataFrame, inserts: DataFrame, layout: TableLayout
    ) -> None:
        folder = self._write(name, bucketed_df.union(layout.arrange(inserts)), layout)
        self._set_table(
            name, _TableMetadata(self._tables[name].schema, [folder], layout)
        )

    def _set_table(self, name: str, table: _TableMetadata) -> None:
        with self._lock, self.transaction():
            self._tables[name] = table

    def _commit_file(self, version: int) -> HadoopPath:
        return self._root / f"{_COMMITS_FOLDER}/{version:012d}.json"

    def _load(self, version: int) -> None:
        state = json.loads(self._commit_file(version).read_text())
        self._commit = version
        self._tables = {
            name: _TableMetadata(
                **table | {"layout": TableLayout(**table.get("layout", {}))}
            )
            for name, table in state["tables"].items()
        }
        self._notes = state["notes"]

    def _publish(self) -> None:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        state = json.dumps({"tables": tables, "notes": self._notes})
        try:
            self._commit_file(self._commit + 1).create(state.encode())
        except FileExistsError:
            raise ConcurrentModificationError(
                f"{self.location} was changed by another writer"
            ) from None
        self._commit += 1


def _conform_to_schema(rows: DataFrame, table: _TableMetadata) -> DataFrame:
    return rows.select(
        *(F.col(column.name).cast(column.dataType) for column in table.columns())
    )


def _align_to_buckets(rows: DataFrame, layout: TableLayout) -> DataFrame:
    return hint_hash_join_if_small(layout.arrange(rows), layout.buckets)


def _make_key_filter(keys: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows matching ``keys``, or a no-op if ``keys`` is None."""
    if keys is None:
        return lambda rows: rows
    (key,) = keys.columns
    range_filter = build_key_range_filter(keys, key)
    return (
        lambda rows: rows.filter(range_filter)
        .join(keys, key, "left_semi")
        .select(*rows.columns)
    )


def _get_latest_revisions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [
        column for column in changes.columns if column not in (*keys, _REVISION)
    ]
    return get_latest_rows(changes, keys, [_REVISION], value_cols)


def _compact_folders(
    folders: list[str], num_writes: int, merge: Callable[[list[str]], str]
) -> list[str]:
    """Merge the tiers that are full after ``num_writes`` writes and return the new directory list."""
    num_to_merge = 1
    while num_writes % CHANGES_PER_MERGE == 0:
        num_writes = num_writes // CHANGES_PER_MERGE
        num_to_merge = num_to_merge + CHANGES_PER_MERGE - 1
    return (
        folders
        if num_to_merge == 1
        else [*folders[:-num_to_merge], merge(folders[-num_to_merge:])]
    )
