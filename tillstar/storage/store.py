"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so jobs follow the write-audit-publish pattern. Every write
goes to a new folder, and a small commit file then lists the folders that make up each table::

    <root>/_commits/00000002.json
    <root>/dim_product/write_id=w5e0c.../part-*.parquet
    <root>/fact_sales/write_id=w91b7.../period=2010/part-*.parquet

A job that fails midway leaves only unreferenced folders. Nothing is overwritten, so readers of
an earlier commit keep a consistent snapshot; ``storage.retention`` handles expired folders.
A store supports one writer at a time.
"""

import json
import logging
import re
import time
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
)

from tillstar.errors import JobError
from tillstar.operators.joins import fits_broadcast
from tillstar.operators.latest import keep_last
from tillstar.session import run_concurrently
from tillstar.storage.files import Folder

logger = logging.getLogger(__name__)

Revision = Callable[[DataFrame], DataFrame]

STAGING = "_staging"

_COMMIT_FILE = "_commits/{:08d}.json"
_UPSERT_NO = "upsert_no"
_CODEC = "zstd"


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and physical layout of a stored table.

    Attributes:
        columns: Mapping of column name to data type.
        key: The columns that identify a row.
        extras: Optional columns that default to null and are read only on request.
        period: A SQL expression for the year or month, as an integer, that partitions the files.
            Rows are shuffled by it on write to avoid small files in each partition.
        sorted_by: For a table too large for that shuffle, the column to sort by within each task,
            so that readers can skip most of each file.
        clustered: Whether files are range-partitioned by key, so lookups can skip most of them.
        upserted: Whether an appended row replaces earlier rows with the same key (merge-on-read).
            Only changed rows are written; reads and compaction keep the latest version.
        present_if: For an upserted table, a SQL predicate. Rows that fail it count as deleted.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    extras: Mapping[str, str] = field(default_factory=dict)
    period: str | None = None
    sorted_by: str | None = None
    clustered: bool = False
    upserted: bool = False
    present_if: str = "true"

    @property
    def file_columns(self) -> dict[str, str]:
        """The columns stored in the data files."""
        return {
            **self.columns,
            **self.extras,
            **({_UPSERT_NO: "bigint"} if self.upserted else {}),
        }

    @property
    def partition_columns(self) -> dict[str, str]:
        """The partition columns encoded in folder names."""
        return {"write_id": "string", **({"period": "int"} if self.period else {})}

    @property
    def deletions(self) -> "Table":
        """The tombstone table, which records this table's deleted rows by write id and key."""
        key = {name: self.file_columns[name] for name in self.key}
        return Table(f"{self.name}_deletions", {"deleted_from": "string", **key})

    def period_follows_from(self, columns: Sequence[str]) -> bool:
        """Return whether the table is partitioned by a period derivable from ``columns``."""
        required = self.columns.keys() & re.findall(r"\w+", self.period or "")
        return bool(required) and required <= set(columns)


@dataclass(frozen=True)
class TableWrite:
    """The row count and duration of one write to a table."""

    table: str
    rows: int
    seconds: float


class WriteResult(NamedTuple):
    """Newly written rows, read back from their files."""

    rows: DataFrame
    row_count: int


def month_of(column: str) -> str:
    """Build a monthly :attr:`Table.period` from a date or timestamp column. Nulls map to 0."""
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


class Store:
    """The latest committed snapshot of the tables under a folder, plus this handle's changes.

    Attributes:
        state: Progress markers of the jobs that write here, committed with the tables.
        writes: Metrics for each write made through this handle.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = Folder(spark, root)
        self.root = self.files.path
        self.version = self._latest_version()
        latest = self.commit_record(self.version) if self.version else {}
        self.state: dict[str, Any] = latest.get("state", {})
        self.writes: list[TableWrite] = []
        self._folders: dict[str, list[str]] = latest.get("folders", {})
        self._upserts: int = latest.get("upserts", 0)
        self._held_back: list[str] | None = None
        self._committed = self._content()

    def table_names(self) -> list[str]:
        """Return the names of the tables and saved results that have data files."""
        return sorted(name for name, folders in self._folders.items() if folders)

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders, relative to the table root."""
        return self._folders.get(table.name, [])

    def read(
        self, table: Table, extras: bool = False, only: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table. Return an empty DataFrame if it has never been written.

        Args:
            only: The columns to read, which must include those in ``present_if``. An upserted
                table shuffles every column read, regardless of any later projection.
        """
        return self._current(
            table, self._scan(table, self.folders(table)), extras, only
        )

    def read_matching(
        self, table: Table, keys: DataFrame, only: Sequence[str] = ()
    ) -> DataFrame:
        """Read the rows that match ``keys`` on all of its columns. Keys must not be null.

        Partitions without a matching key and files outside the key range are pruned, and small
        key sets are broadcast, so a small batch does not shuffle the table's full history.
        """
        return self._current(
            table, self._scan_matching(table, keys), extras=True, only=only
        )

    def read_named(self, name: str) -> DataFrame:
        """Read a saved result or append-only table by name, inferring the schema from its files."""
        if not self._folders.get(name):
            raise JobError(
                f"{self.root} has no table {name}, only {self.table_names()}"
            )
        return self.spark.read.parquet(
            *(f"{self.root}/{name}/{f}" for f in self._folders[name])
        )

    def append(
        self, table: Table, df: DataFrame, in_ranges: bool = False
    ) -> WriteResult:
        """Append rows to a table, and return them as written so that they can be audited.

        Args:
            in_ranges: Whether ``df`` is already range-partitioned by key, which lets a clustered
                table skip the shuffle.
        """
        if table.upserted:
            self._upserts += 1
            df = df.withColumn(_UPSERT_NO, lit(self._upserts))
        folders, count = self._write(table, df, in_ranges=in_ranges)
        if count:
            self._folders[table.name] = [*self.folders(table), *folders]
        return WriteResult(
            self._scan_files(table, folders).select(*table.columns), count
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the entire contents of a table with ``df``."""
        self._folders[table.name], _ = self._write(table, df)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match ``keys``.

        Deletes are stored as tombstones and applied on read until there are too many to broadcast.
        """
        tombstones = self._scan_matching(table, keys).withColumnRenamed(
            "write_id", "deleted_from"
        )
        self.append(table.deletions, tombstones)
        self.compact(table.deletions)
        if not fits_broadcast(self.read(table.deletions)):
            self.purge(table)

    def purge(self, table: Table) -> None:
        """Rewrite the folders that contain deleted rows, so their files can be read directly."""
        if self.folders(table.deletions):
            stored = self._scan_files(table, self.folders(table))
            path_parts = (
                concat(lit(f"{name}="), name) for name in table.partition_columns
            )
            deleted_rows = self._join_deletions(table, stored, "left_semi")
            affected_folders = (
                deleted_rows.select(concat_ws("/", *path_parts)).distinct().collect()
            )
            self._rewrite(table, [row[0] for row in affected_folders], lambda df: df)
            self._folders[table.deletions.name] = []

    def compact(self, table: Table, max_folders: int = 8) -> None:
        """Merge folders with the same period and compaction level once they exceed ``max_folders``.

        Tiering avoids merging small folders with large ones. Called after every batch, this keeps
        both the folder count and write amplification logarithmic.
        """
        level = 0
        while any(_merge_count(folder) >= level for folder in self.folders(table)):
            by_period = defaultdict(list)
            for folder in self.folders(table):
                if _merge_count(folder) == level:
                    by_period[folder.partition("/")[2]].append(folder)
            to_merge = (
                group
                for group in by_period.values()
                if len(group) > max(max_folders, 1)
            )
            self.merge(table, [folder for group in to_merge for folder in group])
            level += 1

    def merge(self, table: Table, folders: Sequence[str]) -> None:
        """Compact the given folders into fewer, larger files, dropping superseded rows."""

        def compact_rows(df: DataFrame) -> DataFrame:
            latest = keep_last(df, table.key, [_UPSERT_NO]) if table.upserted else df
            return latest.hint("rebalance", *(["period"] if table.period else []))

        self._rewrite(table, folders, compact_rows, more_merges=1)

    def hold_back(self) -> None:
        """Send writes to the staging folder until the next commit moves them into their tables.

        DataFrames read from staged writes are invalid after that commit and must be read again.
        """
        self._held_back = self._held_back or []

    def start_over(self) -> None:
        """Reset all tables and state, so that the next commit replaces the store's contents."""
        self._folders, self.state = {}, {}

    def save_results(self, **results: DataFrame) -> None:
        """Replace report tables, taking each table's schema from its DataFrame."""
        writes = (
            partial(self.replace, Table(name, dict(df.dtypes)), df)
            for name, df in results.items()
        )
        run_concurrently(self.spark, *writes)

    def commit(self) -> None:
        """Atomically publish all changes to tables and state. Do nothing if there are none."""
        staged_paths, self._held_back = self._held_back or [], None
        for path in staged_paths:
            self.files.move(f"{STAGING}/{path}", path)
        snapshot = self._content()
        if snapshot == self._committed:
            return
        version = self.version + 1
        record = {
            "version": version,
            "time": time.time(),
            "state": self.state,
            "upserts": self._upserts,
            "writes": [asdict(write) for write in self.writes],
            "folders": self._folders,
        }
        self.files.create_text(
            _COMMIT_FILE.format(version), json.dumps(record, indent=1)
        )
        self.version, self._committed = version, snapshot

    def commit_record(self, version: int) -> dict[str, Any]:
        """Read the commit metadata for a version."""
        return json.loads(self.files.read_text(_COMMIT_FILE.format(version)))

    def _latest_version(self) -> int:
        """Binary search for the latest version; streams have too many commits to list per batch."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(_COMMIT_FILE.format(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _content(self) -> str:
        return json.dumps([self._folders, self.state], sort_keys=True)

    def _current(
        self, table: Table, stored: DataFrame, extras: bool, only: Sequence[str]
    ) -> DataFrame:
        if table.upserted:
            if only:
                stored = stored.select(*dict.fromkeys([*table.key, *only, _UPSERT_NO]))
            stored = keep_last(stored, table.key, [_UPSERT_NO]).filter(table.present_if)
        return stored.select(
            *(only or [*table.columns, *(table.extras if extras else ())])
        )

    def _scan_matching(self, table: Table, keys: DataFrame) -> DataFrame:
        folders = self.folders(table)
        if not folders:
            return self._scan(table, folders)
        can_prune = table.period_follows_from(keys.columns)
        # Collect the bounds as strings, because Python cannot represent every date that Spark can.
        ranges = (
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in keys.columns
        )
        key_stats = keys.agg(
            collect_set(expr(table.period if can_prune else "0")), *ranges
        )
        (periods, *bounds), can_broadcast = run_concurrently(
            self.spark, key_stats.first, partial(fits_broadcast, keys)
        )
        if can_prune:
            folders = [
                name for name in folders if int(name.rpartition("=")[2]) in periods
            ]
        stored = self._scan(table, folders)
        for (name, dtype), min_max in zip(keys.dtypes, bounds):
            stored = stored.filter(
                col(name).between(*(lit(v).cast(dtype) for v in min_max))
            )
        hinted_keys = (
            broadcast(keys) if can_broadcast else keys.distinct().hint("merge")
        )
        return stored.join(hinted_keys, keys.columns, "left_semi")

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        stored = self._scan_files(table, folders)
        has_deletions = self.folders(table.deletions)
        return (
            self._join_deletions(table, stored, "left_anti")
            if has_deletions
            else stored
        )

    def _join_deletions(self, table: Table, stored: DataFrame, how: str) -> DataFrame:
        tombstones = self.read(table.deletions).withColumnRenamed(
            "deleted_from", "write_id"
        )
        hinted = (
            broadcast(tombstones)
            if fits_broadcast(tombstones)
            else tombstones.hint("merge")
        )
        return stored.join(hinted, tombstones.columns, how)

    def _scan_files(self, table: Table, folders: Sequence[str]) -> DataFrame:
        columns = {**table.file_columns, **table.partition_columns}
        if not folders:
            nulls = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            )
            return self.spark.range(1).selectExpr(*nulls).limit(0)
        paths_by_base = defaultdict(list)
        for folder in folders:
            staged = f"{table.name}/{folder.partition('/')[0]}" in (
                self._held_back or ()
            )
            base = (
                f"{self.root}/{STAGING}/{table.name}"
                if staged
                else f"{self.root}/{table.name}"
            )
            paths_by_base[base].append(f"{base}/{folder}")
        scans = (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", base)
            .parquet(*paths)
            for base, paths in paths_by_base.items()
        )
        return reduce(DataFrame.union, scans)

    def _rewrite(
        self,
        table: Table,
        folders: Sequence[str],
        transform: Revision,
        more_merges: int = 0,
    ) -> None:
        if replaced := set(folders):
            level = max(map(_merge_count, folders)) + more_merges
            new_folders, count = self._write(
                table, transform(self._scan(table, folders)), level
            )
            unchanged = [
                folder for folder in self.folders(table) if folder not in replaced
            ]
            self._folders[table.name] = unchanged + new_folders if count else unchanged

    def _write(
        self, table: Table, df: DataFrame, level: int = 0, in_ranges: bool = False
    ) -> tuple[list[str], int]:
        start_time = time.monotonic()
        missing_columns = (
            table.file_columns.keys() - table.columns.keys() - set(df.columns)
        )
        df = df.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_columns else f'`{name}`'} AS {dtype}) AS `{name}`"
                for name, dtype in table.file_columns.items()
            )
        )
        folder = f"write_id=w{self.files.RUN}{uuid.uuid4().hex[:16]}-{level}"
        path = f"{table.name}/{folder}"
        if self._held_back is not None:
            self._held_back.append(path)
            path = f"{STAGING}/{path}"
        if table.period:
            df = df.withColumn("period", expr(table.period))
            if table.sorted_by:
                df = df.sortWithinPartitions("period", table.sorted_by)
            else:
                df = df.hint("rebalance", "period")
            df.write.partitionBy("period").parquet(
                f"{self.root}/{path}", compression=_CODEC
            )
            names = self.files.names(path)
            folders = [
                f"{folder}/{name}" for name in names if name.startswith("period=")
            ]
        else:
            if table.clustered:
                df = (df.sortWithinPartitions if in_ranges else df.orderBy)(*table.key)
            df.write.parquet(f"{self.root}/{path}", compression=_CODEC)
            folders = [folder]
        count = self._scan_files(table, folders).count()
        write = TableWrite(table.name, count, round(time.monotonic() - start_time, 3))
        logger.info("%s: %d rows in %.2f s", write.table, write.rows, write.seconds)
        self.writes.append(write)
        return folders, count


def _merge_count(folder: str) -> int:
    """Parse a folder's compaction level (number of merges) from its write id suffix."""
    return int(folder.partition("/")[0].partition("-")[2] or 0)
