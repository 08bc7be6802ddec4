"""Compact small files and vacuum superseded data left behind by incremental loads."""

import math
from collections import defaultdict
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession

from tillstar.errors import IntegrityError
from tillstar.plans.incremental_load import load_transaction_history
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.storage.retention import DEFAULT_RETENTION, reclaim_space
from tillstar.storage.store import Store, Table, to_ddl
from tillstar.storage.workspace import new_folder
from tillstar.warehouse.schema import FACT_SALES, REJECTED_ROWS, STAR_TABLES
from tillstar.warehouse.star import open_warehouse

# Files that average at least this size are not worth compacting.
_SMALL_FILE_THRESHOLD_BYTES = 32 << 20


def compact_star(
    spark: SparkSession, warehouse_path: str, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Compact each table's small files, vacuum expired data and return a per-table report.

    Compacted files are committed only if every table's row count, revenue and checksum are
    unchanged. Nothing is deleted before that commit, so the job is safe to interrupt at any point.
    See ``storage.retention.reclaim_space`` for what is deleted and what is only reported.
    """
    store = open_warehouse(spark, warehouse_path)
    files_before = {
        table: len(store.files.data_file_sizes(table.name)) for table in STAR_TABLES
    }
    tables = (*STAR_TABLES, REJECTED_ROWS)
    run_concurrently(
        spark, *(partial(_merge_small_files, store, table) for table in tables)
    )
    store.commit()
    reclaim_space(store, retention)
    return reduce(
        DataFrame.union,
        (_compaction_report(store, *entry) for entry in files_before.items()),
    )


def _merge_small_files(store: Store, table: Table) -> None:
    partitions = defaultdict(list)
    for folder in store.folders(table):
        partitions[folder.partition("/")[2]].append(folder)

    def needs_compaction(folders: list[str]) -> bool:
        sizes = [
            size
            for f in folders
            for size in store.files.data_file_sizes(f"{table.name}/{f}")
        ]
        return len(sizes) > math.ceil(sum(sizes) / _SMALL_FILE_THRESHOLD_BYTES)

    to_compact = [
        f for group in filter(needs_compaction, partitions.values()) for f in group
    ]
    if to_compact or store.folders(table.deletions):
        before = _control_totals(store, table)
        store.merge(table, to_compact)
        store.purge(table)
        if (after := _control_totals(store, table)) != before:
            raise IntegrityError(
                f"Merging would change {table.name} from {before} to {after}"
            )


def _control_totals(store: Store, table: Table) -> Row:
    df = store.read(table, extras=True)
    return df.selectExpr(
        "count(*)", _net_revenue(table), "bit_xor(xxhash64(*))"
    ).first()


def _net_revenue(table: Table) -> str:
    revenue_expr = "nvl(sum(total_revenue), 0)" if table is FACT_SALES else "NULL"
    return f"CAST({revenue_expr} AS decimal(22,2)) AS net_revenue"


def _compaction_report(store: Store, table: Table, files_before: int) -> DataFrame:
    files_after = len(store.files.data_file_sizes(table.name))
    reader = store.spark.read.schema(to_ddl(table.columns)).option(
        "recursiveFileLookup", True
    )
    rows_on_disk = (
        reader.parquet(f"{store.root}/{table.name}").count() if files_after else 0
    )
    return store.read(table).selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS row_count",
        _net_revenue(table),
        f"{rows_on_disk}L AS rows_on_disk",
        f"{files_before}L AS files_before",
        f"{files_after}L AS files_after",
    )


@query
def compact_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the OLTP table in batches, then compact the small files and vacuum the old ones."""
    target = target or new_folder(spark, "warehouse")
    load_transaction_history(spark, data_dir, target)
    return compact_star(spark, target, retention=timedelta(0))
