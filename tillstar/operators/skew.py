"""Utilities for detecting skewed keys and limiting the number of rows per task."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, when, xxhash64

# Session config: groups at or below this row count are never treated as skewed.
MIN_HOT_ROWS = "spark.tillstar.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 50_000

# Session config: target row count for tasks that hold their entire input in memory.
ROWS_PER_TASK = "spark.tillstar.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

_MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"

# A skewed group is split into salt buckets a quarter the size of an average partition. Keys are
# counted in hash buckets another 16 times smaller, so unskewed ones stay far below that size.
_PIECES_PER_TASK = 4
_CELLS_PER_PIECE = 16


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a set of key columns, and the number of salts each one needs.

    Identifying hot rows by hash bucket avoids a join, is null-safe and is consistent on both sides
    of a join. The few unskewed keys that hash to a hot bucket are salted too.
    """

    cell: Column
    pieces_by_cell: Mapping[int, int]
    row_count: int

    def __bool__(self) -> bool:
        return bool(self.pieces_by_cell)

    def is_hot(self) -> Column:
        """Return whether a row's key falls in a skewed hash bucket."""
        return self.cell.isin(*self.pieces_by_cell)

    def pieces(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{bucket}L, {salts}" for bucket, salts in self.pieces_by_cell.items()
        )
        return when(self.is_hot(), expr(f"map({entries})")[self.cell]).otherwise(1)

    def salt(self, salt_columns: Sequence[str]) -> Column:
        """Return a row's salt, derived from a hash so it is deterministic across task retries."""
        return pmod(xxhash64(*salt_columns), self.pieces()).cast("int")


def find_hot_keys(rows: DataFrame, keys: Sequence[str], weight: str = "1L") -> HotKeys:
    """Detect skewed keys by counting rows per hash bucket in one pass over the key columns.

    The number of buckets depends only on the shuffle partition count, not on the data.

    Args:
        weight: A SQL expression for the number of rows that each input row represents.
    """
    conf = rows.sparkSession.conf
    num_splits = int(conf.get("spark.sql.shuffle.partitions")) * _PIECES_PER_TASK
    bucket = pmod(xxhash64(*keys), lit(num_splits * _CELLS_PER_PIECE))
    min_hot_rows = int(conf.get(MIN_HOT_ROWS, str(_DEFAULT_MIN_HOT_ROWS)))
    bucket_counts = rows.groupBy(bucket.alias("cell")).agg(
        expr(f"sum({weight}) AS count")
    )
    summary = bucket_counts.selectExpr(
        f"greatest({min_hot_rows}, sum(count) div {num_splits}) AS piece",
        f"collect_list(struct(cell, count)) FILTER (WHERE count > {min_hot_rows}) AS cells",
        "nvl(sum(count), 0) AS total",
    )
    hot_buckets_expr = "filter(cells, c -> c.count > piece)"
    split_size, hot_buckets, total = summary.selectExpr(
        "piece", hot_buckets_expr, "total"
    ).first()
    return HotKeys(
        bucket, {b: math.ceil(n / split_size) for b, n in sorted(hot_buckets)}, total
    )


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to saturate the cluster and cap the rows per task."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def needs_several_waves(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count requires more tasks than the cluster can run concurrently."""
    return task_count(spark, rows) > spark.sparkContext.defaultParallelism


@contextmanager
def bounded_scans(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise the session's minimum file scan partitions to :func:`task_count`.

    Spark sizes input partitions by compressed bytes, so one can hold millions of rows. Smaller
    splits limit the memory of tasks that buffer their input, without a shuffle. A row group is
    never split.
    """
    if not needs_several_waves(spark, rows):
        yield
        return
    previous = spark.conf.get(_MIN_SCAN_TASKS, None)
    spark.conf.set(_MIN_SCAN_TASKS, max(task_count(spark, rows), int(previous or 0)))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_MIN_SCAN_TASKS)
        else:
            spark.conf.set(_MIN_SCAN_TASKS, previous)


def aggregate_in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation with bounded memory per task. No group may span multiple key values.

    When grouping keys are nearly unique, map-side aggregation saves nothing and makes each task
    buffer its entire input. Rows are therefore repartitioned first, with a partition count based
    on the row count. Only hot keys are aggregated map-side. The input is scanned more than once.
    """
    hot_keys = find_hot_keys(rows, keys)
    num_partitions = task_count(rows.sparkSession, hot_keys.row_count)
    if not hot_keys:
        return aggregate(rows.repartition(num_partitions, *keys))
    unskewed = aggregate(
        rows.filter(~hot_keys.is_hot()).repartition(num_partitions, *keys)
    )
    return unskewed.union(aggregate(rows.filter(hot_keys.is_hot())))
