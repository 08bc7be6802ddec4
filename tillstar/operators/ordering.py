"""Row numbers, ntiles, ranks and running aggregates that never sort a large group in one task.

A window function processes each window partition in a single task. These operators instead
range-partition on the sort order, compute within each partition, and apply an offset from the
preceding partitions. The offsets take one row per partition, regardless of the input size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
)

from tillstar.operators.joins import lookup, null_safe_join
from tillstar.operators.skew import find_hot_keys
from tillstar.storage.workspace import materialize

Order = Sequence[Column | str]

_PARTITION_ID = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per partition and then merged."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum that ignores nulls."""
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc + x, x, acc))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def number_rows(
    rows: DataFrame, order: Order, output_column: str, after: int = 0
) -> DataFrame:
    """Number rows consecutively from ``after + 1`` and materialize. ``order`` must have no ties."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        _PARTITION_ID: spark_partition_id(),
        output_column: monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_rows.withColumns(id_columns))
    # The generated ids are consecutive within each partition and start at 0 in the first.
    offsets = [after + 1] * max(partitioned.rdd.getNumPartitions(), 1)
    if len(offsets) > 1:
        partition_stats = partitioned.groupBy(_PARTITION_ID).agg(
            F.min(output_column), count("*")
        )
        for partition_id, first_id, row_count in sorted(partition_stats.collect()):
            offsets[partition_id] = after + 1 - first_id
            after += row_count
    offset_expr = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID}]"
    )
    return partitioned.withColumn(output_column, col(output_column) + offset_expr).drop(
        _PARTITION_ID
    )


def with_ntiles(
    rows: DataFrame, measures: Mapping[str, Column], unique_key: str, tiles: int
) -> DataFrame:
    """Add SQL's ``ntile`` for each numeric measure, ascending, breaking ties by ``unique_key``.

    The measures are unpivoted so that a single sort ranks them all.
    """
    unpivoted = rows.select(
        "*", posexplode(array(*measures.values())).alias("_which", "_value")
    )
    numbered = number_rows(unpivoted, ["_which", "_value", unique_key], "_number")
    row_count = numbered.count() // len(measures)
    tile_size, remainder = divmod(row_count, tiles)
    row_index = f"(_number - 1 - _which * {row_count}L)"
    tile = expr(
        f"1 + int(if({row_index} < {remainder * (tile_size + 1)}, {row_index} div {tile_size + 1},"
        f" ({row_index} - {remainder}) div {max(tile_size, 1)}))"
    )
    return numbered.groupBy(*rows.columns).agg(
        *(
            F.max(when(col("_which") == index, tile)).alias(name)
            for index, name in enumerate(measures)
        )
    )


def with_running_aggregates(
    rows: DataFrame, by: Sequence[str], order: Order, **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates, including the current row, within each ``by`` group.

    Small groups use a plain window. Hot groups, or the whole input if ``by`` is empty, are
    range-partitioned. ``order`` must have no ties within a group. The input is read more than
    once, so it should be materialized or cheap to compute.
    """
    if not by:
        return _running_across_partitions(rows, by, order, aggs)
    hot_keys = find_hot_keys(rows, by)
    if not hot_keys:
        return _running_within_groups(rows, by, order, aggs)
    small_groups = _running_within_groups(
        rows.filter(~hot_keys.is_hot()), by, order, aggs
    )
    return small_groups.unionByName(
        _running_across_partitions(rows.filter(hot_keys.is_hot()), by, order, aggs)
    )


def rank_distinct_values(
    rows: DataFrame, value_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct value in each group, ranked in descending order.

    ``ties`` is the number of rows with the value, ``rank`` is 1 plus the number of rows with a
    greater value, and ``cumulative`` sums all values greater than or equal to it. Ties are
    aggregated first, so any number of rows may share a value.
    """
    value_counts = rows.groupBy(*by, value_column).agg(count("*").alias("ties"))
    ranked = with_running_aggregates(
        value_counts,
        by,
        [desc(value_column)],
        rank=running_sum(col("ties")),
        cumulative=running_sum(col(value_column) * col("ties")),
    )
    return ranked.withColumn("rank", expr("rank - ties + 1"))


def with_rank_and_cumulative(
    rows: DataFrame, value_column: str, spread: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` and ``cumulative`` from :func:`rank_distinct_values` to every row."""
    ranked = materialize(rank_distinct_values(rows, value_column, by).drop("ties"))
    return lookup(rows, ranked, [*by, value_column], spread)


def _running_within_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
    )


def _running_across_partitions(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            _PARTITION_ID, spark_partition_id()
        )
    )
    group_keys = [*by, _PARTITION_ID]
    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions <= 1:
        return _running_within_groups(partitioned, group_keys, order, aggs).drop(
            _PARTITION_ID
        )

    # Keep one task per range: hashing could send several to one task, and Spark could coalesce them.
    local = _running_within_groups(
        partitioned.repartitionById(num_partitions, _PARTITION_ID),
        group_keys,
        order,
        aggs,
    )
    offset_columns = {name: f"_earlier_{name}" for name in aggs}
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only one group can span each partition boundary, so the broadcast has fewer rows than partitions.
    offsets = (
        partitioned.groupBy(*group_keys)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        .select(
            *group_keys,
            *(
                aggs[name]
                .aggregate(name)
                .over(preceding_window)
                .alias(offset_columns[name])
                for name in aggs
            ),
        )
        .dropna(how="all", subset=list(offset_columns.values()))
    )
    merged = {
        name: aggs[name].merge(col(offset_columns[name]), col(name)) for name in aggs
    }
    return (
        null_safe_join(local, broadcast(offsets), group_keys, "left")
        .withColumns(merged)
        .drop(_PARTITION_ID, *offset_columns.values())
    )
