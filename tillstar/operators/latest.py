"""Deduplication to the first or last row per key, and point-in-time (as-of) joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)

from tillstar.operators.joins import lookup
from tillstar.operators.ordering import running_max, with_running_aggregates
from tillstar.operators.skew import find_hot_keys
from tillstar.storage.workspace import materialize

# Maximum number of versions an event is compared with. Longer histories are forward-filled.
SHORT_HISTORY_THRESHOLD = 24


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``.

    This uses an aggregate instead of a window, so each task shuffles only one row even for hot keys.
    """
    return _select_row_per_key(rows, keys, order, min_by)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``; see :func:`keep_first`."""
    return _select_row_per_key(rows, keys, order, max_by)


def keep_last_range_partitioned(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Apply :func:`keep_last` and range-partition the result by key in the same shuffle.

    Hot keys are deduplicated first using map-side aggregation. The input is read more than once.
    """
    if hot_keys := find_hot_keys(rows, keys):
        rows = rows.filter(~hot_keys.is_hot()).union(
            keep_last(rows.filter(hot_keys.is_hot()), keys, order)
        )
    return keep_last(rows.repartitionByRange(*keys), keys, order)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    by: Sequence[str],
    event_order: tuple[str, str],
    version_order: tuple[str, str],
    into: str,
) -> DataFrame:
    """Join each event to its key's latest version at or before the event time, as struct ``into``.

    For keys with a short history, events are joined to the versions' validity intervals, without
    being shuffled if the intervals can be broadcast. For keys with a long history, versions and
    events are merged into one timeline and forward-filled, so no event is compared with many versions.

    Args:
        event_order: The time column and a unique id column of ``events``.
        version_order: The same for ``versions``; ties on time are resolved by the highest id.
    """
    attributes = [
        name for name in versions.columns if name not in (*by, *version_order)
    ]
    version_structs = versions.select(
        *by, *version_order, struct(*version_order, *attributes)
    )
    version_structs = version_structs.toDF(*by, "_time", "_id", into)
    version_counts = versions.groupBy(*by).count()
    long_history_keys = materialize(
        version_counts.filter(col("count") > SHORT_HISTORY_THRESHOLD).select(*by)
    )
    if long_history_keys.isEmpty():
        return _join_validity_intervals(events, version_structs, by, event_order)

    def filter_by_history(how: str) -> tuple[DataFrame, DataFrame]:
        return (
            lookup(events, long_history_keys, by, [event_order[1]], how),
            lookup(version_structs, long_history_keys, by, ["_id"], how),
        )

    short_history_events = _join_validity_intervals(
        *filter_by_history("left_anti"), by, event_order
    )
    return short_history_events.union(
        _forward_fill(*filter_by_history("left_semi"), by, event_order, into)
    )


def _join_validity_intervals(
    events: DataFrame,
    version_structs: DataFrame,
    by: Sequence[str],
    event_order: tuple[str, str],
) -> DataFrame:
    event_time, event_id = event_order
    window = Window.partitionBy(*by).orderBy("_time", "_id")
    intervals = materialize(
        version_structs.withColumn("_until", lead("_time").over(window))
    )
    in_interval = (
        f"_time <= `{event_time}` AND (_until IS NULL OR `{event_time}` < _until)"
    )
    return lookup(events, intervals, by, [event_id], where=in_interval).drop(
        "_time", "_id", "_until"
    )


def _forward_fill(
    events: DataFrame,
    version_structs: DataFrame,
    by: Sequence[str],
    event_order: tuple[str, str],
    into: str,
) -> DataFrame:
    event_time, event_id = map(col, event_order)
    tagged_events = events.withColumns(
        {"_time": event_time, "_is_event": lit(True), "_id": event_id}
    )
    timeline = materialize(
        tagged_events.unionByName(version_structs, allowMissingColumns=True)
    )
    order = ["_time", asc_nulls_first("_is_event"), "_id"]
    filled = with_running_aggregates(
        timeline, by, order, _latest=running_max(col(into))
    )
    return filled.filter("_is_event").select(
        *events.columns, col("_latest").alias(into)
    )


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_chosen")
    )
    return selected.select(*keys, "_chosen.*").select(*rows.columns)
