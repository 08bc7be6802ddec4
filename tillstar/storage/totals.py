"""Stored aggregates that are updated incrementally, without rereading earlier batches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillstar.storage.store import Revision, Store, Table
from tillstar.storage.workspace import materialize


def count_new_keys(
    store: Store,
    key_table: Table,
    df: DataFrame,
    count_column: str,
    where: Column | str = "true",
) -> DataFrame:
    """Return ``df`` plus one row with ``count_column`` set to 1 for each previously unseen key.

    The keys of rows that satisfy ``where`` are recorded in ``key_table``. This turns an exact
    distinct count into a sum, even if the same key appears in several batches.
    """
    df = materialize(df)
    keys = df.filter(where).select(*key_table.key)
    new_keys = keys.distinct().join(
        store.read_matching(key_table, keys), keys.columns, "left_anti"
    )
    increments = store.append(key_table, new_keys).rows.withColumn(count_column, lit(1))
    return df.unionByName(increments, allowMissingColumns=True)


def add_to_totals(
    store: Store,
    table: Table,
    deltas: DataFrame,
    merge: Mapping[str, Column] | None = None,
    finish: Revision = lambda totals: totals,
) -> None:
    """Append updated totals to an upserted table, only for the keys in ``deltas``.

    Args:
        deltas: Materialized rows, any number per key. Non-key columns in the table are summed.
        merge: Aggregates to use instead of sum, by column. Each must support partial aggregation.
        finish: Derives additional columns from the updated totals.
    """
    measures = [
        name
        for name in deltas.columns
        if name in table.columns and name not in table.key
    ]
    sums = {name: coalesce(F.sum(name), lit(0)) for name in measures}
    aggregates = [expr.alias(name) for name, expr in {**sums, **(merge or {})}.items()]
    stored = store.read_matching(table, deltas.select(*table.key).distinct())
    combined = stored.unionByName(deltas, allowMissingColumns=True)
    store.append(table, finish(combined.groupBy(*table.key).agg(*aggregates)))
