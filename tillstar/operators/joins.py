"""Join large inputs to lookup tables of unknown size, on keys that may be heavily skewed."""

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, expr, lit, sequence
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillstar.operators.skew import find_hot_keys
from tillstar.session import run_concurrently

_SALT = "_salt"

# Estimated broadcast size of one bitmap row: a cell index and its 64 bits.
_CELL_BYTES = 24


class Lookup(NamedTuple):
    """A lookup table and its join keys, ``on``.

    ``usage`` optionally holds those keys with a ``line_count`` of input rows per key, which avoids
    scanning the input for hot keys.
    """

    table: DataFrame
    on: Sequence[str]
    usage: DataFrame | None = None


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, where: str = "true"
) -> DataFrame:
    """Equi-join with null keys treated as equal. Only the left key columns are kept."""
    right_aliases = {key: f"_right_{key}" for key in on}
    key_conditions = (f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    condition = expr(" AND ".join([*key_conditions, f"({where})"]))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(table: DataFrame, shrunk_by: int = 1) -> bool:
    """Measure a table's bytes against ``spark.sql.autoBroadcastJoinThreshold``.

    Args:
        shrunk_by: Ask whether it would fit if it were so many times smaller.
    """
    limit = _broadcast_limit(table.sparkSession) * shrunk_by
    if limit <= 0:
        return False
    row_bytes = " + ".join(
        _estimate_size_expr(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return table.selectExpr(f"nvl(sum(8 + {row_bytes}), 0)").first()[0] <= limit


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``table`` to ``rows`` without sending all rows of a hot key to one task.

    If the table's measured size is small enough, it is broadcast and ``rows`` is not shuffled.
    Otherwise each hot key is salted, and the table's rows for that key are replicated once per
    salt bucket. Null keys match each other.

    Measuring costs an extra scan of both inputs, so they should be materialized or cheap to compute.

    Args:
        on: Join keys, with the same names and types on both sides.
        spread: Columns of ``rows`` to salt on, such as a row id. They should vary within a key.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        where: An additional SQL join condition.
    """
    return _choose_join(rows, Lookup(table, on), spread)(rows, how=how, where=where)


def lookup_all(
    rows: DataFrame, tables: Sequence[tuple], spread: Sequence[str]
) -> DataFrame:
    """Apply a left :func:`lookup` for each :class:`Lookup`, choosing all join strategies first."""
    planners = (partial(_choose_join, rows, Lookup(*entry), spread) for entry in tables)
    for join in run_concurrently(rows.sparkSession, *planners):
        rows = join(rows, how="left")
    return rows


def lookup_sparse(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Apply a ``left`` or ``inner`` :func:`lookup` where most rows are expected to have no match.

    If the table is too large to broadcast, a bitmap of its keys (a single-hash Bloom filter) is
    broadcast instead. Only rows that pass the filter are shuffled for the exact join. The false
    positive rate grows with the number of keys relative to the bitmap's size.
    """
    if fits_broadcast(table):
        return null_safe_join(rows, broadcast(table), on, how)
    num_cells = _broadcast_limit(rows.sparkSession) // _CELL_BYTES
    if num_cells < 1:
        return lookup(rows, table, on, spread, how)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in on)})"
    cell = expr(f"pmod({key_hash} >> 6, {num_cells})")
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = table.groupBy(cell.alias("_cell")).agg(expr(f"bit_or({bit}) AS _bits"))
    with_bitmap = rows.withColumn("_cell", cell).join(
        broadcast(bitmap), "_cell", "left"
    )
    candidates, unmatched = (
        with_bitmap.filter(f"(nvl(_bits, 0L) & {bit}) {operator} 0").drop(
            "_cell", "_bits"
        )
        for operator in ("!=", "=")
    )
    joined = lookup(candidates, table, on, spread, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _choose_join(
    rows: DataFrame, target: Lookup, spread: Sequence[str]
) -> Callable[..., DataFrame]:
    """Choose a strategy by size and skew; return :func:`null_safe_join` with its right side bound."""
    table, on, usage = target
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if any(row_types[key] != table_types[key] for key in on):
        # Equal values of different types hash differently, and would be salted differently.
        raise TypeError(f"The keys {on} must have the same types on both sides")
    if fits_broadcast(table):
        return partial(null_safe_join, right=broadcast(table), on=on)
    # Force a sort-merge join so Spark cannot broadcast the oversized table on a low size estimate.
    table = table.hint("merge")
    hot_keys = (
        find_hot_keys(rows, on)
        if usage is None
        else find_hot_keys(usage, on, "line_count")
    )
    if not hot_keys:
        return partial(null_safe_join, right=table, on=on)
    replicated = table.withColumn(
        _SALT, explode(sequence(lit(0), hot_keys.pieces() - 1))
    )

    def salted_join(left: DataFrame, **options: str) -> DataFrame:
        salted = left.withColumn(_SALT, hot_keys.salt(spread))
        return null_safe_join(salted, replicated, [*on, _SALT], **options).drop(_SALT)

    return salted_join


def _estimate_size_expr(column_expr: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimate_size_expr(f"{column_expr}.`{f.name}`", f.dataType)
                    for f in kind
                ),
            ]
        )
    if isinstance(kind, StringType | BinaryType | ArrayType | MapType):
        return f"8 + nvl(octet_length(string({column_expr})), 0)"
    return "8"
