"""Helpers for building fixed-row summary reports and grand totals."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct


def summary_rows(df: DataFrame, row_specs: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Return one row per entry in ``row_specs``, computed in a single pass over ``df``.

    Each spec maps column names to aggregates or literals. Empty input still produces every row.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    return df.agg(array(*structs).alias("report")).select(inline("report"))


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column as a scalar subquery that can be used in any DataFrame."""
    return df.agg(F.sum(column)).scalar()
