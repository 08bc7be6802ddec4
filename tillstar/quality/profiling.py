"""Table profiling: null counts, distinct counts, value frequencies, samples and duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from tillstar.functions.codes import fill_null_description
from tillstar.functions.ratios import percent
from tillstar.operators.skew import aggregate_in_bounded_tasks
from tillstar.operators.summaries import summary_rows
from tillstar.registry import query
from tillstar.sources.tables import RAW_COLUMNS, read_table
from tillstar.warehouse import cleaning

CONTENT_COLUMNS = [name for name in RAW_COLUMNS if name != "row_id"]


def null_profile(df: DataFrame) -> DataFrame:
    """Profile each column's type and nulls (including NaN) in one pass, without shuffling rows."""
    report = (
        {
            "column_name": name,
            "data_type": dtype,
            "row_count": count("*"),
            "null_count": count_if(isnull(name)),
        }
        for name, dtype in df.dtypes
    )
    return _with_null_pct(summary_rows(cleaning.nan_to_null(df), report))


def column_profile(
    df: DataFrame, columns: Sequence[str], subsets: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each column's type, null count and exact distinct count per ``subset`` of rows.

    All columns and subsets share one scan. Values are pre-aggregated, so only distinct values are
    shuffled and frequent values cause no skew.
    """
    subsets = subsets or {"all": lit(True)}
    dtypes = dict(df.dtypes)
    # Unpivot into one value column per data type to avoid casting every value to a string.
    value_types = list(dict.fromkeys(dtypes[name] for name in columns))
    value_cols = [f"value_{index}" for index in range(len(value_types))]
    stack_args = ", ".join(
        f"{index}, "
        + ", ".join(f"`{name}`" if t == dtypes[name] else "NULL" for t in value_types)
        for index, name in enumerate(columns)
    )
    flags = {
        f"in_{index}": condition for index, condition in enumerate(subsets.values())
    }
    frequencies = (
        cleaning.nan_to_null(df)
        .withColumns(flags)
        .selectExpr(
            *flags,
            f"stack({len(columns)}, {stack_args}) AS (number, {', '.join(value_cols)})",
        )
        .groupBy("number", *value_cols)
        .agg(*(count_if(flag).alias(flag) for flag in flags))
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_cols)
    report = (
        {
            "subset": subset,
            "column_name": name,
            "data_type": dtypes[name],
            "row_count": F.expr(f"nvl(sum(if(number = {index}, {flag}, 0)), 0)"),
            "null_count": F.expr(
                f"nvl(sum(if(number = {index} AND {is_null}, {flag}, 0)), 0)"
            ),
            "distinct_count": F.expr(
                f"count_if(number = {index} AND {flag} > 0 AND NOT ({is_null}))"
            ),
        }
        for subset, flag in zip(subsets, flags)
        for index, name in enumerate(columns)
    )
    return _with_null_pct(summary_rows(frequencies, report))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-null value, most frequent first."""
    values = cleaning.nan_to_null(df.select(column)).dropna()
    counts = values.groupBy(column).agg(count("*").alias("row_count"))
    return counts.orderBy(desc("row_count"), column)


def sample_rows(
    df: DataFrame, size: int, seed: int, id_column: str = "row_id"
) -> DataFrame:
    """Return a uniform sample without replacement, determined only by the ids and the seed.

    Selects the rows with the lowest seeded hashes, so each task emits at most ``size`` rows.
    """
    return df.orderBy(xxhash64(lit(seed), id_column), id_column).limit(size)


def find_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return groups of duplicate raw rows, ignoring ``row_id``, with their surplus units."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(CONTENT_COLUMNS).agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            count("*").alias("copies"),
        )

    # Spark normalizes floating-point grouping keys, so partitioning by them would add a shuffle.
    partition_cols = [name for name in CONTENT_COLUMNS if RAW_COLUMNS[name] != "double"]
    groups = aggregate_in_bounded_tasks(
        cleaning.nan_to_null(raw), partition_cols, count_duplicates
    )
    return groups.filter("copies > 1").selectExpr(
        "first_row_id",
        "last_row_id",
        "invoiceno",
        "stockcode",
        "copies",
        "quantity * (copies - 1) AS surplus_units",
    )


def _with_null_pct(profile: DataFrame) -> DataFrame:
    return profile.withColumn("null_pct", percent(col("null_count"), col("row_count")))


@query
def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, null count and distinct count before and after cleaning."""
    raw = read_table(spark, data_dir, "invoice_lines")
    # Cleaning drops rows and rewrites two columns, so one scan can profile both stages.
    cleaning_exprs = {
        "description": fill_null_description(col("description")),
        "customerid": cleaning.customer_id(raw),
    }
    clean_cols = {f"clean_{name}": expr for name, expr in cleaning_exprs.items()}
    profile = column_profile(
        raw.withColumns(clean_cols),
        [*CONTENT_COLUMNS, *clean_cols],
        subsets={"raw": lit(True), "clean": ~cleaning.has_invalid_price()},
    )
    name = col("column_name")
    is_other_stage = when(col("subset") == "raw", name.isin(*clean_cols)).otherwise(
        name.isin(*cleaning_exprs)
    )
    return profile.filter(~is_other_stage).select(
        col("subset").alias("stage"),
        regexp_replace(name, "^clean_", "").alias("column_name"),
        "data_type",
        "row_count",
        "null_count",
        "null_pct",
        "distinct_count",
    )


@query
def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate raw rows and their surplus units. The load does not deduplicate them."""
    return find_duplicate_rows(read_table(spark, data_dir, "invoice_lines"))
