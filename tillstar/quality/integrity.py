"""Integrity checks that find rows violating warehouse constraints before a load or export."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    grouping,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from tillstar.functions.codes import normalize_spelling
from tillstar.functions.money import PRICE_LIMIT
from tillstar.operators.summaries import summary_rows
from tillstar.registry import query
from tillstar.sources.marketplace import get_latest_messages, messages_to_raw
from tillstar.sources.tables import RAW_COLUMNS, read_table
from tillstar.storage.store import Store
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse import cleaning
from tillstar.warehouse.dimensions import date_spine
from tillstar.warehouse.lines import REQUIRED_COLUMNS, is_loadable
from tillstar.warehouse.loader import get_or_load_star
from tillstar.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    TEXT_LIMITS,
)
from tillstar.warehouse.star import Star
from tillstar.warehouse.validation import validate

logger = logging.getLogger(__name__)

# Maps each dimension to its table and lookup key column.
_LOOKUPS = {
    "date": (DIM_DATE, "full_date"),
    "product": (DIM_PRODUCT, "stock_code"),
    "customer": (DIM_CUSTOMER, "customer_id"),
    "geography": (DIM_GEOGRAPHY, "country"),
}

# Maps each length-limited raw string column to its warehouse column name.
_LENGTH_LIMITED_COLUMNS = {
    "invoiceno": "invoice_no",
    "stockcode": "stock_code",
    "description": "description",
    "country": "country",
}


def key_usage(raw: DataFrame) -> DataFrame:
    """Aggregate raw rows by the ``dimension`` and key ``value`` they reference, in a single scan.

    Each key has a ``row_count``, its minimum row id as ``first_row_id``, and a ``loadable`` flag
    that is true if any of its rows can be loaded. Checks join these aggregates instead of the raw
    rows, so hot keys cause no join skew.
    """
    columns = [column for _, column in _LOOKUPS.values()]
    keys = raw.select(
        "row_id",
        expr("CAST(invoicedate AS date) AS full_date"),
        expr("stockcode AS stock_code"),
        cleaning.customer_id(raw).alias("customer_id"),
        "country",
        is_loadable().alias("loadable"),
    )
    dimension = coalesce(
        *(when(grouping(column) == 0, name) for name, (_, column) in _LOOKUPS.items())
    )
    usage = keys.groupingSets([[column] for column in columns], *columns).agg(
        dimension.alias("dimension"),
        F.count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        bool_or("loadable").alias("loadable"),
    )
    value = coalesce(*(col(column).cast("string") for column in columns))
    return usage.withColumn("value", value).drop(*columns)


def members_of_star(star: Star) -> DataFrame:
    """Return the distinct ``dimension`` and key ``value`` pairs in a star schema."""
    members = (
        star[table].select(lit(name), col(column).cast("string"))
        for name, (table, column) in _LOOKUPS.items()
    )
    return reduce(DataFrame.union, members).toDF("dimension", "value").distinct()


def members_after_load(usage: DataFrame) -> DataFrame:
    """Derive the ``dimension`` and ``value`` pairs a load would produce from :func:`key_usage`."""
    loadable = usage.filter("loadable")
    days = loadable.filter("dimension = 'date'").selectExpr(
        "try_cast(value AS date) AS full_date"
    )
    calendar = date_spine(days).selectExpr("'date'", "string(full_date)")
    return (
        loadable.filter("dimension != 'date'")
        .select("dimension", "value")
        .union(calendar)
    )


def failed_lookups(usage: DataFrame, members: DataFrame) -> DataFrame:
    """For each foreign key, count the rows whose dimension lookup would return null."""
    flagged = members.withColumn("found", lit(True))
    report = []
    for name in _LOOKUPS:
        dimension_filter = f"dimension = '{name}'"
        failed_filter = f"{dimension_filter} AND found IS NULL"
        report.append(
            {
                "key_name": f"{name}_key",
                "checked_rows": expr(
                    f"nvl(sum(row_count) FILTER (WHERE {dimension_filter}), 0)"
                ),
                "failed_rows": expr(
                    f"nvl(sum(row_count) FILTER (WHERE {failed_filter}), 0)"
                ),
                "first_row_id": expr(
                    f"min(first_row_id) FILTER (WHERE {failed_filter})"
                ),
            }
        )
    return summary_rows(usage.join(flagged, ["dimension", "value"], "left"), report)


def missing_members(usage: DataFrame, members: DataFrame) -> DataFrame:
    """Return the non-null keys in ``usage`` that have no matching dimension member."""
    return usage.filter("value IS NOT NULL").join(
        members, ["dimension", "value"], "left_anti"
    )


def collation_collisions(star: Star) -> DataFrame:
    """Find codes and countries that collide when case, accents and space padding are ignored."""
    tables = (
        star[table].select(
            lit(table.name).alias("table_name"), col(column).alias("member")
        )
        for table, column in (_LOOKUPS["product"], _LOOKUPS["geography"])
    )
    members = reduce(DataFrame.union, tables).distinct()
    normalized = members.withColumn("spelling", normalize_spelling(col("member")))
    groups = normalized.groupBy("table_name", "spelling").agg(
        F.min("member").alias("first_member"), F.count("*").alias("group_size")
    )
    return normalized.join(
        groups.filter("group_size > 1"), ["table_name", "spelling"]
    ).drop("spelling")


def constraint_violations(raw: DataFrame) -> DataFrame:
    """Return cleaned rows that violate column constraints, listing each in ``broken_rules``."""
    rules = _column_rules()
    labels = (
        when(violated, f"{rule}:{column}") for (rule, column), violated in rules.items()
    )
    return (
        cleaning.nan_to_null(raw)
        .transform(cleaning.drop_invalid_prices)
        .filter(greatest(*rules.values()))
        .select(*RAW_COLUMNS, array_compact(array(*labels)).alias("broken_rules"))
    )


def violation_counts(violations: DataFrame) -> DataFrame:
    """Return each rule's violation count and first row id, including rules with no violations."""
    report = []
    for rule, column in _column_rules():
        violated = array_contains("broken_rules", f"{rule}:{column}")
        report.append(
            {
                "rule": rule,
                "column_name": column,
                "violations": count_if(violated),
                "first_row_id": F.min(when(violated, col("row_id"))),
            }
        )
    return summary_rows(violations, report)


def _column_rules() -> dict[tuple[str, str], Column]:
    """Return the violation predicates for raw rows, keyed by rule and column."""
    price_in_range = F.abs("unitprice") < PRICE_LIMIT
    revenue_in_range = cleaning.has_storable_amounts().eqNullSafe(True)
    return {
        **{("required", name): isnull(name) for name in REQUIRED_COLUMNS},
        **{
            ("too_long", name): length(name) > TEXT_LIMITS[warehouse_column]
            for name, warehouse_column in _LENGTH_LIMITED_COLUMNS.items()
        },
        ("overflow", "unitprice"): ~price_in_range,
        ("overflow", "total_revenue"): price_in_range
        & isnotnull("quantity")
        & ~revenue_in_range,
    }


@query
def check_key_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows whose date, product, customer or country lookup would fail."""
    raw = read_table(spark, data_dir, "invoice_lines")
    usage = materialize(key_usage(cleaning.drop_invalid_prices(raw)))
    return failed_lookups(usage, members_after_load(usage))


@query
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List marketplace dates, products, customers and countries missing from shop dimensions."""
    shop_usage = materialize(key_usage(read_table(spark, data_dir, "invoice_lines")))
    feed = messages_to_raw(
        get_latest_messages(read_table(spark, data_dir, "marketplace_lines"))
    )
    return missing_members(key_usage(feed), members_after_load(shop_usage)).selectExpr(
        "dimension",
        "value AS missing_value",
        "row_count AS orphan_rows",
        "first_row_id AS first_event_id",
    )


@query
def check_unique_keys(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fail on exact duplicate keys in the star schema, and return any collation collisions."""
    star = get_or_load_star(spark, data_dir, warehouse)
    # A load validates what it writes, so only an existing warehouse needs full validation.
    if warehouse:
        validate(star)
    collisions = materialize(collation_collisions(star))
    if count := collisions.count():
        logger.warning(
            "%d dimension members differ only in case, accents or end spaces", count
        )
    return collisions


@query
def check_column_constraints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count and store cleaned rows that violate a not-null, length or range constraint."""
    store = Store(spark, target or new_folder(spark, "constraints"))
    store.save_results(
        breaches=constraint_violations(read_table(spark, data_dir, "invoice_lines"))
    )
    store.commit()
    return violation_counts(store.read_named("breaches"))
