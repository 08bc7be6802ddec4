"""Build the four dimension tables from invoice lines.

Members are derived by aggregation, so even a hot customer or product key with a third of all lines
shuffles only one row per task. Picking a string attribute from a specific line requires a sort
aggregate, so a hash aggregate first reduces the lines to their few distinct variants.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofmonth,
    desc,
    explode,
    isnotnull,
    lit,
    min_by,
    month,
    negative,
    quarter,
    sequence,
    struct,
    weekofyear,
    when,
    year,
)

from tillstar import conventions
from tillstar.functions import codes, dates, money
from tillstar.operators.joins import fits_broadcast, null_safe_join
from tillstar.operators.ordering import number_rows
from tillstar.operators.parcels import shortlist
from tillstar.operators.skew import needs_several_waves
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.storage.store import Table
from tillstar.storage.workspace import materialize
from tillstar.warehouse.lines import (
    is_known_customer,
    count_sale_lines,
    read_shop_lines,
    units_sold,
)
from tillstar.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    PRIMARY_KEY,
)


@dataclass(frozen=True)
class Members:
    """The members of one dimension required by a batch of lines.

    Attributes:
        needed: All referenced members, existing or new. For the date dimension, the full calendar.
        new: Members that are not stored yet.
        usage: Natural keys referenced by the batch, possibly with duplicates.
    """

    needed: DataFrame
    new: DataFrame
    usage: DataFrame


def date_spine(days: DataFrame) -> DataFrame:
    """Generate one row per day from the earliest to the latest ``full_date``, without gaps."""
    date_range = days.agg(
        sequence(F.min("full_date"), F.max("full_date")).alias("days")
    )
    return date_range.select(explode("days").alias("full_date"))


def calendar(days: DataFrame) -> DataFrame:
    """Build the date dimension over the range of ``full_date``. ``week`` is the ISO week."""
    day = col("full_date")
    return date_spine(days).select(
        dates.date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dates.month_name(month(day)).alias("month_name"),
        weekofyear(day).alias("week"),
        dayofmonth(day).alias("day_of_month"),
        dates.day_of_week(day).alias("day_of_week"),
        dates.day_name(dates.day_of_week(day)).alias("day_name"),
        dates.is_weekend(day).cast("int").alias("is_weekend"),
        lit(0).alias("is_holiday"),
    )


def geography_members(lines: DataFrame) -> DataFrame:
    """Return one row per unnormalized country and shipping region, with its ``first_row_id``."""
    return (
        lines.groupBy(*DIM_GEOGRAPHY.key)
        .agg(F.min("row_id").alias("first_row_id"))
        .withColumns(
            {"region": col("ship_region"), "iso_code": lit(None).cast("string")}
        )
    )


def product_members(lines: DataFrame, **measures: Column) -> DataFrame:
    """Return one row per stock code and source, with attributes from its highest-priced line.

    Returns are included. Ties on ``price`` go to the earliest line, recorded as ``first_row_id``.
    The category comes from the highest-priced line with a non-null category. Each of ``measures``
    is summed per product in the same pass.
    """
    variants = lines.groupBy(*DIM_PRODUCT.key, "description", "category", "price").agg(
        F.min("row_id").alias("row_id"),
        *(F.sum(value).alias(name) for name, value in measures.items()),
    )
    return _aggregate_products(variants, *measures)


def customer_members(
    lines: DataFrame, wholesale_quantity: int = conventions.WHOLESALE_QUANTITY
) -> DataFrame:
    """Return one row per customer with segment, first-seen country and first order date.

    The guest placeholder represents many customers, so its country and date are null.
    """
    return _aggregate_customers(_aggregate_destinations(lines), wholesale_quantity)


def assign_surrogate_keys(
    table: Table, members: DataFrame, after: int = 0
) -> DataFrame:
    """Convert ``members`` to dimension rows with consecutive surrogate keys from ``after + 1``.

    Products are ordered by descending price, other members by first appearance. The result is
    materialized so that the keys are stable across reads.
    """
    if table is DIM_DATE:
        return materialize(members)
    key = PRIMARY_KEY[table]
    order_by = (
        [desc("price"), "first_row_id"] if table is DIM_PRODUCT else ["first_row_id"]
    )
    numbered = number_rows(members, order_by, key, after)
    columns = dict.fromkeys([*table.columns, *table.key])
    return numbered.withColumn(key, col(key).cast(table.columns[key])).select(*columns)


def build_dimensions(
    lines: DataFrame,
    stored: Mapping[Table, DataFrame] | None = None,
    line_count: int = 0,
) -> dict[Table, Members]:
    """Build the members of all four dimensions in two scans of the lines.

    ``stored`` members keep their surrogate keys, and new members continue the sequence. The date
    dimension is extended to cover the stored and incoming date ranges without gaps.

    Args:
        line_count: The number of lines, if known. For large inputs, product strings are
            compressed before the shuffle. For small inputs, the overhead outweighs the savings.
    """

    def build_dimension(
        table: Table, members: DataFrame, usage: DataFrame
    ) -> tuple[Table, Members]:
        if table in (stored or {}):
            return table, _resolve_members(table, stored[table], members, usage)
        new = assign_surrogate_keys(table, members)
        return table, Members(new, new, usage)

    def build_products() -> tuple[Table, Members]:
        if needs_several_waves(lines.sparkSession, line_count):
            members = materialize(
                _aggregate_products(_highest_priced_lines(lines, line_count))
            )
        else:
            members = materialize(product_members(lines))
        return build_dimension(DIM_PRODUCT, members, members)

    def build_other_dimensions() -> list[tuple[Table, Members]]:
        destinations = materialize(_aggregate_destinations(lines))
        days = destinations.selectExpr(
            "explode(array(first_day, last_day)) AS full_date"
        )
        return run_concurrently(
            lines.sparkSession,
            lambda: build_dimension(DIM_DATE, calendar(days), destinations),
            lambda: build_dimension(
                DIM_GEOGRAPHY, geography_members(destinations), destinations
            ),
            lambda: build_dimension(
                DIM_CUSTOMER, _aggregate_customers(destinations), destinations
            ),
        )

    product_entry, other_entries = run_concurrently(
        lines.sparkSession, build_products, build_other_dimensions
    )
    return dict([product_entry, *other_entries])


def _resolve_members(
    table: Table, stored: DataFrame, members: DataFrame, usage: DataFrame
) -> Members:
    """Look up a batch's members in a stored dimension and assign surrogate keys to new ones.

    A small batch's keys are broadcast to avoid shuffling the dimension.
    """
    if table is DIM_DATE:
        existing, max_key = stored, 0
        members = calendar(
            members.select("full_date").union(stored.select("full_date"))
        )
    else:
        keys = usage.select(*table.key).distinct()
        keys = broadcast(keys) if fits_broadcast(keys) else keys.hint("merge")
        existing, max_key = run_concurrently(
            stored.sparkSession,
            lambda: materialize(null_safe_join(stored, keys, table.key, "left_semi")),
            lambda: stored.agg(F.max(PRIMARY_KEY[table])).first()[0] or 0,
        )
    new = assign_surrogate_keys(
        table, null_safe_join(members, existing, table.key, "left_anti"), max_key
    )
    return Members(existing.select(*new.columns).union(new), new, usage)


def _highest_priced_lines(lines: DataFrame, line_count: int) -> DataFrame:
    """Prefilter lines to a small set of candidates for the product attributes.

    The result includes each product's highest-priced line both with and without a category.
    """
    attributes = lines.select(
        *DIM_PRODUCT.key, "description", "category", "price", "row_id"
    )
    return shortlist(
        attributes.withColumn("has_category", isnotnull("category")),
        [*DIM_PRODUCT.key, "has_category"],
        [("price", "descending"), ("row_id", "ascending")],
        line_count,
    )


def _aggregate_products(variants: DataFrame, *measures: str) -> DataFrame:
    price_desc = struct(negative("price"), "row_id")
    members = variants.groupBy(*DIM_PRODUCT.key).agg(
        codes.fill_null_description(min_by("description", price_desc)).alias(
            "description"
        ),
        min_by("category", when(isnotnull("category"), price_desc)).alias("category"),
        F.max("price").alias("price"),
        min_by("row_id", price_desc).alias("first_row_id"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return members.withColumns(
        {
            "unit_price_ref": money.to_stored_price(col("price")),
            "is_internal": codes.is_internal_code(col("stock_code")).cast("int"),
        }
    )


def _aggregate_destinations(lines: DataFrame) -> DataFrame:
    """Aggregate lines by customer and destination."""
    return lines.groupBy("customer_id", *DIM_GEOGRAPHY.key).agg(
        F.min("row_id").alias("row_id"),
        F.min("full_date").alias("first_day"),
        F.max("full_date").alias("last_day"),
        units_sold().alias("units"),
        count_sale_lines().alias("sales"),
        F.sum("line_count").alias("line_count"),
    )


def _aggregate_customers(
    destinations: DataFrame, wholesale_quantity: int = conventions.WHOLESALE_QUANTITY
) -> DataFrame:
    segment = codes.customer_segment(
        col("customer_id"), F.sum("units"), F.sum("sales"), wholesale_quantity
    )
    return destinations.groupBy("customer_id").agg(
        segment.alias("segment"),
        when(is_known_customer(), min_by("country", "row_id")).alias("country"),
        when(is_known_customer(), F.min("first_day")).alias("first_order_date"),
        F.min("row_id").alias("first_row_id"),
    )


@query
def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day from the first to the last invoice date."""
    return calendar(read_shop_lines(spark, data_dir))


@query
def build_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension, with surrogate keys in order of first appearance."""
    dimension = assign_surrogate_keys(
        DIM_GEOGRAPHY, geography_members(read_shop_lines(spark, data_dir))
    )
    return dimension.select(*DIM_GEOGRAPHY.columns)


@query
def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's highest-priced line, flagging fee codes."""
    return assign_surrogate_keys(
        DIM_PRODUCT, product_members(read_shop_lines(spark, data_dir))
    )


@query
def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension (segment, first country, first order date) with a guest row."""
    return assign_surrogate_keys(
        DIM_CUSTOMER, customer_members(read_shop_lines(spark, data_dir))
    )
