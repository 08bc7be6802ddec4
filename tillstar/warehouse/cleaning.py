"""Cleaning rules for raw invoice lines.

Each rule is a DataFrame transformation on the raw schema, and :func:`clean` chains them.
All are narrow transformations, so Spark runs them in the scan stage without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillstar.functions import codes, money
from tillstar.registry import query
from tillstar.sources.tables import (
    RAW_COLUMNS,
    TEXT_RAW_COLUMNS,
    validate_schema,
    read_table,
)


def is_return() -> Column:
    """Whether a raw row is on a cancellation invoice, regardless of the sign of its quantity."""
    return codes.is_cancellation(col("invoiceno"))


def is_unexplained_negative() -> Column:
    """Whether a raw row has a negative quantity but is not a return."""
    return expr("coalesce(quantity < 0, false)") & ~is_return()


def is_stock_adjustment() -> Column:
    """Whether a raw row is a stock write-off: negative quantity, zero price and not a return."""
    return is_unexplained_negative() & expr("coalesce(unitprice = 0, false)")


def has_invalid_price() -> Column:
    """Whether a raw row is a sale with a zero or negative price. Returns may have any price."""
    return expr("coalesce(unitprice <= 0, false)") & ~is_return()


def customer_id(raw: DataFrame) -> Column:
    """Return the customer ID as a string, from a numeric or string ``customerid`` column."""
    raw_id = col("customerid")
    if _has_string_customer_ids(raw):
        return codes.customer_id_from_text(raw_id)
    return codes.customer_id_from_number(raw_id)


def has_storable_amounts() -> Column:
    """True if a raw row's price and revenue are non-null and in range; otherwise false or null."""
    return money.is_storable(col("quantity"), col("unitprice"))


def revenue_cents() -> Column:
    """Return signed revenue in cents for a raw row that satisfies :func:`has_storable_amounts`."""
    return money.line_revenue_cents(col("quantity"), col("unitprice"))


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Lowercase the column names and validate them against the raw schema."""
    expected_schema = TEXT_RAW_COLUMNS if _has_string_customer_ids(raw) else RAW_COLUMNS
    return validate_schema(raw, expected_schema, "invoice lines")


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN, which spreadsheet tools write for missing numbers, with null."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return rows.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in float_columns}
    )


def drop_stock_adjustments(raw: DataFrame) -> DataFrame:
    """Drop write-offs of lost or damaged stock, which are inventory movements rather than sales."""
    return raw.filter(~is_stock_adjustment())


def flag_returns(raw: DataFrame) -> DataFrame:
    """Add ``is_return`` as 1 or 0."""
    return raw.withColumn("is_return", is_return().cast("int"))


def normalize_customer_ids(raw: DataFrame) -> DataFrame:
    """Convert ``customerid`` to a string, with one placeholder for all guests."""
    return raw.withColumn("customerid", customer_id(raw))


def fill_descriptions(raw: DataFrame) -> DataFrame:
    """Replace null descriptions with a placeholder."""
    return raw.withColumn(
        "description", codes.fill_null_description(col("description"))
    )


def drop_invalid_prices(raw: DataFrame) -> DataFrame:
    """Drop sales with a zero or negative price. Rows with a null price are kept."""
    return raw.filter(~has_invalid_price())


def add_line_revenue(raw: DataFrame) -> DataFrame:
    """Add ``total_revenue``, which is null if the amounts are missing or out of range."""
    cents = when(has_storable_amounts(), revenue_cents())
    return raw.withColumn("total_revenue", money.from_cents(cents, precision=12))


def clean(raw: DataFrame) -> DataFrame:
    """Apply all cleaning rules. Does not deduplicate rows, trim strings or change their case."""
    return (
        raw.transform(normalize_columns)
        .transform(nan_to_null)
        .transform(drop_stock_adjustments)
        .transform(flag_returns)
        .transform(normalize_customer_ids)
        .transform(fill_descriptions)
        .transform(drop_invalid_prices)
        .transform(add_line_revenue)
    )


def _has_string_customer_ids(raw: DataFrame) -> bool:
    return any(
        name.lower() == "customerid" and dtype == "string" for name, dtype in raw.dtypes
    )


@query
def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the shop's rows: drop write-offs and invalid prices, flag returns and add revenue."""
    return clean(read_table(spark, data_dir, "invoice_lines"))
