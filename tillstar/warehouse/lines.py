"""Lines: cleaned, loadable invoice rows in the canonical schema used by all analyses.

=================  ================================================================
``source``         the sales channel
``row_id``         unique within the source; defines row order
``invoice_no``     each distinct invoice number is one order
``stock_code``     with ``description`` and ``category``, both unmodified, nullable
``quantity``       signed units
``invoice_date``   with its date part as ``full_date``
``price``          the unit price, unrounded
``revenue_cents``  signed revenue in whole cents
``customer_id``    string, with one placeholder for all guests
``country``        the line's destination, with a nullable ``ship_region``
``is_return``      1 for a return and 0 for a sale
``line_count``     1, unless the row aggregates several lines
``digest``         content hash to detect differing raw rows with the same ID
``origin``         with ``origin_id``: null, unless the source was consolidated
``feed_line_no``   with ``feed_revision``: null, unless the source is a change feed
=================  ================================================================

Every raw row either becomes a line or is rejected with a reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from tillstar import conventions
from tillstar.functions import codes, money
from tillstar.sources.tables import RAW_COLUMNS, read_table
from tillstar.warehouse import cleaning
from tillstar.warehouse.schema import ORIGIN_COLUMNS

REQUIRED_COLUMNS = (
    "invoiceno",
    "stockcode",
    "quantity",
    "invoicedate",
    "unitprice",
    "country",
)

# Rows dropped by a cleaning rule are removed; rows violating warehouse constraints are quarantined.
REMOVED = "removed"
QUARANTINE = "quarantine"


def is_loadable() -> Column:
    """True if a raw row passes cleaning and warehouse constraints; otherwise false or null."""
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    return (
        expr(not_null_sql)
        & ~cleaning.has_invalid_price()
        & cleaning.has_storable_amounts()
    )


def row_digest() -> Column:
    """Hash the raw columns that contribute to the fact table. The description is excluded."""
    return F.hash(*REQUIRED_COLUMNS, "customerid").alias("digest")


def to_lines(raw: DataFrame, source: str = conventions.SHOP) -> DataFrame:
    """Convert loadable raw rows to lines, keeping any category, shipping region and origin."""
    raw = cleaning.normalize_columns(raw)
    return raw.filter(is_loadable()).select(
        lit(source).alias("source"),
        "row_id",
        expr("invoiceno AS invoice_no"),
        expr("stockcode AS stock_code"),
        "description",
        _column_or_null(raw, "category"),
        "quantity",
        expr("invoicedate AS invoice_date"),
        expr("CAST(invoicedate AS date) AS full_date"),
        expr("unitprice AS price"),
        cleaning.revenue_cents().alias("revenue_cents"),
        cleaning.customer_id(raw).alias("customer_id"),
        "country",
        _column_or_null(raw, "ship_region"),
        cleaning.is_return().cast("int").alias("is_return"),
        expr("1 AS line_count"),
        row_digest(),
        *_origin_columns(raw),
    )


def _column_or_null(raw: DataFrame, name: str, dtype: str = "string") -> Column:
    return (
        col(name) if name in raw.columns else expr(f"CAST(NULL AS {dtype}) AS {name}")
    )


def _origin_columns(raw: DataFrame) -> list[Column]:
    return [_column_or_null(raw, name, dtype) for name, dtype in ORIGIN_COLUMNS.items()]


def rejected_rows(raw: DataFrame, source: str = conventions.SHOP) -> DataFrame:
    """Return rejected raw rows, each with its ``disposition`` and first matching ``reason``."""
    raw = cleaning.normalize_columns(raw)
    raw = cleaning.nan_to_null(
        raw.select(*RAW_COLUMNS, row_digest(), *_origin_columns(raw))
    )
    reason = coalesce(
        when(cleaning.is_stock_adjustment(), "stock_adjustment"),
        when(cleaning.has_invalid_price(), "invalid_price"),
        *(when(isnull(name), f"missing_{name}") for name in REQUIRED_COLUMNS),
        when(F.abs("unitprice") >= money.PRICE_LIMIT, "price_out_of_range"),
        lit("revenue_out_of_range"),
    )
    return raw.filter(~is_loadable().eqNullSafe(True)).select(
        lit(source).alias("source"),
        *RAW_COLUMNS,
        when(cleaning.has_invalid_price(), REMOVED)
        .otherwise(QUARANTINE)
        .alias("disposition"),
        reason.alias("reason"),
        "digest",
        *ORIGIN_COLUMNS,
    )


def read_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's input table and convert it to lines."""
    return to_lines(read_table(spark, data_dir, "invoice_lines"))


def is_sale() -> Column:
    """Whether a line is a sale rather than a return."""
    return expr("is_return = 0")


def count_sale_lines() -> Column:
    """Return an aggregate expression that counts sale lines."""
    return expr("sum(if(is_return = 0, line_count, 0))")


def units_sold() -> Column:
    """Return an aggregate expression that sums the signed quantity of sale lines."""
    return expr("sum(if(is_return = 0, quantity, 0))")


def is_known_customer() -> Column:
    """Whether a line belongs to a registered customer rather than a guest."""
    return col("customer_id") != conventions.UNKNOWN_CUSTOMER


def is_product() -> Column:
    """Whether a line is for a product rather than a fee or adjustment."""
    return ~codes.is_internal_code(col("stock_code"))
