"""Input readers, grouping columns and aggregate expressions shared across analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tillstar import conventions
from tillstar.sources.marketplace import get_latest_messages, messages_to_raw
from tillstar.sources.tables import read_table
from tillstar.warehouse.dimensions import product_members
from tillstar.warehouse.lines import is_known_customer, read_shop_lines, to_lines
from tillstar.warehouse.schema import DIM_PRODUCT

_PRODUCT_SUM_EXPRS = {
    "sales_count": "if(is_return = 0, line_count, 0)",
    "return_count": "if(is_return = 1, line_count, 0)",
    "units_sold": "if(is_return = 0, quantity, 0)",
    "units_returned": "if(is_return = 1, abs(bigint(quantity)), 0)",
    "revenue_cents": "if(is_return = 0, revenue_cents, 0)",
}


def read_all_channel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the shop lines and the latest marketplace lines."""
    feed = messages_to_raw(
        get_latest_messages(read_table(spark, data_dir, "marketplace_lines"))
    )
    return read_shop_lines(spark, data_dir).union(
        to_lines(feed, conventions.MARKETPLACE)
    )


def year() -> Column:
    """Return a line's calendar ``year`` as a grouping column."""
    return F.year("full_date").alias("year")


def month() -> Column:
    """Return a line's ``month`` (1 to 12) as a grouping column."""
    return F.month("full_date").alias("month")


def total_orders() -> Column:
    """Return an aggregate for the exact distinct invoice count."""
    return count_distinct("invoice_no").alias("total_orders")


def unique_customers() -> Column:
    """Return an aggregate for the exact distinct customer count, counting all guests as one."""
    return count_distinct("customer_id").alias("unique_customers")


def known_customers() -> Column:
    """Return an aggregate for the exact distinct customer count, excluding guests."""
    known_customer_id = when(is_known_customer(), col("customer_id"))
    return count_distinct(known_customer_id).alias("known_customers")


def product_totals(lines: DataFrame, described: bool = True) -> DataFrame:
    """Sum sale and return line counts, units sold and returned, and ``revenue_cents`` per product.

    Args:
        described: Whether to include product dimension attributes such as ``description``.
            Omitting them avoids reading those text columns.
    """
    sum_exprs = {name: F.expr(expr) for name, expr in _PRODUCT_SUM_EXPRS.items()}
    if described:
        return product_members(lines, **sum_exprs)
    return lines.groupBy(*DIM_PRODUCT.key).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
