"""The five standard KPIs, also exposed as SQL views on the star schema by ``warehouse.catalog``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tillstar.analysis import measures
from tillstar.functions.dates import month_name
from tillstar.functions.money import total_revenue
from tillstar.functions.ratios import rounded_ratio
from tillstar.registry import query
from tillstar.warehouse.dimensions import product_members
from tillstar.warehouse.lines import is_sale, read_shop_lines
from tillstar.warehouse.schema import DIM_PRODUCT


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue for each source and day with sales."""
    return (
        lines.filter(is_sale())
        .groupBy("full_date", measures.year(), measures.month(), "source")
        .agg(
            measures.total_orders(),
            F.sum("quantity").alias("total_units_sold"),
            total_revenue().alias("total_revenue"),
        )
    )


def top_products(lines: DataFrame) -> DataFrame:
    """Aggregate units, revenue and orders per product with sales, sorted by revenue descending."""
    key_cols = list(DIM_PRODUCT.key)
    product_sales = (
        lines.filter(is_sale())
        .groupBy(key_cols)
        .agg(
            F.sum("quantity").alias("total_units_sold"),
            total_revenue().alias("total_revenue"),
            measures.total_orders(),
        )
    )
    products = product_members(lines).select(*key_cols, "description", "category")
    return (
        products.join(product_sales, key_cols)
        .drop("source")
        .orderBy(desc("total_revenue"), "stock_code")
    )


def revenue_by_country(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, customers and orders by destination country, region and year."""
    return (
        lines.filter(is_sale())
        .groupBy("country", col("ship_region").alias("region"), measures.year())
        .agg(
            total_revenue().alias("total_revenue"),
            measures.unique_customers(),
            measures.total_orders(),
        )
    )


def return_rate(lines: DataFrame) -> DataFrame:
    """Compute the percentage of each product's lines that are returns, regardless of quantity."""
    rate = rounded_ratio(expr("100 * return_count"), expr("sales_count + return_count"))
    return measures.product_totals(lines).select(
        "stock_code",
        "description",
        "sales_count",
        "return_count",
        rate.cast("decimal(5,2)").alias("return_rate_pct"),
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and units by month, in chronological order."""
    return (
        lines.filter(is_sale())
        .select(measures.year(), measures.month(), "revenue_cents", "quantity")
        .groupBy("year", "month")
        .agg(
            month_name(col("month")).alias("month_name"),
            total_revenue().alias("total_revenue"),
            F.sum("quantity").alias("total_units"),
        )
        .orderBy("year", "month")
    )


@query
def kpi_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, units and revenue for the shop and the marketplace."""
    return daily_revenue(measures.read_all_channel_lines(spark, data_dir))


@query
def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and orders per product, sorted by revenue descending."""
    return top_products(read_shop_lines(spark, data_dir))


@query
def kpi_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue, customers and orders per country."""
    return revenue_by_country(read_shop_lines(spark, data_dir))


@query
def kpi_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each product's lines that are returns."""
    return return_rate(read_shop_lines(spark, data_dir))


@query
def kpi_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per month."""
    return monthly_trend(read_shop_lines(spark, data_dir))
