"""Revenue breakdowns by country, customer segment and product category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    when,
)

from tillstar import conventions
from tillstar.analysis import measures
from tillstar.functions.codes import customer_segment
from tillstar.functions.dates import DAYS_IN_52_WEEKS
from tillstar.functions.money import from_cents, total_revenue
from tillstar.functions.ratios import percent, rounded_ratio
from tillstar.operators.joins import lookup
from tillstar.operators.summaries import grand_total
from tillstar.registry import query
from tillstar.sources.tables import current_catalog, read_table
from tillstar.storage.workspace import materialize
from tillstar.warehouse.lines import (
    is_known_customer,
    is_sale,
    count_sale_lines,
    read_shop_lines,
    units_sold,
)


def country_ranking(lines: DataFrame, top_count: int = 15) -> DataFrame:
    """Return the top countries by revenue, with their share of the total across all countries."""
    country_totals = materialize(
        lines.filter(is_sale())
        .groupBy("country")
        .agg(
            measures.unique_customers(),
            measures.total_orders(),
            F.sum("revenue_cents").alias("cents"),
        )
    )
    revenue = from_cents(col("cents"))
    share = rounded_ratio(
        revenue * 100, from_cents(grand_total(country_totals, "cents"))
    )
    ranking = country_totals.withColumns(
        {"total_revenue": revenue, "revenue_pct": share}
    ).drop("cents")
    return ranking.orderBy(desc("total_revenue"), "country").limit(top_count)


def home_and_abroad(
    lines: DataFrame, home: str = conventions.HOME_COUNTRY
) -> DataFrame:
    """Compare home and combined international markets by revenue share and revenue per customer."""
    customer_revenue = (
        lines.filter(is_sale())
        .groupBy("country", "customer_id")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
    )
    market = when(col("country") == home, "home").otherwise("international")
    market_totals = customer_revenue.groupBy(market.alias("market")).agg(
        count_distinct("country").alias("countries"),
        measures.unique_customers(),
        total_revenue().alias("total_revenue"),
    )
    revenue = col("total_revenue")
    return market_totals.withColumns(
        {
            "revenue_pct": percent(revenue, F.sum(revenue).over(Window.partitionBy())),
            "revenue_per_customer": revenue.cast("double") / col("unique_customers"),
        }
    )


def foreign_traction(
    lines: DataFrame, as_of: date, home: str = conventions.HOME_COUNTRY
) -> DataFrame:
    """Compute trailing 52-week revenue, growth and revenue per known customer by foreign country.

    Guest revenue is included in the totals but excluded from the per-customer average, because
    the number of guests is unknown.
    """
    age_days = datediff(lit(as_of), "full_date")
    is_recent = age_days < DAYS_IN_52_WEEKS
    customer_revenue = (
        lines.filter(
            is_sale()
            & (col("country") != home)
            & age_days.between(0, 2 * DAYS_IN_52_WEEKS - 1)
        )
        .groupBy("country", "customer_id", is_recent.alias("recent"))
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
    )
    is_active = col("recent") & is_known_customer()
    revenue = total_revenue(where=col("recent"))
    prior_revenue = total_revenue(where=~col("recent"))
    avg_customer_revenue = rounded_ratio(
        total_revenue(where=is_active), count_if(is_active)
    )
    return customer_revenue.groupBy("country").agg(
        revenue.alias("total_revenue"),
        percent(revenue - prior_revenue, prior_revenue).alias("growth_pct"),
        count_if(is_active).alias("known_customers"),
        avg_customer_revenue.alias("revenue_per_known_customer"),
    )


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Roll up gross, returned and net revenue by year, country and segment, with subtotals.

    ``depth`` is the number of columns that a row is grouped by. Lines are pre-aggregated to invoice
    level, and that result is reused for both the segments and the four rollup levels.
    """
    invoices = materialize(
        lines.groupBy(
            measures.year(), "country", "customer_id", "invoice_no", "is_return"
        ).agg(
            F.sum("revenue_cents").alias("revenue_cents"),
            units_sold().alias("units"),
            count_sale_lines().alias("sales"),
        )
    )
    segment = customer_segment(col("customer_id"), F.sum("units"), F.sum("sales"))
    segments = materialize(
        invoices.groupBy("customer_id").agg(segment.alias("segment"))
    )
    rollup_totals = (
        lookup(invoices, segments, ["customer_id"], spread=["invoice_no"])
        .rollup("year", "country", "segment")
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            total_revenue(where=is_sale()).alias("gross_revenue"),
            total_revenue(where=~is_sale()).alias("returned_revenue"),
            total_revenue().alias("net_revenue"),
            count_distinct(when(is_sale(), col("invoice_no"))).alias("total_orders"),
        )
    )
    return rollup_totals.selectExpr("depth", "* EXCEPT (depth)")


def category_mix(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Break down each source's monthly revenue by the products' current catalog category."""
    partition_cols = ["source", "year", "month"]
    # Aggregate before joining so high-volume products have only one row per source and month.
    product_sales = (
        lines.filter(is_sale())
        .groupBy("source", measures.year(), measures.month(), "stock_code")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    current_entries = current_catalog(catalog.drop("description", "list_price"))
    category_totals = (
        product_sales.join(
            current_entries.select("stock_code", "category"), "stock_code", "left"
        )
        .fillna(conventions.UNCATEGORISED, ["category"])
        .groupBy(*partition_cols, "category")
        .agg(
            F.sum("units").alias("total_units"), total_revenue().alias("total_revenue")
        )
    )
    month_total = F.sum("total_revenue").over(Window.partitionBy(partition_cols))
    return category_totals.withColumn(
        "revenue_pct", percent(col("total_revenue"), month_total)
    )


@query
def country_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by revenue, with their customers, orders and revenue share."""
    return country_ranking(read_shop_lines(spark, data_dir))


@query
def market_concentration(
    spark: SparkSession, data_dir: str, home: str = conventions.HOME_COUNTRY
) -> DataFrame:
    """Compare home and combined international markets by revenue share and revenue per customer."""
    return home_and_abroad(read_shop_lines(spark, data_dir), home)


@query
def international_traction(
    spark: SparkSession,
    data_dir: str,
    as_of: date = conventions.REPORT_DATE,
    home: str = conventions.HOME_COUNTRY,
) -> DataFrame:
    """Return growth and revenue per known customer for each foreign market, to guide expansion."""
    return foreign_traction(read_shop_lines(spark, data_dir), as_of, home)


@query
def net_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gross, returned and net revenue by year, country and segment, with subtotals."""
    return revenue_rollup(read_shop_lines(spark, data_dir))


@query
def category_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue mix by catalog category for the shop and the marketplace."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return category_mix(measures.read_all_channel_lines(spark, data_dir), catalog)
