"""Pareto analysis of revenue concentration across products.

Fee codes are excluded. Products tied on revenue have the same cumulative share, and a product
whose cumulative share exceeds the threshold is excluded from the core assortment.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, desc, lit

from tillstar.analysis import measures
from tillstar.conventions import REPORT_DATE
from tillstar.functions.money import from_cents
from tillstar.functions.ratios import is_at_most_percent, percent
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import rank_distinct_values, with_rank_and_cumulative
from tillstar.operators.summaries import grand_total
from tillstar.registry import query
from tillstar.storage.workspace import materialize
from tillstar.warehouse.lines import is_product, is_sale, read_shop_lines

CORE_PERCENT = 80
TOP_COUNT = 50


def product_revenue(totals: DataFrame) -> DataFrame:
    """Filter ``measures.product_totals`` to products with sales and materialize it for reuse."""
    sold_products = totals.filter(is_product() & (col("sales_count") > 0))
    output_cols = ("stock_code", "source", "description", "revenue_cents")
    return materialize(
        sold_products.select(*(name for name in output_cols if name in totals.columns))
    )


def top_products(products: DataFrame, top_count: int = TOP_COUNT) -> DataFrame:
    """Return the top products by revenue, with their share and cumulative share of the total."""
    revenue_desc = desc("revenue_cents")
    # The top products fall within the top `top_count` distinct revenue values, so the window below
    # needs at most that many rows. Each group's sum includes tied products dropped by the limit.
    revenue_groups = products.groupBy("revenue_cents").agg(
        F.sum("revenue_cents").alias("step")
    )
    top_groups = revenue_groups.orderBy(revenue_desc).limit(top_count)
    running_totals = top_groups.withColumn(
        "cumulative", F.sum("step").over(Window.orderBy(revenue_desc))
    )
    top_sellers = products.orderBy(revenue_desc, "stock_code", "source").limit(
        top_count
    )
    total = grand_total(products, "revenue_cents")
    return (
        top_sellers.join(broadcast(running_totals), "revenue_cents")
        .orderBy(revenue_desc, "stock_code", "source")
        .select(
            "stock_code",
            "source",
            "description",
            from_cents(col("revenue_cents")).alias("revenue"),
            from_cents(total).alias("total_revenue"),
            percent(col("revenue_cents"), total).alias("revenue_pct"),
            percent(col("cumulative"), total).alias("cumulative_pct"),
        )
    )


def curve(products: DataFrame) -> DataFrame:
    """Return each product's cumulative revenue share, sorted by revenue descending."""
    total = grand_total(products, "revenue_cents")
    return (
        with_rank_and_cumulative(products, "revenue_cents", spread=["stock_code"])
        .select(
            "stock_code",
            "source",
            "description",
            from_cents(col("revenue_cents")).alias("revenue"),
            percent(col("cumulative"), total).alias("cumulative_pct"),
        )
        .orderBy(desc("revenue"), "stock_code", "source")
    )


def summary(
    products: DataFrame, core_percent: int = CORE_PERCENT, top_count: int = TOP_COUNT
) -> DataFrame:
    """Return one row with the size of the core assortment and the revenue of the top products."""
    revenue_ranks = rank_distinct_values(products, "revenue_cents")
    total = grand_total(products, "revenue_cents")
    in_core = is_at_most_percent(col("cumulative"), total, core_percent)
    ties_in_top = f"greatest(0, least(ties, {top_count} - rank + 1))"
    aggregates = revenue_ranks.withColumn("in_core", in_core).selectExpr(
        "nvl(sum(ties), 0) AS products",
        "nvl(sum(if(in_core, ties, 0)), 0) AS core_products",
        "nvl(sum(revenue_cents * ties), 0) AS total_cents",
        f"nvl(sum(revenue_cents * {ties_in_top}), 0) AS top_cents",
    )
    return aggregates.select(
        "products",
        "core_products",
        percent(col("core_products"), col("products")).alias("core_pct"),
        from_cents(col("total_cents")).alias("total_revenue"),
        from_cents(col("top_cents")).alias(f"top{top_count}_revenue"),
    )


def core_by_market(lines: DataFrame, core_percent: int = CORE_PERCENT) -> DataFrame:
    """Return the core assortment for each country and year with positive revenue."""
    market_keys = ["country", "year"]
    products = materialize(
        lines.filter(is_sale() & is_product())
        .groupBy("country", measures.year(), "stock_code")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
    )
    totals = (
        products.groupBy(market_keys)
        .agg(F.sum("revenue_cents").alias("total"))
        .filter("total > 0")
    )
    revenue_ranks = materialize(
        rank_distinct_values(products, "revenue_cents", by=market_keys)
    )
    core_ranks = lookup(
        revenue_ranks, totals, market_keys, spread=["revenue_cents"], how="inner"
    ).filter(is_at_most_percent(col("cumulative"), col("total"), core_percent))
    join_keys = [*market_keys, "revenue_cents"]
    return lookup(
        products, materialize(core_ranks), join_keys, ["stock_code"], "inner"
    ).select(
        *market_keys,
        "stock_code",
        from_cents(col("revenue_cents")).alias("revenue"),
        col("rank").alias("revenue_rank"),
        percent(col("cumulative"), col("total")).alias("cumulative_pct"),
    )


def long_tail(
    lines: DataFrame, as_of: date, core_percent: int = CORE_PERCENT
) -> DataFrame:
    """Return sold products outside the core assortment, with metrics for delisting decisions.

    ``known_customers`` is the number of distinct non-guest customers who bought the product.
    """
    products = materialize(
        lines.filter(is_sale() & is_product())
        .groupBy("stock_code")
        .agg(
            F.sum("revenue_cents").alias("cents"),
            measures.known_customers(),
            datediff(lit(as_of), F.max("full_date")).alias("days_since_last_sale"),
        )
    )
    in_core = is_at_most_percent(
        col("cumulative"), grand_total(products, "cents"), core_percent
    )
    return (
        with_rank_and_cumulative(products, "cents", spread=["stock_code"])
        .filter(~in_core)
        .select(
            "stock_code",
            from_cents(col("cents")).alias("revenue"),
            col("rank").alias("revenue_rank"),
            "known_customers",
            "days_since_last_sale",
        )
    )


@query
def pareto_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by revenue, with their share and cumulative share."""
    totals = measures.product_totals(read_shop_lines(spark, data_dir))
    return top_products(product_revenue(totals)).drop("source")


@query
def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share across all products."""
    totals = measures.product_totals(read_shop_lines(spark, data_dir))
    return curve(product_revenue(totals)).drop("source")


@query
def pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that account for 80 percent of revenue."""
    totals = measures.product_totals(read_shop_lines(spark, data_dir), described=False)
    return summary(product_revenue(totals))


@query
def pareto_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for 80 percent of revenue in each country and year."""
    return core_by_market(read_shop_lines(spark, data_dir))


@query
def long_tail_products(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the products outside the 80 percent core assortment as candidates for delisting."""
    return long_tail(read_shop_lines(spark, data_dir), as_of)
