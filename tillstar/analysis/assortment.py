"""Assortment analysis: product entity resolution, frequent itemsets and list price discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillstar.functions import money
from tillstar.operators.components import connected_components
from tillstar.operators.itemsets import frequent_itemsets
from tillstar.operators.joins import lookup
from tillstar.operators.latest import as_of_join
from tillstar.registry import query
from tillstar.sources.tables import read_table
from tillstar.storage.workspace import materialize
from tillstar.warehouse.lines import is_product, is_sale, read_shop_lines


def identity_groups(lines: DataFrame) -> DataFrame:
    """Group sold stock codes into connected components by matching code or description.

    Text is lowercased and trimmed before matching. Each code is linked only to the smallest code
    with the same text, so a value shared by n codes produces n edges rather than n**2.
    """
    listings = materialize(
        lines.filter(is_sale())
        .groupBy("stock_code", "description")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
    )
    match_keys = listings.selectExpr(
        "stock_code",
        "posexplode(array(lower(trim(stock_code)), nullif(lower(trim(description)), '')))"
        " AS (kind, text)",
    ).filter("text IS NOT NULL")
    anchors = materialize(
        match_keys.groupBy("kind", "text")
        .agg(F.min("stock_code").alias("anchor"), F.max("stock_code").alias("largest"))
        .filter("anchor != largest")
        .drop("largest")
    )
    edges = lookup(
        match_keys, anchors, ["kind", "text"], spread=["stock_code"], how="inner"
    )
    components = connected_components(edges, "stock_code", "anchor").toDF(
        "stock_code", "component"
    )

    codes = materialize(
        listings.groupBy("stock_code")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .join(components, "stock_code", "left")
        .withColumn("component", coalesce("component", "stock_code"))
    )
    group_totals = codes.groupBy("component").agg(
        F.min("stock_code").alias("group_code"),
        count("*").alias("group_size"),
        money.total_revenue().alias("group_revenue"),
    )
    enriched_codes = lookup(
        codes, materialize(group_totals), ["component"], spread=["stock_code"]
    )
    return enriched_codes.drop("component", "revenue_cents")


def bundles(lines: DataFrame, min_baskets: int = 20, max_size: int = 4) -> DataFrame:
    """Find product itemsets that appear in at least ``min_baskets`` orders, with their lift."""
    product_sales = lines.filter(is_sale() & is_product())
    return frequent_itemsets(
        product_sales, "invoice_no", "stock_code", min_baskets, max_size
    ).selectExpr("items AS stock_codes", "size(items) AS set_size", "baskets", "lift")


def price_gaps(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each product's actual revenue with revenue at the list price as of each sale."""
    sales = lines.filter(is_sale()).select(
        "stock_code", "invoice_date", "row_id", "quantity", "price", "revenue_cents"
    )
    priced_sales = as_of_join(
        sales,
        catalog.select("stock_code", "valid_from", "entry_id", "list_price"),
        by=["stock_code"],
        event_order=("invoice_date", "row_id"),
        version_order=("valid_from", "entry_id"),
        into="entry",
    )
    list_price = col("entry.list_price")
    is_below_list = (
        money.to_ten_thousandths(col("price")) < money.to_cents(list_price) * 100
    )
    list_revenue = coalesce(F.sum(col("quantity") * list_price), lit(0))
    return priced_sales.groupBy("stock_code").agg(
        count(list_price).alias("listed_sales"),
        count_if(list_price.isNull()).alias("unlisted_sales"),
        count_if(is_below_list).alias("below_list"),
        money.total_revenue(where=list_price.isNotNull()).alias("actual_revenue"),
        list_revenue.cast("decimal(32,2)").alias("list_revenue"),
    )


@query
def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mistyped or relisted stock codes of the same product, with their combined revenue."""
    return identity_groups(read_shop_lines(spark, data_dir))


@query
def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundles of two to four products that are often ordered together, for upselling."""
    return bundles(read_shop_lines(spark, data_dir))


@query
def list_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sale prices with the list price in effect at the time of sale."""
    return price_gaps(
        read_shop_lines(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )
