"""Data quality audits of invoice lines and dimensions, to review before relying on a load."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from tillstar import conventions
from tillstar.functions.codes import fill_null_description
from tillstar.functions.money import from_cents
from tillstar.operators.joins import lookup
from tillstar.operators.medians import exact_medians
from tillstar.operators.summaries import summary_rows
from tillstar.registry import query
from tillstar.storage.workspace import materialize
from tillstar.warehouse.dimensions import customer_members, product_members
from tillstar.warehouse.lines import is_sale, read_shop_lines


def extreme_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with the maximum or minimum revenue, including ties."""
    return lines_at_extremes(
        lines, *lines.agg(F.max("revenue_cents"), F.min("revenue_cents")).first()
    )


def lines_at_extremes(
    lines: DataFrame, max_cents: int | None, min_cents: int | None
) -> DataFrame:
    """Return :func:`extreme_lines` using a precomputed maximum and minimum revenue in cents."""
    cents = col("revenue_cents")
    labels = array(when(cents == max_cents, "max"), when(cents == min_cents, "min"))
    return lines.filter(cents.isin(max_cents, min_cents)).select(
        explode(array_compact(labels)).alias("extreme"),
        "row_id",
        "invoice_no",
        "customer_id",
        fill_null_description(col("description")).alias("description"),
        "quantity",
        col("price").alias("unitprice"),
        from_cents(cents, precision=12).alias("total_revenue"),
    )


def code_families(
    lines: DataFrame, prefixes: Sequence[str] = conventions.PRODUCT_CODE_FAMILIES
) -> DataFrame:
    """Count lines, distinct codes and customers per stock code prefix, plus an ``all`` total."""
    families = {prefix: col("stock_code").startswith(prefix) for prefix in prefixes}
    families["all"] = reduce(or_, families.values())
    report = (
        {
            "family": family,
            "line_count": count_if(in_family),
            "distinct_codes": count_distinct(when(in_family, col("stock_code"))),
            "unique_customers": count_distinct(when(in_family, col("customer_id"))),
        }
        for family, in_family in families.items()
    )
    return summary_rows(lines.filter(families["all"]), report)


def internal_codes(products: DataFrame) -> DataFrame:
    """List a product dimension's internal codes, with counts of internal and real product codes."""
    internal_count, product_count = products.selectExpr(
        "count_if(is_internal = 1)", "count_if(is_internal = 0)"
    ).first()
    internal_df = products.filter("is_internal = 1").select(
        "stock_code",
        "description",
        "unit_price_ref",
        lit(internal_count).cast("bigint").alias("internal_codes"),
        lit(product_count).cast("bigint").alias("real_products"),
    )
    return internal_df.orderBy("stock_code")


def segment_sizes(customers: DataFrame) -> DataFrame:
    """Count customer dimension members per segment."""
    return (
        customers.groupBy("segment")
        .agg(count("*").alias("customers"))
        .withColumn("is_placeholder", col("segment") == conventions.GUEST_SEGMENT)
    )


def description_conflicts(lines: DataFrame) -> DataFrame:
    """Return products whose dimension description differs from their most frequent one."""
    description_counts = (
        lines.filter("description IS NOT NULL")
        .groupBy("stock_code", "source", "description")
        .agg(count("*").alias("uses"))
    )
    frequency_order = struct(negative("uses"), "description")
    most_frequent = description_counts.groupBy("stock_code", "source").agg(
        min_by("description", frequency_order).alias("usual_description"),
        F.max("uses").alias("usual_lines"),
        count("*").alias("variants"),
    )
    products = product_members(lines).select("stock_code", "source", "description")
    joined = products.join(most_frequent, ["stock_code", "source"]).drop("source")
    return joined.filter("description != usual_description")


def outlier_sales(
    lines: DataFrame, factor: int = 50, min_revenue: int = 1000
) -> DataFrame:
    """Return high-value sales whose quantity exceeds ``factor`` times the product's median."""
    sales = lines.filter(is_sale())
    large_sales = materialize(
        sales.filter(col("revenue_cents") >= min_revenue * 100).select(
            "row_id",
            "invoice_no",
            "stock_code",
            "customer_id",
            "quantity",
            "revenue_cents",
        )
    )
    candidate_codes = large_sales.select("stock_code").distinct()
    baseline = lookup(
        sales, candidate_codes, ["stock_code"], spread=["row_id"], how="left_semi"
    )
    medians = materialize(
        exact_medians(baseline, ["stock_code"], "quantity", "median_quantity")
    )
    median = col("median_quantity")
    return (
        lookup(large_sales, medians, ["stock_code"], spread=["row_id"])
        .filter((median > 0) & (col("quantity") > median * factor))
        .withColumn("total_revenue", from_cents(col("revenue_cents"), precision=12))
        .drop("revenue_cents")
    )


@query
def revenue_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-revenue lines, often a large order and its cancellation."""
    return extreme_lines(read_shop_lines(spark, data_dir))


@query
def code_family_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether customers buy the letter-prefixed code families classified as products."""
    return code_families(read_shop_lines(spark, data_dir))


@query
def internal_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes flagged as fees or adjustments, with counts of internal and real product codes."""
    return internal_codes(
        materialize(product_members(read_shop_lines(spark, data_dir)))
    )


@query
def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wholesale customers, retail customers and the guest placeholder."""
    return segment_sizes(customer_members(read_shop_lines(spark, data_dir)))


@query
def product_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products whose dimension description is not the most frequent one on their lines."""
    return description_conflicts(read_shop_lines(spark, data_dir))


@query
def quantity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-value sales with outlier quantities, which are likely data entry errors."""
    return outlier_sales(read_shop_lines(spark, data_dir))
