"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    xxhash64,
)

from tillstar.analysis import measures, rfm
from tillstar.conventions import REPORT_DATE
from tillstar.functions.money import from_cents, total_revenue
from tillstar.operators.summaries import summary_rows
from tillstar.registry import query
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store
from tillstar.storage.workspace import new_folder
from tillstar.warehouse import cleaning
from tillstar.warehouse.lines import is_sale, read_shop_lines

# 2**14 HyperLogLog registers give a standard error of about 0.8% in at most 16 kB.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

QUINTILE_PERCENTS = (20, 40, 60, 80)


def monthly_reach_sketches(lines: DataFrame) -> DataFrame:
    """Compute exact revenue and HLL sketches of customers and orders per country and month."""
    # Hash the IDs because sketches ignore empty strings. Pre-aggregating to invoice level cuts
    # the input of the slower sketch aggregation to a tenth of the rows.
    invoices = (
        lines.filter(is_sale())
        .groupBy(
            "country",
            trunc("full_date", "month").alias("month"),
            xxhash64("customer_id").alias("customer"),
            xxhash64("invoice_no").alias("invoice"),
        )
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
    )
    return invoices.groupBy("country", "month").agg(
        F.sum("revenue_cents").alias("revenue_cents"),
        hll_sketch_agg("customer", HLL_PRECISION).alias("customers"),
        hll_sketch_agg("invoice", HLL_PRECISION).alias("orders"),
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_reach_sketches` by month, year and ``all`` time for each country."""
    periods_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    return (
        sketches.withColumn("period", expr(periods_expr))
        .groupBy("country", "period")
        .agg(
            total_revenue().alias("total_revenue"),
            _estimate_merged_cardinality("customers").alias("approx_customers"),
            _estimate_merged_cardinality("orders").alias("approx_orders"),
        )
    )


def order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per country and year."""
    percentiles = (50, 90, 99)
    orders = (
        lines.filter(is_sale())
        .groupBy("country", measures.year(), "invoice_no")
        .agg(F.sum("revenue_cents").alias("cents"))
    )
    market_stats = orders.groupBy("country", "year").agg(
        count("*").alias("total_orders"),
        _approx_quantiles(col("cents"), percentiles).alias("cents"),
    )
    quantile_cols = {
        f"p{pct}": from_cents(col("cents")[i]) for i, pct in enumerate(percentiles)
    }
    return market_stats.withColumns(quantile_cols).drop("cents")


def quintile_cutpoints(customers: DataFrame) -> DataFrame:
    """Estimate the quintile boundaries of each metric from ``rfm.metrics``."""
    summary_specs = (
        {
            "metric": metric,
            "customers": count("*"),
            "cutpoints": _approx_quantiles(
                col(metric).cast("double"), QUINTILE_PERCENTS
            ),
        }
        for metric in rfm.METRICS
    )
    cutpoints_by_pct = map_from_arrays(lit(list(QUINTILE_PERCENTS)), "cutpoints")
    return (
        summary_rows(customers, summary_specs)
        .select(
            "metric", "customers", explode(cutpoints_by_pct).alias("pct", "cutpoint")
        )
        .select("metric", "pct", "customers", "cutpoint")
    )


def frequent_values(
    df: DataFrame, keys: Mapping[str, Column], share: float
) -> DataFrame:
    """Find the non-null values of each string key that occur in more than ``share`` of all rows.

    Builds one Misra-Gries sketch per key in a single pass, sized to keep the frequency error below
    ``share / 4``. There are no false negatives, and no value below ``share / 2`` is returned.
    """
    max_items_tracked = int(16 / share)
    top_k = int(4 / share)
    summary_specs = (
        {
            "column_name": name,
            "all_rows": count("*"),
            "top": expr(f"approx_top_k(`{name}`, {top_k}, {max_items_tracked})"),
        }
        for name in keys
    )
    return (
        summary_rows(df.withColumns(dict(keys)), summary_specs)
        .select(
            "column_name", "all_rows", inline("top").alias("key_value", "approx_rows")
        )
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") > col("all_rows") * 0.75 * share)
        )
        .drop("all_rows")
    )


def _estimate_merged_cardinality(sketch_col: str) -> Column:
    # The estimate of a sketch that was never merged depends on insertion order. Merging it with
    # itself makes the estimate depend only on the set of values.
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))


def _approx_quantiles(column: Column, percentiles: tuple[int, ...]) -> Column:
    return percentile_approx(
        column, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )


@query
def approx_market_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save monthly sketches and use them to estimate customers and orders by country and period."""
    store = Store(spark, target or new_folder(spark, "reach"))
    store.save_results(
        monthly_reach=monthly_reach_sketches(read_shop_lines(spark, data_dir))
    )
    store.commit()
    return reach_by_period(store.read_named("monthly_reach"))


@query
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value to show skew that averages hide."""
    return order_value_quantiles(read_shop_lines(spark, data_dir))


@query
def approx_rfm_cutpoints(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate RFM quintile boundaries so customers can be scored without a global sort."""
    return quintile_cutpoints(rfm.rfm_metrics(spark, data_dir, as_of))


@query
def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products, customers and countries each appear in over 0.5% of raw rows."""
    raw_lines = read_table(spark, data_dir, "invoice_lines")
    keys = {
        "stockcode": col("stockcode"),
        "customerid": cleaning.customer_id(raw_lines),
        "country": col("country"),
    }
    return frequent_values(raw_lines, keys, share=0.005)
