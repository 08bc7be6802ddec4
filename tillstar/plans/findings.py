"""Build the management report, which answers six business questions from the warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillstar.conventions import REPORT_DATE
from tillstar.plans.stored_analyses import ANALYSES, StarTotals
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store
from tillstar.storage.workspace import new_folder
from tillstar.warehouse.loader import load_rows
from tillstar.warehouse.star import read_star

# The analyses that the report saves.
RESULTS = (
    "pareto_top_products",
    "pareto_curve",
    "pareto_summary",
    "country_revenue_share",
    "monthly_seasonality",
    "weekday_seasonality",
    "churn_risk",
    "product_return_rates",
    "rfm_grid",
    "rfm_summary",
)

# Maps each summary metric to its source result and the aggregate expression that computes it.
_SUMMARY_METRICS = {
    "product_revenue": ("pareto_summary", "max(total_revenue)"),
    "core_products": ("pareto_summary", "max(core_products)"),
    "top_country": (
        "country_revenue_share",
        "min_by(country, (-total_revenue, country))",
    ),
    "peak_month": (
        "monthly_seasonality",
        "min_by(format_string('%04d-%02d', year, month), (-total_revenue, year, month))",
    ),
    "peak_weekday": (
        "weekday_seasonality",
        "min_by(day_name, (-total_orders, day_of_week))",
    ),
    "churn_rows": ("churn_risk", "count(*)"),
    "churn_revenue": (
        "churn_risk",
        "CAST(nvl(sum(total_revenue), 0) AS decimal(22,2))",
    ),
    "worst_return_code": (
        "product_return_rates",
        "min_by(stock_code, (-return_rate_pct, stock_code))",
    ),
    "lost_customers": (
        "rfm_summary",
        "nvl(sum(if(customer_segment = 'Lost', customers, 0)), 0)",
    ),
}


def write_findings(
    spark: SparkSession, warehouse_path: str, target: str, as_of: date | None = None
) -> DataFrame:
    """Save the report's analyses under ``target`` and return the executive summary.

    Args:
        as_of: Reference date for recency. Defaults to the latest date in the date dimension.
    """
    totals = StarTotals(read_star(spark, warehouse_path), as_of).prepared()
    store = Store(spark, target)

    def save(name: str) -> DataFrame:
        store.save_results(**{name: ANALYSES[name](totals)})
        return store.read_named(name)

    saved = dict(
        zip(
            RESULTS, run_concurrently(spark, *(partial(save, name) for name in RESULTS))
        )
    )

    def build_metric(result_name: str, agg_expr: str) -> Column:
        return saved[result_name].selectExpr(agg_expr).scalar()

    metrics = (
        build_metric(*spec).alias(name) for name, spec in _SUMMARY_METRICS.items()
    )
    store.save_results(
        executive_summary=spark.range(1, numPartitions=1).select(*metrics)
    )
    store.commit()
    return store.read_named("executive_summary")


@query
def business_findings_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Load the warehouse, answer the six business questions and return the summary metrics."""
    target = target or new_folder(spark, "report")
    warehouse_path = f"{target}/warehouse"
    load_rows(
        Store(spark, warehouse_path), read_table(spark, data_dir, "invoice_lines")
    )
    return write_findings(spark, warehouse_path, f"{target}/findings", as_of)
