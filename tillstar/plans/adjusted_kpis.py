"""KPIs and the Pareto curve, adjusted to exclude very large orders that were fully cancelled.

These orders are usually data entry errors, but can still top the product ranking. Their lines stay
in the fact table and are listed in ``excluded_lines``, so both unadjusted and adjusted metrics
remain available.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.analysis import returns
from tillstar.functions.money import from_cents
from tillstar.operators.joins import fits_broadcast
from tillstar.plans.stored_analyses import run_analysis
from tillstar.registry import query
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store, Table
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse import catalog
from tillstar.warehouse.lines import to_lines
from tillstar.warehouse.loader import load_rows
from tillstar.warehouse.schema import EXCLUDED_LINES, FACT_SALES

PREFIX = "adjusted_"

# Stored as a table: in a view, the cumulative percentage would sort all products in one partition.
ADJUSTED_CURVE = Table(
    f"{PREFIX}pareto_curve",
    {
        "stock_code": "string",
        "source": "string",
        "description": "string",
        "revenue": "decimal(22,2)",
        "cumulative_pct": "double",
    },
)

# Common schema for the six results: the period and member expressions for each result, and the
# column aliases and data type of each metric.
_ROW_LABELS = {
    "vw_daily_revenue": ("date_format(full_date, 'yyyy-MM-dd')", "'all'"),
    "vw_top_products": ("'all'", "stock_code"),
    "vw_revenue_by_country": ("format_string('%04d', year)", "country"),
    "vw_return_rate": ("'all'", "stock_code"),
    "vw_monthly_trend": ("format_string('%04d-%02d', year, month)", "'all'"),
    "pareto_curve": ("'all'", "stock_code"),
}
_METRIC_TYPES = {
    ("total_revenue", "revenue"): "decimal(22,2)",
    ("total_units", "total_units_sold"): "bigint",
    ("total_orders",): "bigint",
    ("unique_customers",): "bigint",
    ("return_rate_pct",): "decimal(5,2)",
    ("cumulative_pct",): "double",
}


def flag_reversals(
    store: Store, lines: DataFrame, min_amount: int = returns.LARGE_REVERSAL
) -> None:
    """Overwrite ``excluded_lines`` with the sale and cancellation lines of each large reversal.

    Matching them requires timestamps and unrounded prices, which the star schema does not store.
    """
    candidates = materialize(returns.large_lines(lines, min_amount))
    excluded = returns.paired_lines(
        candidates, returns.large_reversals(candidates, min_amount)
    )
    revenue = from_cents(excluded.revenue_cents)
    store.replace(EXCLUDED_LINES, excluded.withColumn("total_revenue", revenue))
    store.commit()


def publish_adjusted(store: Store, database: str) -> None:
    """Publish the star schema, plus adjusted KPI views and Pareto curve under :data:`PREFIX`."""
    spark = store.spark
    curve = run_analysis(spark, store.root, "pareto_curve", without_reversals=True)
    store.replace(ADJUSTED_CURVE, curve)
    store.commit()
    catalog.publish(store, database, EXCLUDED_LINES, ADJUSTED_CURVE)
    fact, excluded = (
        catalog.qualified_name(database, t.name) for t in (FACT_SALES, EXCLUDED_LINES)
    )
    excluded_keys = store.read(EXCLUDED_LINES).select(*FACT_SALES.key)
    # The catalog has no size statistics, so without a hint every view would shuffle the fact table.
    hint = "/*+ BROADCAST(excluded) */" if fits_broadcast(excluded_keys) else ""
    subquery = f"(SELECT {hint} * FROM {fact} ANTI JOIN {excluded} excluded USING (source, row_id))"
    catalog.create_kpi_views(spark, database, PREFIX, fact_sales=subquery)


def adjusted_metrics(spark: SparkSession, database: str) -> DataFrame:
    """Union the six published adjusted results into a common schema."""

    def select_metrics(name: str) -> DataFrame:
        df = spark.table(catalog.qualified_name(database, PREFIX + name))
        period, member = _ROW_LABELS[name]
        metrics = (
            _metric_expr(df, aliases, dtype) for aliases, dtype in _METRIC_TYPES.items()
        )
        return df.selectExpr(
            f"'{name}' AS view_name",
            f"{period} AS period",
            f"{member} AS member",
            *metrics,
        )

    return reduce(DataFrame.union, map(select_metrics, _ROW_LABELS))


def _metric_expr(df: DataFrame, aliases: tuple[str, ...], dtype: str) -> str:
    value = next((name for name in aliases if name in df.columns), "NULL")
    return f"CAST({value} AS {dtype}) AS {aliases[0]}"


@query
def publish_adjusted_kpis(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the KPI views and the Pareto curve, excluding large cancelled orders."""
    store = Store(spark, target or new_folder(spark, "warehouse"))
    database = database or catalog.default_database(store)
    raw = read_table(spark, data_dir, "invoice_lines")
    load_rows(store, raw)
    flag_reversals(store, to_lines(raw))
    publish_adjusted(store, database)
    return adjusted_metrics(spark, database)
