"""Run an analysis by name against a stored star schema, across all of its sources."""

from collections.abc import Callable
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tillstar.analysis import (
    kpis,
    markets,
    measures,
    pareto,
    retention,
    returns,
    rfm,
    seasonality,
)
from tillstar.conventions import REPORT_DATE
from tillstar.errors import JobError
from tillstar.plans.incremental_load import load_both_channels
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse.schema import DIM_CUSTOMER, DIM_DATE, DIM_GEOGRAPHY, DIM_PRODUCT
from tillstar.warehouse.star import Star, aggregate_star_lines, read_star


class StarTotals:
    """Lazily computed fact table aggregates that are shared by the analyses.

    Attributes:
        as_of: Reference date for recency. Defaults to the latest date in the date dimension.
    """

    def __init__(self, star: Star, as_of: date | None = None):
        self.star = star
        self.as_of = (
            as_of or star[DIM_DATE].agg(F.max("full_date")).first()[0] or date.today()
        )

    @cached_property
    def products(self) -> DataFrame:
        """Totals per product."""
        return measures.product_totals(aggregate_star_lines(self.star, DIM_PRODUCT))

    @cached_property
    def goods(self) -> DataFrame:
        """Revenue per product sold, excluding fees."""
        return pareto.product_revenue(self.products)

    @cached_property
    def invoices(self) -> DataFrame:
        """Lines aggregated by invoice, date, customer and destination."""
        return aggregate_star_lines(
            self.star, DIM_DATE, DIM_CUSTOMER, DIM_GEOGRAPHY, per_invoice=True
        )

    @cached_property
    def scored_customers(self) -> DataFrame:
        """Recency, frequency and monetary value per known customer, with quintile scores."""
        return materialize(
            rfm.scores(rfm.metrics(self.invoices, self.as_of).drop("segment"))
        )

    def prepared(self) -> "StarTotals":
        """Precompute all aggregates concurrently so that multiple analyses can reuse them."""
        spark = self.star[DIM_DATE].sparkSession
        run_concurrently(spark, lambda: self.goods, lambda: self.scored_customers)
        return self


# Each analysis has the schema of the registered query with the same name. Product rankings also
# include `source`, since the same stock code can exist in multiple sources.
ANALYSES: dict[str, Callable[[StarTotals], DataFrame]] = {
    "kpi_daily_revenue": lambda totals: kpis.daily_revenue(totals.invoices),
    "kpi_top_products": lambda totals: kpis.top_products(
        aggregate_star_lines(totals.star, DIM_PRODUCT, per_invoice=True)
    ),
    "kpi_revenue_by_country": lambda totals: kpis.revenue_by_country(totals.invoices),
    "kpi_return_rate": lambda totals: kpis.return_rate(
        aggregate_star_lines(totals.star, DIM_PRODUCT)
    ),
    "kpi_monthly_trend": lambda totals: kpis.monthly_trend(
        aggregate_star_lines(totals.star, DIM_DATE)
    ),
    "pareto_top_products": lambda totals: pareto.top_products(totals.goods),
    "pareto_curve": lambda totals: pareto.curve(totals.goods),
    "pareto_summary": lambda totals: pareto.summary(totals.goods),
    "country_revenue_share": lambda totals: markets.country_ranking(totals.invoices),
    "monthly_seasonality": lambda totals: seasonality.by_month(totals.invoices),
    "weekday_seasonality": lambda totals: seasonality.by_weekday(totals.invoices),
    "churn_risk": lambda totals: retention.most_at_risk(totals.invoices, totals.as_of),
    "product_return_rates": lambda totals: returns.most_returned(totals.products),
    "rfm_grid": lambda totals: rfm.grid(totals.scored_customers),
    "rfm_summary": lambda totals: rfm.summary(totals.scored_customers),
}

# The key columns, amount column and measure column of each analysis in the combined overview.
_OVERVIEW = {
    "pareto_top_products": (["stock_code", "source"], "revenue", "cumulative_pct"),
    "pareto_curve": (["stock_code", "source"], "revenue", "cumulative_pct"),
    "country_revenue_share": (["country"], "total_revenue", "total_orders"),
    "monthly_seasonality": (["year", "month"], "total_revenue", "total_orders"),
    "weekday_seasonality": (["day_of_week"], "total_revenue", "total_orders"),
    "churn_risk": (["customer_id", "country"], "total_revenue", "total_orders"),
    "product_return_rates": (
        ["stock_code", "source"],
        "gross_revenue",
        "return_rate_pct",
    ),
    "rfm_grid": (rfm.SCORES, "avg_monetary", "customer_count"),
}


def run_analysis(
    spark: SparkSession,
    warehouse_path: str,
    name: str,
    as_of: date | None = None,
    without_reversals: bool = False,
) -> DataFrame:
    """Return the full result of one of the :data:`ANALYSES`, reading only the stored star schema.

    Args:
        without_reversals: Exclude the large cancelled orders flagged in the warehouse.
    """
    if name not in ANALYSES:
        raise JobError(f"There is no analysis {name}, only {', '.join(ANALYSES)}")
    return ANALYSES[name](
        StarTotals(read_star(spark, warehouse_path, without_reversals), as_of)
    )


@query
def run_stored_analysis(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Load both sales channels into one star schema and union the results of eight analyses."""
    target = target or new_folder(spark, "warehouse")
    load_both_channels(spark, data_dir, target)
    totals = StarTotals(read_star(spark, target), as_of).prepared()

    def build_overview(name: str) -> DataFrame:
        key_columns, amount_column, measure_column = _OVERVIEW[name]
        return ANALYSES[name](totals).select(
            lit(name).alias("analysis"),
            array(*(col(column).cast("string") for column in key_columns)).alias(
                "row_key"
            ),
            col(amount_column).cast("decimal(22,2)").alias("amount"),
            col(measure_column).cast("double").alias("measure"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(build_overview, n) for n in _OVERVIEW)),
    )
