"""Sales seasonality by month and weekday, and period-over-period revenue growth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillstar.analysis import measures
from tillstar.functions import dates
from tillstar.functions.money import total_revenue
from tillstar.functions.ratios import percent, rounded_ratio
from tillstar.registry import query
from tillstar.warehouse.lines import is_sale, count_sale_lines, read_shop_lines


def by_month(lines: DataFrame) -> DataFrame:
    """Return monthly orders and revenue in date order. An invoice counts in each month it spans."""
    return (
        lines.filter(is_sale())
        .select(measures.year(), measures.month(), "invoice_no", "revenue_cents")
        .groupBy("year", "month")
        .agg(
            dates.month_name(col("month")).alias("month_name"),
            measures.total_orders(),
            total_revenue().alias("total_revenue"),
        )
        .orderBy("year", "month")
    )


def by_weekday(lines: DataFrame, include_weekends: bool = False) -> DataFrame:
    """Compute orders, revenue and averages per day of the week.

    ``avg_order_value`` keeps its legacy name although it is the mean per line. The mean per
    order is ``revenue_per_order``.
    """
    sales = lines.filter(is_sale())
    if not include_weekends:
        sales = sales.filter(~dates.is_weekend(col("full_date")))
    weekday_totals = sales.groupBy(
        dates.day_of_week(col("full_date")).alias("day_of_week")
    ).agg(
        measures.total_orders(),
        total_revenue().alias("total_revenue"),
        count_sale_lines().alias("sales"),
    )
    return weekday_totals.select(
        "day_of_week",
        dates.day_name(col("day_of_week")).alias("day_name"),
        "total_orders",
        "total_revenue",
        rounded_ratio(col("total_revenue"), col("sales")).alias("avg_order_value"),
        rounded_ratio(col("total_revenue"), col("total_orders")).alias(
            "revenue_per_order"
        ),
    ).orderBy("day_of_week")


def growth(lines: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth.

    Growth is null if the baseline month has no sales; an earlier month is never substituted.
    """
    monthly_revenue = (
        lines.filter(is_sale())
        .groupBy(measures.year(), measures.month())
        .agg(total_revenue().alias("total_revenue"))
    )
    # There is one row per calendar month, so an unpartitioned window is safe.
    month_window = Window.orderBy(expr("year * 12 + month"))

    def compute_pct_change(lag_months: int) -> Column:
        baseline = F.max("total_revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return percent(col("total_revenue") - baseline, baseline)

    return monthly_revenue.withColumns(
        {"mom_pct": compute_pct_change(1), "yoy_pct": compute_pct_change(12)}
    )


@query
def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders and revenue per month to identify the peak season."""
    return by_month(read_shop_lines(spark, data_dir))


@query
def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, revenue and averages per day of the week, excluding weekends."""
    return by_weekday(read_shop_lines(spark, data_dir))


@query
def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth."""
    return growth(read_shop_lines(spark, data_dir))
