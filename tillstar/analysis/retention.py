"""Customer retention and churn analysis. Guests cannot be tracked and are excluded."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    lag,
    lead,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from tillstar.analysis import measures
from tillstar.conventions import REPORT_DATE
from tillstar.functions import dates
from tillstar.functions.codes import customer_segment
from tillstar.functions.money import from_cents, total_revenue
from tillstar.functions.ratios import percent
from tillstar.operators.ordering import number_rows
from tillstar.registry import query
from tillstar.storage.store import Store
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse.dimensions import date_spine
from tillstar.warehouse.lines import (
    is_known_customer,
    is_product,
    is_sale,
    count_sale_lines,
    read_shop_lines,
    units_sold,
)


@dataclass(frozen=True)
class ChurnRule:
    """A customer is at risk after ``min_days`` of inactivity if they spent over ``min_revenue``."""

    min_days: int = 60
    min_revenue: int = 1000

    def is_valuable(self, revenue_cents: Column) -> Column:
        """Return whether a customer's revenue exceeds the win-back threshold."""
        return revenue_cents > self.min_revenue * 100

    def is_met(self, days_inactive: Column, revenue_cents: Column) -> Column:
        """Return whether a customer meets both the inactivity and revenue thresholds."""
        return (days_inactive >= self.min_days) & self.is_valuable(revenue_cents)


DEFAULT_RULE = ChurnRule()


def most_at_risk(
    lines: DataFrame, as_of: date, rule: ChurnRule = DEFAULT_RULE, limit: int = 20
) -> DataFrame:
    """Return the top at-risk accounts by revenue, one per customer and destination country."""
    accounts = materialize(
        _filter_known_customer_sales(lines)
        .groupBy("customer_id", "country")
        .agg(measures.total_orders(), *_activity_aggregates())
    )
    sort_order = [desc("revenue_cents"), "customer_id", "country"]
    days_inactive = datediff(lit(as_of), "last_day")
    at_risk = accounts.filter(rule.is_met(days_inactive, col("revenue_cents")))
    at_risk = broadcast(at_risk.orderBy(sort_order).limit(limit))
    segments = accounts.groupBy("customer_id").agg(_segment())
    return (
        segments.join(at_risk, "customer_id")
        .orderBy(sort_order)
        .limit(limit)
        .select(
            "customer_id",
            "segment",
            "country",
            "total_orders",
            from_cents(col("revenue_cents")).alias("total_revenue"),
            col("last_day").alias("last_order_date"),
            days_inactive.alias("days_since_last_order"),
        )
    )


def winback_candidates(
    lines: DataFrame, as_of: date, rule: ChurnRule = DEFAULT_RULE
) -> DataFrame:
    """Rank all at-risk customers by revenue and include each one's top product by spend."""
    customer_products = (
        _filter_known_customer_sales(lines)
        .groupBy("customer_id", "stock_code")
        .agg(*_activity_aggregates())
    )
    spend_sort_key = when(is_product(), struct(negative("revenue_cents"), "stock_code"))
    customers = customer_products.groupBy("customer_id").agg(
        _segment(),
        F.sum("revenue_cents").alias("cents"),
        datediff(lit(as_of), F.max("last_day")).alias("days_silent"),
        min_by("stock_code", spend_sort_key).alias("top_code"),
    )
    at_risk = materialize(
        customers.filter(rule.is_met(col("days_silent"), col("cents")))
    )
    ranked = number_rows(at_risk, [desc("cents"), "customer_id"], "priority")
    return ranked.select(
        "customer_id",
        "priority",
        "segment",
        from_cents(col("cents")).alias("total_revenue"),
        "days_silent",
        "top_code",
    )


def risk_history(lines: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Compute churn risk metrics as of each month end in the sales date range.

    To avoid evaluating every customer at every month end, find the months in which a customer
    first buys, becomes at risk or reactivates, and take running totals of those changes.
    """
    monthly_activity = materialize(
        lines.filter(is_sale())
        .groupBy("customer_id", dates.month_index(col("full_date")).alias("month"))
        .agg(
            F.sum("revenue_cents").alias("cents"), F.max("full_date").alias("full_date")
        )
    )
    # Each window partition below has at most one row per calendar month.
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    activity_periods = monthly_activity.filter(is_known_customer()).select(
        "customer_id",
        "month",
        lag("month").over(customer_window).isNull().alias("is_first"),
        F.sum("cents").over(customer_window).alias("spent"),
        dates.month_index(date_add("full_date", rule.min_days)).alias("lapses"),
        lead("month").over(customer_window).alias("returns"),
    )
    is_lapsed = rule.is_valuable(col("spent")) & expr(
        "returns IS NULL OR lapses < returns"
    )
    # If min_days is under a month, a customer can reactivate and lapse again in the same month.
    lapses_again = lead(expr("lapsed AND lapses = month"), default=False).over(
        customer_window
    )
    remains_at_risk = lag("lapsed", default=False).over(customer_window) & expr(
        "lapses = month"
    )
    events = (
        activity_periods.withColumn("lapsed", is_lapsed)
        .withColumns({"relapses": lapses_again, "carries_on": remains_at_risk})
        .selectExpr("""stack(3,
                if(is_first, month, NULL), 1, 0, 0, 0L,
                if(lapsed, lapses, NULL), 0, int(NOT carries_on), 0, spent,
                if(lapsed, returns, NULL), 0, 0, int(NOT relapses), -spent
            ) AS (month, joined, entered, recovered, cents)""")
    )
    monthly_changes = events.groupBy("month").agg(
        *(
            F.sum(name).alias(name)
            for name in ("joined", "entered", "recovered", "cents")
        )
    )
    month_ends = (
        date_spine(monthly_activity)
        .filter("full_date = last_day(full_date)")
        .withColumn("month", dates.month_index(col("full_date")))
    )
    cumulative_window = Window.orderBy("month")
    return (
        month_ends.join(monthly_changes, "month", "left")
        .fillna(0)
        .select(
            col("full_date").alias("month_end"),
            F.sum("joined").over(cumulative_window).alias("customers"),
            F.sum(expr("entered - recovered")).over(cumulative_window).alias("at_risk"),
            from_cents(F.sum("cents").over(cumulative_window)).alias("revenue_at_risk"),
            col("entered").alias("newly_at_risk"),
            col("recovered").alias("no_longer_at_risk"),
        )
    )


def cohorts(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue by cohort (the month a customer first appears)."""
    monthly_activity = (
        lines.filter(is_known_customer())
        .groupBy("customer_id", dates.month_index(col("full_date")).alias("month"))
        .agg(F.sum(when(is_sale(), col("revenue_cents"))).alias("revenue_cents"))
    )
    # Both windows have at most one row per calendar month in each partition.
    cohort_months = (
        monthly_activity.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("seen"),
            count("revenue_cents").alias("active_customers"),
            total_revenue().alias("total_revenue"),
        )
        .withColumn(
            "cohort_size", min_by("seen", "month").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_months.filter("active_customers > 0").select(
        dates.month_start(col("cohort")).alias("cohort_month"),
        expr("month - cohort AS months_since"),
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
        "total_revenue",
    )


def _filter_known_customer_sales(lines: DataFrame) -> DataFrame:
    return lines.filter(is_sale() & is_known_customer())


def _activity_aggregates() -> list[Column]:
    """Return partial sales aggregates that can be rolled up per customer."""
    return [
        F.sum("revenue_cents").alias("revenue_cents"),
        F.max("full_date").alias("last_day"),
        units_sold().alias("units"),
        count_sale_lines().alias("sales"),
    ]


def _segment() -> Column:
    return customer_segment(col("customer_id"), F.sum("units"), F.sum("sales")).alias(
        "segment"
    )


@query
def churn_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top 20 customers by revenue who have not ordered for 60 days or more."""
    return most_at_risk(read_shop_lines(spark, data_dir), as_of)


@query
def winback_list(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Write the full win-back list to a campaign folder and return it."""
    store = Store(spark, target or new_folder(spark, "campaign"))
    store.save_results(
        winback_list=winback_candidates(read_shop_lines(spark, data_dir), as_of)
    )
    store.commit()
    return store.read_named("winback_list")


@query
def churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count at-risk, newly at-risk and reactivated high-value customers at each month end."""
    return risk_history(read_shop_lines(spark, data_dir))


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each cohort of new customers."""
    return cohorts(read_shop_lines(spark, data_dir))
