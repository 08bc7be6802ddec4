"""Streaming aggregation of orders, revenue and returns per day and country."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.money import total_revenue
from tillstar.registry import query
from tillstar.sources.operational import transactions_to_raw
from tillstar.storage.store import Store, Table, month_of
from tillstar.storage.totals import add_to_totals, count_new_keys
from tillstar.streaming.runner import StreamJob
from tillstar.warehouse.lines import is_sale, to_lines, units_sold

COUNTRY_DAYS = Table(
    "country_days",
    {
        "full_date": "date",
        "country": "string",
        "total_orders": "bigint",
        "total_units_sold": "bigint",
        "total_revenue": "decimal(22,2)",
        "returned_revenue": "decimal(22,2)",
    },
    key=("full_date", "country"),
    period=month_of("full_date"),
    upserted=True,
)

COUNTED_ORDERS = Table(
    "country_day_orders",
    {"full_date": "date", "country": "string", "invoice_no": "string"},
    key=("full_date", "country", "invoice_no"),
    period=month_of("full_date"),
)


def _stage_batch(store: Store, transactions: DataFrame) -> None:
    lines = to_lines(transactions_to_raw(transactions))
    invoices = lines.groupBy(*COUNTED_ORDERS.key, "is_return").agg(
        units_sold().alias("total_units_sold"),
        total_revenue(where=is_sale()).alias("total_revenue"),
        total_revenue(where=~is_sale()).alias("returned_revenue"),
    )
    deltas = count_new_keys(
        store, COUNTED_ORDERS, invoices, "total_orders", where=is_sale()
    )
    add_to_totals(store, COUNTRY_DAYS, deltas)


COUNTRY_REVENUE = StreamJob(
    "country_revenue", "oltp_transactions", _stage_batch, (COUNTRY_DAYS, COUNTED_ORDERS)
)


@query
def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily orders, revenue and returns per country; late rows update their event date."""
    return COUNTRY_REVENUE.replay(spark, data_dir).read(COUNTRY_DAYS)
