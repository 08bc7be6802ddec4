"""Incrementally maintain a daily revenue table, one batch at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillstar.functions.money import total_revenue
from tillstar.registry import query
from tillstar.sources.batches import OPERATIONAL_CUTS, split_by_arrival
from tillstar.sources.operational import transactions_to_raw
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store, Table, month_of
from tillstar.storage.totals import add_to_totals, count_new_keys
from tillstar.storage.workspace import new_folder
from tillstar.warehouse.lines import is_sale, to_lines

DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "full_date": "date",
        "total_orders": "bigint",
        "total_units_sold": "bigint",
        "total_revenue": "decimal(22,2)",
        "first_batch": "int",
        "last_batch": "int",
    },
    key=("full_date",),
    period=month_of("full_date"),
    upserted=True,
)

COUNTED_ORDERS = Table(
    "daily_revenue_orders",
    {"full_date": "date", "invoice_no": "string"},
    key=("full_date", "invoice_no"),
    period=month_of("full_date"),
)


def apply_batch(lines: DataFrame, target: str, batch: int) -> None:
    """Merge a batch's sales into the daily totals, including any late-arriving rows.

    Idempotent: the batch id is committed with the totals, and already applied batches are skipped.
    """
    store = Store(lines.sparkSession, target)
    applied_batches = store.state.setdefault("daily_revenue_batches", [])
    if batch in applied_batches:
        return
    orders = lines.filter(is_sale()).groupBy(*COUNTED_ORDERS.key)
    order_totals = orders.agg(
        F.sum("quantity").alias("total_units_sold"),
        total_revenue().alias("total_revenue"),
        lit(batch).alias("first_batch"),
        lit(batch).alias("last_batch"),
    )
    add_to_totals(
        store,
        DAILY_REVENUE,
        count_new_keys(store, COUNTED_ORDERS, order_totals, "total_orders"),
        merge={"first_batch": F.min("first_batch"), "last_batch": F.max("last_batch")},
    )
    for table in (DAILY_REVENUE, COUNTED_ORDERS):
        store.compact(table)
    applied_batches.append(batch)
    store.commit()


@query
def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the daily revenue table over three batches, restating days with late-arriving rows."""
    target = target or new_folder(spark, "daily-revenue")
    transactions = read_table(spark, data_dir, "oltp_transactions")
    batches = split_by_arrival(transactions, "ingested_at", OPERATIONAL_CUTS)
    for batch_id, batch in enumerate(batches, start=1):
        apply_batch(to_lines(transactions_to_raw(batch)), target, batch_id)
    return Store(spark, target).read(DAILY_REVENUE)
