"""Streaming updates to each known customer's segment, first order and running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from tillstar.functions.codes import customer_segment
from tillstar.functions.money import total_revenue
from tillstar.registry import query
from tillstar.sources.operational import transactions_to_raw
from tillstar.storage.store import Store, Table
from tillstar.storage.totals import add_to_totals, count_new_keys
from tillstar.streaming.runner import StreamJob
from tillstar.warehouse.lines import (
    is_known_customer,
    is_sale,
    count_sale_lines,
    to_lines,
    units_sold,
)

# State needed to recompute a profile's country and segment when later rows arrive.
_STATE_COLUMNS = {"first_row_id": "bigint", "units": "bigint", "sales": "bigint"}

PROFILES = Table(
    "customer_profiles",
    {
        "customer_id": "string",
        "segment": "string",
        "country": "string",
        "first_order_date": "date",
        "last_order_date": "date",
        "frequency": "bigint",
        "monetary": "decimal(22,2)",
        **_STATE_COLUMNS,
    },
    key=("customer_id",),
    clustered=True,
    upserted=True,
)

# Invoice numbers increase over time, so clustering by them first lets a batch skip older files.
COUNTED_ORDERS = Table(
    "customer_orders",
    {"customer_id": "string", "invoice_no": "string"},
    key=("invoice_no", "customer_id"),
    clustered=True,
)


def _stage_batch(store: Store, transactions: DataFrame) -> None:
    lines = to_lines(transactions_to_raw(transactions)).filter(is_known_customer())
    invoices = lines.groupBy(*COUNTED_ORDERS.key, "country", "is_return").agg(
        F.min("row_id").alias("first_row_id"),
        F.min("full_date").alias("first_order_date"),
        F.max(when(is_sale(), col("full_date"))).alias("last_order_date"),
        total_revenue(where=is_sale()).alias("monetary"),
        units_sold().alias("units"),
        count_sale_lines().alias("sales"),
    )
    segment = customer_segment(col("customer_id"), col("units"), col("sales"))
    add_to_totals(
        store,
        PROFILES,
        count_new_keys(store, COUNTED_ORDERS, invoices, "frequency", where=is_sale()),
        merge={
            "country": min_by("country", "first_row_id"),
            "first_row_id": F.min("first_row_id"),
            "first_order_date": F.min("first_order_date"),
            "last_order_date": F.max("last_order_date"),
        },
        finish=lambda profiles: profiles.withColumn("segment", segment),
    )


CUSTOMER_PROFILES = StreamJob(
    "customer_profiles", "oltp_transactions", _stage_batch, (PROFILES, COUNTED_ORDERS)
)


@query
def stream_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream updates to each customer's segment, first order date and running totals."""
    return (
        CUSTOMER_PROFILES.replay(spark, data_dir).read(PROFILES).drop(*_STATE_COLUMNS)
    )
