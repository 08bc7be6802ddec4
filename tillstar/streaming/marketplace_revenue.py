"""Streaming marketplace revenue per day and category, handling redeliveries and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tillstar import conventions
from tillstar.functions.money import from_cents
from tillstar.registry import query
from tillstar.sources.marketplace import CURRENT_LINES, messages_to_raw, stage_messages
from tillstar.storage.store import Store, Table
from tillstar.storage.totals import add_to_totals
from tillstar.storage.workspace import materialize
from tillstar.streaming.runner import StreamJob
from tillstar.warehouse.lines import is_sale, to_lines

CATEGORY_DAYS = Table(
    "marketplace_category_days",
    {
        "full_date": "date",
        "category": "string",
        "sale_count": "bigint",
        "total_units": "bigint",
        "total_revenue": "decimal(22,2)",
    },
    key=("full_date", "category"),
    upserted=True,
    present_if="sale_count > 0",
)


def _sales_deltas(messages: DataFrame, sign: int) -> DataFrame:
    """Aggregate the sales in ``messages`` into deltas: ``sign`` is 1 to add, -1 to retract."""
    sales = to_lines(messages_to_raw(messages), conventions.MARKETPLACE).filter(
        is_sale()
    )
    category = coalesce("category", lit(conventions.UNCATEGORISED)).alias("category")
    return sales.groupBy("full_date", category).agg(
        (count("*") * sign).alias("sale_count"),
        (F.sum("quantity") * sign).alias("total_units"),
        from_cents(F.sum("revenue_cents") * sign).alias("total_revenue"),
    )


def _stage_batch(store: Store, feed: DataFrame) -> None:
    accepted, replaced = stage_messages(store, feed)
    deltas = materialize(_sales_deltas(accepted, 1).union(_sales_deltas(replaced, -1)))
    add_to_totals(store, CATEGORY_DAYS, deltas)


MARKETPLACE_REVENUE = StreamJob(
    "marketplace_revenue",
    "marketplace_lines",
    _stage_batch,
    (CATEGORY_DAYS, CURRENT_LINES),
)


@query
def stream_marketplace_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream marketplace revenue per day and category; corrections retract superseded lines."""
    return MARKETPLACE_REVENUE.replay(spark, data_dir).read(CATEGORY_DAYS)
