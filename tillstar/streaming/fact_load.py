"""Streaming load of the star schema from the operational feed."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.registry import query
from tillstar.sources.operational import transactions_to_raw
from tillstar.storage.store import Store
from tillstar.streaming.runner import StreamJob
from tillstar.warehouse.loader import load_rows
from tillstar.warehouse.schema import REJECTED_ROWS, STAR_TABLES
from tillstar.warehouse.star import read_star, star_lines


def _stage_batch(store: Store, transactions: DataFrame) -> None:
    load_rows(store, transactions_to_raw(transactions))


FACT_LOAD = StreamJob(
    "fact_load", "oltp_transactions", _stage_batch, (*STAR_TABLES, REJECTED_ROWS)
)


@query
def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream operational rows into a star schema, and return facts joined to their dimensions."""
    store = FACT_LOAD.replay(spark, data_dir)
    return star_lines(read_star(spark, store.root)).selectExpr(
        "row_id AS id",
        "invoice_no",
        "full_date",
        "stock_code",
        "customer_id",
        "country",
        "quantity",
        "total_revenue",
        "is_return",
    )
