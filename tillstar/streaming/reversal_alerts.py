"""Alerts for large sales that are fully cancelled within 24 hours."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillstar.analysis.returns import LARGE_REVERSAL
from tillstar.functions.dates import seconds_between
from tillstar.functions.money import from_cents
from tillstar.operators.joins import lookup
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.sources.operational import transactions_to_raw
from tillstar.storage.store import Store, Table, month_of
from tillstar.storage.workspace import materialize
from tillstar.streaming.runner import StreamJob
from tillstar.warehouse.lines import is_known_customer, is_sale, to_lines

ALERTS = Table(
    "reversal_alerts",
    {
        "sale_id": "bigint",
        "return_id": "bigint",
        "customer_id": "string",
        "stock_code": "string",
        "amount": "decimal(12,2)",
        "seconds_between": "bigint",
    },
)

# State kept across micro-batches: the few sales and returns that meet the alert threshold.
LARGE_LINES = Table(
    "large_lines",
    {
        "row_id": "bigint",
        "customer_id": "string",
        "stock_code": "string",
        "quantity": "int",
        "revenue_cents": "bigint",
        "invoice_date": "timestamp_ntz",
        "full_date": "date",
        "is_return": "int",
    },
    period=month_of("full_date"),
)


def find_quick_reversals(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Match each sale to every return that fully reverses it within 24 hours.

    Each return is exploded to its own date and the previous one, so the date can be part of the
    join key and recurring orders do not fan out against returns from other weeks. Prices are
    whole cents, so matching on quantity and revenue implies an equal unit price.
    """
    join_keys = ["customer_id", "stock_code", "quantity", "revenue_cents", "full_date"]
    candidate_returns = returns.selectExpr(
        "customer_id",
        "stock_code",
        "try_subtract(0, quantity) AS quantity",
        "-revenue_cents AS revenue_cents",
        "explode(array(full_date, date_sub(full_date, 1))) AS full_date",
        "row_id AS return_id",
        "invoice_date AS returned_at",
    )
    return (
        lookup(sales, candidate_returns, join_keys, spread=["row_id"], how="inner")
        .filter("returned_at BETWEEN invoice_date AND invoice_date + INTERVAL 24 HOURS")
        .select(
            col("row_id").alias("sale_id"),
            "return_id",
            "customer_id",
            "stock_code",
            from_cents(col("revenue_cents"), precision=12).alias("amount"),
            seconds_between(col("invoice_date"), col("returned_at")).alias(
                "seconds_between"
            ),
        )
    )


def _stage_batch(store: Store, transactions: DataFrame) -> None:
    """Stage alerts for the sale/return pairs this batch completes, regardless of arrival order."""
    lines = to_lines(transactions_to_raw(transactions)).filter(is_known_customer())
    sale_cents = expr("if(is_return = 0, revenue_cents, -revenue_cents)")
    large_lines = lines.filter(sale_cents >= LARGE_REVERSAL * 100)
    new_lines = materialize(large_lines.select(*LARGE_LINES.columns))
    lookup_dates = new_lines.selectExpr(
        "explode(sequence(full_date - 1, full_date + 1)) AS full_date"
    )
    stored_lines = store.read_matching(LARGE_LINES, lookup_dates)
    new_sale_alerts = find_quick_reversals(
        new_lines.filter(is_sale()), new_lines.union(stored_lines).filter(~is_sale())
    )
    stored_sale_alerts = find_quick_reversals(
        stored_lines.filter(is_sale()), new_lines.filter(~is_sale())
    )
    run_concurrently(
        store.spark,
        partial(store.append, ALERTS, new_sale_alerts.union(stored_sale_alerts)),
        partial(store.append, LARGE_LINES, new_lines),
    )


REVERSAL_ALERTS = StreamJob(
    "reversal_alerts", "oltp_transactions", _stage_batch, (ALERTS, LARGE_LINES)
)


@query
def stream_reversal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for large sales that are fully cancelled within 24 hours."""
    return REVERSAL_ALERTS.replay(spark, data_dir).read(ALERTS)
