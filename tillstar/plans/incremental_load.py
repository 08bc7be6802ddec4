"""Incrementally load new batches or a second source into an existing warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, lit, struct

from tillstar import conventions
from tillstar.operators.dense_ids import BLOCK_COLUMN, id_block, id_bit, id_bits
from tillstar.operators.joins import lookup
from tillstar.registry import query
from tillstar.sources.batches import (
    MARKETPLACE_CUTS,
    OPERATIONAL_CUTS,
    split_by_arrival,
)
from tillstar.sources.marketplace import CURRENT_LINES, messages_to_raw, stage_messages
from tillstar.sources.operational import transactions_to_raw
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store, Table
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse.dimensions import customer_members
from tillstar.warehouse.enrichment import update_dimension
from tillstar.warehouse.loader import load_rows
from tillstar.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
    PRIMARY_KEY,
    REJECTED_ROWS,
)
from tillstar.warehouse.star import (
    Star,
    aggregate_star_lines,
    open_warehouse,
    read_star,
    star_lines,
)


def append_transactions(
    transactions: DataFrame, target: str, batch: int | None = None
) -> None:
    """Append a batch of OLTP rows to the warehouse, skipping rows that are already loaded."""
    store = Store(transactions.sparkSession, target)
    load_rows(store, transactions_to_raw(transactions), batch=batch)


def load_marketplace(feed: DataFrame, target: str) -> None:
    """Upsert marketplace messages into the warehouse in a single commit.

    The feed's products and shipping regions get their own dimension members; customers are shared
    with the shop. The warehouse tracks the latest message for each line, so messages can arrive in
    any batch or order: a correction replaces the line's fact or rejected row, and stale messages
    are ignored.
    """
    store = Store(feed.sparkSession, target)
    store.hold_back()
    accepted, replaced = stage_messages(store, feed)
    superseded = replaced.select(lit(conventions.MARKETPLACE), "event_id").toDF(
        *FACT_SALES.key
    )
    if not superseded.isEmpty():
        store.delete(FACT_SALES, superseded)
        store.delete(REJECTED_ROWS, superseded)
    load_rows(store, messages_to_raw(accepted), conventions.MARKETPLACE)


def load_transaction_history(spark: SparkSession, data_dir: str, target: str) -> None:
    """Load the OLTP table in three batches by ingestion time, then replay the second batch."""
    transactions = read_table(spark, data_dir, "oltp_transactions")
    batches = split_by_arrival(transactions, "ingested_at", OPERATIONAL_CUTS)
    for batch_id in (1, 2, 3, 2):
        append_transactions(batches[batch_id - 1], target, batch=batch_id)


def load_both_channels(spark: SparkSession, data_dir: str, target: str) -> None:
    """Load the shop's invoice lines into the warehouse, then merge in the marketplace feed."""
    load_rows(Store(spark, target), read_table(spark, data_dir, "invoice_lines"))
    load_marketplace(read_table(spark, data_dir, "marketplace_lines"), target)


def marketplace_ledger(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Return all stored marketplace rows with their message identifiers and ``status``.

    Fact rows also include their measures and dimension attributes. Rows carry their own line number
    and revision, so the messages table is joined only if some rows were stored without them.
    """
    store = open_warehouse(spark, warehouse_path)
    star = read_star(spark, warehouse_path)
    is_marketplace = col("source") == conventions.MARKETPLACE
    fact = star[FACT_SALES].filter(is_marketplace).withColumn("status", lit("fact"))
    header_columns = ["invoice_no", "feed_line_no", "feed_revision", "row_id", "status"]
    value_columns = [
        "full_date",
        "stock_code",
        "customer_id",
        "country",
        "ship_region",
        "quantity",
        "unit_price",
        "total_revenue",
        "is_return",
    ]
    loaded = star_lines(
        {**star, FACT_SALES: fact}, columns=[*header_columns, *value_columns]
    )
    rejected = (
        store.read(REJECTED_ROWS, extras=True)
        .filter(is_marketplace)
        .withColumnsRenamed({"invoiceno": "invoice_no", "disposition": "status"})
        .select(header_columns)
    )
    message_key = [*CURRENT_LINES.key, "revision"]
    renames = dict(
        zip(header_columns, [*message_key, "event_id"]), ship_region="region"
    )
    ledger = loaded.unionByName(rejected, allowMissingColumns=True).withColumnsRenamed(
        renames
    )
    headers = fact.select(header_columns).union(rejected)
    if headers.filter("feed_line_no IS NULL OR feed_revision IS NULL").isEmpty():
        return ledger
    messages = store.read(CURRENT_LINES, only=[*message_key, "event_id"])
    return (
        ledger.drop(*message_key)
        .join(messages, "event_id", "left")
        .select(ledger.columns)
    )


def refresh_customers(spark: SparkSession, target: str) -> DataFrame:
    """Recompute each customer's segment, country and first order date from the full fact table.

    Loads never update existing dimension members, so run this periodically to pick up newer and
    late-arriving lines. Surrogate keys are preserved. Returns the updated dimension.
    """
    store = open_warehouse(spark, target)
    star = read_star(spark, target)
    lines = aggregate_star_lines(star, DIM_CUSTOMER, DIM_GEOGRAPHY, DIM_DATE)
    # Row ids are only ordered within a source, so sort all shop lines first.
    sort_key = struct(col("source") != conventions.SHOP, "source", "row_id")
    recomputed = customer_members(lines.withColumn("row_id", sort_key))
    preserved_columns = ("customer_key", "customer_id", *DIM_CUSTOMER.extras)

    def apply_updates(existing: DataFrame) -> DataFrame:
        unmatched = existing.join(recomputed, "customer_id", "left_anti")
        updated = existing.select(*preserved_columns).join(recomputed, "customer_id")
        return updated.unionByName(unmatched, allowMissingColumns=True)

    update_dimension(store, DIM_CUSTOMER, apply_updates)
    return store.read(DIM_CUSTOMER)


def member_usage(star: Star) -> DataFrame:
    """Return the key, first batch and fact row count for each customer, country and product."""

    def count_usage(dimension: str, table: Table) -> DataFrame:
        key = PRIMARY_KEY[table]
        return (
            star[table]
            .join(star[FACT_SALES].groupBy(key).count(), key, "left")
            .selectExpr(
                f"'{dimension}' AS dimension",
                f"{table.key[0]} AS member",
                f"{key} AS surrogate_key",
                "first_batch",
                "nvl(count, 0) AS fact_rows",
            )
        )

    tables = {
        "customer": DIM_CUSTOMER,
        "geography": DIM_GEOGRAPHY,
        "product": DIM_PRODUCT,
    }
    return reduce(
        DataFrame.union, (count_usage(name, table) for name, table in tables.items())
    )


def destinations_by_source(star: Star) -> DataFrame:
    """Return line count, distinct products and net revenue by source, country and region.

    Products are joined and counted as bitmaps, so each shuffled row covers up to 64 products.
    """
    block = id_block("product_key").alias(BLOCK_COLUMN)
    bitmaps = (
        star[DIM_PRODUCT]
        .groupBy(block, "source")
        .agg(id_bits("product_key").alias("held"))
    )
    lines = star[FACT_SALES].select(
        "row_id",
        "geography_key",
        "total_revenue",
        block,
        id_bit("product_key").alias("bit"),
    )
    totals = (
        lookup(
            lines,
            materialize(bitmaps),
            [BLOCK_COLUMN],
            ["row_id"],
            "inner",
            "(held & bit) != 0",
        )
        .groupBy("source", "geography_key", BLOCK_COLUMN)
        .agg(
            count("*").alias("fact_rows"),
            bit_count(bit_or("bit")).alias("products"),
            F.sum("total_revenue").alias("revenue"),
        )
        .groupBy("source", "geography_key")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("products").alias("products"),
            F.sum("revenue").cast("decimal(22,2)").alias("net_revenue"),
        )
    )
    return totals.join(star[DIM_GEOGRAPHY], "geography_key").select(
        "source", "country", "region", "fact_rows", "products", "net_revenue"
    )


@query
def append_warehouse_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the OLTP table in three batches, replay the second, and list the surrogate keys."""
    target = target or new_folder(spark, "warehouse")
    load_transaction_history(spark, data_dir, target)
    return member_usage(read_star(spark, target))


@query
def refresh_dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the OLTP table in two batches, then refresh the customer dimension from all lines."""
    target = target or new_folder(spark, "warehouse")
    transactions = read_table(spark, data_dir, "oltp_transactions")
    for batch in split_by_arrival(transactions, "ingested_at", OPERATIONAL_CUTS[:1]):
        append_transactions(batch, target)
    return refresh_customers(spark, target)


@query
def load_marketplace_source(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the shop data, merge in the marketplace feed, and aggregate both by destination."""
    target = target or new_folder(spark, "warehouse")
    load_both_channels(spark, data_dir, target)
    return destinations_by_source(read_star(spark, target))


@query
def correct_marketplace_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the marketplace feed in batches, applying corrections that replace or retract lines."""
    target = target or new_folder(spark, "warehouse")
    feed = read_table(spark, data_dir, "marketplace_lines")
    batches = split_by_arrival(feed, "received_at", MARKETPLACE_CUTS)
    for batch in [*batches, batches[1]]:
        load_marketplace(batch, target)
    return marketplace_ledger(spark, target)
