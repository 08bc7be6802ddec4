"""Ingestion of raw invoice lines from the shop's operational (OLTP) table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.registry import query
from tillstar.sources.tables import (
    SCHEMAS,
    TEXT_RAW_COLUMNS,
    validate_schema,
    read_table,
)
from tillstar.storage.jdbc import Database
from tillstar.storage.store import Store, Table
from tillstar.storage.workspace import new_folder

EXTRACTED_ROWS = Table("extracted_rows", TEXT_RAW_COLUMNS)

_LAST_ID = "last_extracted_id"


def read_transactions(database: Database, table: str = "transactions") -> DataFrame:
    """Read the operational table over JDBC in parallel, partitioned by ``id`` range."""
    return validate_schema(
        database.read(table, "id"), SCHEMAS["oltp_transactions"], table
    )


def transactions_to_raw(transactions: DataFrame) -> DataFrame:
    """Map operational rows to the raw schema without cleaning. Customer ids remain strings."""
    return validate_schema(
        transactions, SCHEMAS["oltp_transactions"], "transactions"
    ).selectExpr(
        "id AS row_id",
        "invoice_no AS invoiceno",
        "stock_code AS stockcode",
        "description",
        "quantity",
        "invoice_date AS invoicedate",
        "double(unit_price) AS unitprice",
        "customer_id AS customerid",
        "country",
    )


def extract_new_rows(store: Store, transactions: DataFrame) -> None:
    """Append the rows above the high-water mark, the highest id extracted so far.

    The high-water mark is committed with the rows, so a failed run neither skips nor duplicates
    any. The id filter is pushed down to the source, whether Parquet or a database.
    """
    raw = transactions_to_raw(transactions)
    if _LAST_ID in store.state:
        raw = raw.filter(col("row_id") > store.state[_LAST_ID])
    last_id = store.append(EXTRACTED_ROWS, raw).rows.agg(F.max("row_id")).first()[0]
    if last_id is not None:
        store.state[_LAST_ID] = last_id
    store.commit()


@query
def ingest_oltp_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract the operational table as of the end of October 2011, then the rest incrementally."""
    target = target or new_folder(spark, "extract")
    transactions = read_table(spark, data_dir, "oltp_transactions")
    initial_batch = transactions.filter("ingested_at < TIMESTAMP_NTZ'2011-11-01'")
    initial_max_id = initial_batch.agg(F.max("id")).first()[0]
    if initial_max_id is not None:
        extract_new_rows(
            Store(spark, target), transactions.filter(col("id") <= initial_max_id)
        )
    extract_new_rows(Store(spark, target), transactions)
    return Store(spark, target).read(EXTRACTED_ROWS)
