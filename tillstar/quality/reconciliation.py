"""Reconcile spreadsheet rows with the operational table, which records the same transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.registry import query
from tillstar.sources.operational import transactions_to_raw
from tillstar.sources.tables import read_table

# The first day that the operational table covers.
OPERATIONAL_START = date(2011, 8, 1)

_STATUS = """
    CASE WHEN oltp_rows = 0 THEN 'only_sheet'
         WHEN sheet_rows = 0 THEN 'only_oltp'
         WHEN sheet_units != oltp_units THEN 'units_differ'
         WHEN sheet_rows != oltp_rows THEN 'rows_differ' END"""


def find_mismatches(sheet_df: DataFrame, oltp_df: DataFrame, since: date) -> DataFrame:
    """Return the invoice items whose row count or units differ between two raw tables.

    Uses a union and a single aggregation instead of two aggregations and a full outer join.
    """
    columns = [
        "invoiceno AS invoice_no",
        "stockcode AS stock_code",
        "nvl(quantity, 0) AS units",
    ]
    combined = sheet_df.selectExpr(*columns, "invoicedate", "true AS in_sheet").union(
        oltp_df.selectExpr(*columns, "invoicedate", "false")
    )
    totals = (
        combined.filter(col("invoicedate") >= timestamp_ntz_literal(since))
        .filter("invoice_no IS NOT NULL AND stock_code IS NOT NULL")
        .groupBy("invoice_no", "stock_code")
        .agg(
            expr("count_if(in_sheet) AS sheet_rows"),
            expr("count_if(NOT in_sheet) AS oltp_rows"),
            expr("sum(if(in_sheet, units, 0)) AS sheet_units"),
            expr("sum(if(in_sheet, 0, units)) AS oltp_units"),
        )
    )
    return totals.withColumn("status", expr(_STATUS)).filter("status IS NOT NULL")


@query
def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoice items that differ between the spreadsheet and the operational table."""
    return find_mismatches(
        read_table(spark, data_dir, "invoice_lines"),
        transactions_to_raw(read_table(spark, data_dir, "oltp_transactions")),
        since=OPERATIONAL_START,
    )
