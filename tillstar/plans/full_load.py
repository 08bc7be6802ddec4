"""Full load of a source into the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillstar.quality import audits, raw_issues
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.sources import workbooks
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store
from tillstar.storage.workspace import new_folder
from tillstar.warehouse.cleaning import normalize_columns, revenue_cents
from tillstar.warehouse.lines import QUARANTINE, REMOVED, is_loadable, to_lines
from tillstar.warehouse.loader import load_rows, summarize_id_blocks
from tillstar.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    REJECTED_ROWS,
)
from tillstar.warehouse.star import read_star, star_lines


def load_with_audits(raw: DataFrame, target: str, replace: bool = False) -> Store:
    """Load raw rows and save the audit results alongside the star schema.

    Row counts and durations per table are logged and recorded in the store's commit.

    Args:
        replace: Rebuild the star schema with new surrogate keys instead of appending to it.
    """
    raw = normalize_columns(raw)
    store = Store(raw.sparkSession, target)
    if replace:
        store.start_over()
    cents = when(is_loadable(), revenue_cents())
    block_stats = summarize_id_blocks(
        raw,
        F.max(cents).alias("most"),
        F.min(cents).alias("least"),
        *raw_issues.funnel_counts(),
    )
    load_rows(store, raw, census=block_stats)
    revenue_extremes, internal_codes = run_concurrently(
        store.spark,
        block_stats.agg(F.max("most"), F.min("least")).first,
        lambda: audits.internal_codes(store.read(DIM_PRODUCT)),
    )
    store.save_results(
        audit_cleaning_funnel=raw_issues.funnel_from_counts(block_stats),
        audit_revenue_extremes=audits.lines_at_extremes(
            to_lines(raw), *revenue_extremes
        ),
        audit_segments=audits.segment_sizes(store.read(DIM_CUSTOMER)),
        audit_internal_codes=internal_codes,
    )
    store.commit()
    return store


def load_workbooks(uploads: DataFrame, target: str) -> Store:
    """Parse workbooks that have not been ingested yet and load their rows in a single commit."""
    store = Store(uploads.sparkSession, target)
    store.hold_back()
    load_rows(store, workbooks.stage_uploads(store, uploads))
    return store


def count_rows_by_table(store: Store) -> DataFrame:
    """Count rows per table. Fact, removed and quarantined rows add up to the input row count."""
    fact_totals = store.read(FACT_SALES).selectExpr(
        f"'{FACT_SALES.name}' AS table_name",
        "count(*) AS row_count",
        "CAST(nvl(sum(total_revenue), 0) AS decimal(22,2)) AS net_revenue",
    )
    rejected = store.read(REJECTED_ROWS)
    other_tables = {
        **{table.name: store.read(table) for table in DIMENSIONS},
        **{
            kind: rejected.filter(rejected.disposition == kind)
            for kind in (REMOVED, QUARANTINE)
        },
    }
    counts = (
        df.selectExpr(f"'{name}'", "count(*)", "NULL")
        for name, df in other_tables.items()
    )
    return reduce(DataFrame.union, counts, fact_totals)


@query
def load_star_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean all invoice lines, build, validate and write the star schema, and return row counts."""
    raw = read_table(spark, data_dir, "invoice_lines")
    return count_rows_by_table(
        load_with_audits(raw, target or new_folder(spark, "warehouse"))
    )


@query
def workbooks_to_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the uploaded workbooks and return the fact rows joined to their dimensions."""
    target = target or new_folder(spark, "warehouse")
    store = load_workbooks(read_table(spark, data_dir, "invoice_workbooks"), target)
    return workbooks.with_sheet_position(
        star_lines(read_star(spark, target)), store
    ).select(
        "workbook_id",
        "sheet_row",
        "invoice_no",
        "full_date",
        "stock_code",
        "description",
        "is_internal",
        "customer_id",
        "segment",
        "country",
        "quantity",
        "total_revenue",
        "is_return",
    )
