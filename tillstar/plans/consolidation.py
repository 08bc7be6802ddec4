"""Consolidate the overlapping spreadsheet history and OLTP table into one star schema.

A plain union would double-count most recent invoices. The OLTP table is more reliable, so an
invoice with any line in that table is loaded exclusively from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, monotonically_increasing_id

from tillstar import conventions
from tillstar.operators import dense_ids
from tillstar.operators.joins import fits_broadcast, null_safe_join
from tillstar.operators.parcels import lookup_unique
from tillstar.registry import query
from tillstar.sources.operational import transactions_to_raw
from tillstar.sources.tables import RAW_COLUMNS, read_table
from tillstar.storage.store import Store
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse import cleaning
from tillstar.warehouse.lines import is_loadable
from tillstar.warehouse.loader import load_rows
from tillstar.warehouse.schema import REJECTED_ROWS
from tillstar.warehouse.star import read_star, star_lines

SUPERSEDED = "superseded"


def consolidate(sheet_rows: DataFrame, transactions: DataFrame, target: str) -> Store:
    """Rebuild the star schema under ``target`` from both sources in a single commit.

    Fact and rejected rows keep their ``origin`` and ``origin_id``. Spreadsheet lines whose invoice
    is loaded from the OLTP table are written to the rejected rows as superseded.
    """
    sheet = _with_origin(sheet_rows, "sheet")
    oltp = _with_origin(transactions_to_raw(transactions), "oltp")
    oltp_invoices = materialize(
        oltp.filter(is_loadable()).select("invoiceno").distinct()
    )
    combined = _flag_superseded(sheet, oltp_invoices).unionByName(
        oltp, allowMissingColumns=True
    )
    # Assign new row ids, since ids from the two sources may collide.
    rows = materialize(combined.withColumn("row_id", monotonically_increasing_id()))
    is_superseded = (col("taken") & is_loadable()).eqNullSafe(True)

    store = Store(rows.sparkSession, target)
    store.start_over()
    store.hold_back()
    labels = {
        "source": conventions.SHOP,
        "disposition": SUPERSEDED,
        "reason": "invoice_in_oltp",
    }
    superseded = rows.filter(is_superseded).withColumns(
        {k: lit(v) for k, v in labels.items()}
    )
    store.append(REJECTED_ROWS, superseded)
    load_rows(store, rows.filter(~is_superseded))
    return store


def _flag_superseded(sheet: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add a ``taken`` flag that is true for rows matching ``invoices`` and null otherwise.

    If ``invoices`` is too large to broadcast, only the id blocks containing a match are shuffled.
    """

    def flag_matches(df: DataFrame) -> DataFrame:
        flags = invoices.withColumn("taken", lit(True))
        return lookup_unique(df, [(flags, ["invoiceno"])], "row_id")

    if fits_broadcast(invoices):
        return flag_matches(sheet)
    with_block = sheet.withColumn(dense_ids.BLOCK_COLUMN, dense_ids.id_block("row_id"))
    invoice_blocks = with_block.select("invoiceno", dense_ids.BLOCK_COLUMN).distinct()
    matches = invoice_blocks.join(invoices.hint("merge"), "invoiceno", "left_semi")
    matched_blocks = materialize(matches.select(dense_ids.BLOCK_COLUMN).distinct())
    if not fits_broadcast(matched_blocks):
        return flag_matches(sheet)
    candidates, unmatched = (
        null_safe_join(
            with_block, broadcast(matched_blocks), [dense_ids.BLOCK_COLUMN], how
        ).drop(dense_ids.BLOCK_COLUMN)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(flag_matches(candidates), allowMissingColumns=True)


def _with_origin(raw: DataFrame, origin: str) -> DataFrame:
    raw = cleaning.normalize_columns(raw).select(*RAW_COLUMNS)
    return raw.withColumns(
        {
            "customerid": cleaning.customer_id(raw),
            "origin": lit(origin),
            "origin_id": raw.row_id,
        }
    )


@query
def consolidate_shop_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the spreadsheet history and the OLTP table, deduplicating invoices across them."""
    target = target or new_folder(spark, "warehouse")
    tables = (
        read_table(spark, data_dir, name)
        for name in ("invoice_lines", "oltp_transactions")
    )
    consolidate(*tables, target)
    columns = (
        "origin",
        "origin_id",
        "invoice_no",
        "full_date",
        "stock_code",
        "customer_id",
        "segment",
        "country",
        "quantity",
        "total_revenue",
        "is_return",
    )
    return star_lines(read_star(spark, target), columns=columns)
