"""Build and read the star schema: the sales fact table and its four dimensions."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillstar.errors import WarehouseNotReady
from tillstar.functions import dates, money
from tillstar.operators import dense_ids
from tillstar.operators.joins import lookup
from tillstar.operators.parcels import lookup_unique
from tillstar.registry import query
from tillstar.storage.store import Store, Table
from tillstar.storage.workspace import materialize
from tillstar.warehouse.dimensions import build_dimensions
from tillstar.warehouse.lines import read_shop_lines
from tillstar.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIMENSIONS,
    EXCLUDED_LINES,
    FACT_SALES,
    PRIMARY_KEY,
    STAR_TABLES,
)

Star = Mapping[Table, DataFrame]

# Warehouse state keys. The first is set by every load; the second is present only while a load
# is in progress.
LAST_SALE_ID = "last_sale_id"
UNFINISHED_LOAD = "unfinished_load"

# The attributes that each dimension adds to a denormalized line.
_LINE_COLUMNS = {
    DIM_DATE: ("full_date",),
    DIM_GEOGRAPHY: ("country", "ship_region"),
    DIM_PRODUCT: ("stock_code", "description", "category", "is_internal"),
    DIM_CUSTOMER: ("customer_id", "segment"),
}


def fact_rows(
    lines: DataFrame, dimensions: Star, id_index: DataFrame, last_sale_id: int = 0
) -> DataFrame:
    """Build one fact row per line, assigning ``sale_id`` in ``row_id`` order.

    Args:
        lines: Lines from a single source.
        dimensions: Dimensions containing at least the members that the lines reference.
        id_index: The lines' ``dense_ids.build_rank_index``, used to number them without a sort.
        last_sale_id: The id after which numbering starts.
    """
    lookups = [
        (dimensions[table].select(*table.key, PRIMARY_KEY[table]), table.key)
        for table in (DIM_GEOGRAPHY, DIM_PRODUCT, DIM_CUSTOMER)
    ]
    lookups.append((id_index, [dense_ids.BLOCK_COLUMN]))
    prepared = lines.withColumns(
        {
            dense_ids.BLOCK_COLUMN: dense_ids.id_block("row_id"),
            "date_key": dates.date_key(col("full_date")),
            "unit_price": money.to_stored_price(col("price")),
            "total_revenue": money.from_cents(col("revenue_cents"), precision=12),
        }
    )
    columns = {
        *FACT_SALES.file_columns,
        *(name for _, join_keys in lookups for name in join_keys),
    }
    joined = lookup_unique(
        _select_existing_columns(prepared, columns),
        lookups,
        "row_id",
        dense_ids.id_count(id_index),
    )
    return joined.withColumns(
        {
            "sale_id": dense_ids.id_rank("row_id") + last_sale_id,
            "loaded_at": lit(datetime.now(timezone.utc)),
        }
    ).select(*FACT_SALES.columns, *FACT_SALES.extras)


def build_star(lines: DataFrame) -> Star:
    """Build a star schema from one source's lines without saving it. The fact table stays lazy."""
    id_index = dense_ids.build_rank_index(lines, "row_id")
    members = build_dimensions(lines, line_count=dense_ids.id_count(id_index))
    dimensions = {table: members[table].needed for table in DIMENSIONS}
    return {**dimensions, FACT_SALES: fact_rows(lines, dimensions, id_index)}


def open_warehouse(spark: SparkSession, path: str) -> Store:
    """Open a warehouse's store, raising ``WarehouseNotReady`` unless it is fully loaded."""
    store = Store(spark, path)
    if LAST_SALE_ID not in store.state:
        raise WarehouseNotReady(f"Nothing has been loaded into {path}")
    if UNFINISHED_LOAD in store.state:
        raise WarehouseNotReady(
            f"A load into {path} is unfinished; run it again to complete it"
        )
    return store


def read_star(spark: SparkSession, path: str, without_reversals: bool = False) -> Star:
    """Read a consistent snapshot of all five star schema tables as of one completed load.

    Args:
        without_reversals: Filter the warehouse's ``excluded_lines`` out of the fact table.
    """
    store = open_warehouse(spark, path)
    star = {table: store.read(table, extras=True) for table in STAR_TABLES}
    if without_reversals:
        if not store.folders(EXCLUDED_LINES):
            raise WarehouseNotReady(f"The reversals in {path} have not been flagged")
        excluded = store.read(EXCLUDED_LINES).select(*FACT_SALES.key)
        star[FACT_SALES] = lookup(
            star[FACT_SALES], excluded, FACT_SALES.key, ["row_id"], "left_anti"
        )
    return star


def star_lines(
    star: Star, *dim_tables: Table, columns: Sequence[str] = ()
) -> DataFrame:
    """Denormalize the fact table into lines, so that analyses can also run on a stored star.

    Pass only the dimensions that an analysis reads, since each adds a join; the default is all.
    The star schema stores dates rather than timestamps and rounds prices to cents, and a line's
    description comes from the product dimension.

    Args:
        columns: Return only these columns, to avoid shuffling others if a dimension is large.
    """
    fact = star[FACT_SALES].withColumn("line_count", lit(1))
    return _join_dimensions(star, fact, dim_tables or DIMENSIONS, columns)


def aggregate_star_lines(
    star: Star, *dim_tables: Table, per_invoice: bool = False
) -> DataFrame:
    """Denormalize like :func:`star_lines`, but pre-aggregate lines by the given dimensions.

    The fact table is aggregated on its integer keys before any join, and the result is
    materialized. Use it for analyses that need totals rather than individual lines.
    """
    keys = [PRIMARY_KEY[table] for table in dim_tables] + (
        ["invoice_no"] if per_invoice else []
    )
    # Also group by the sign of the quantity, so that sums of absolute units stay correct.
    groups = star[FACT_SALES].groupBy(
        *keys, "source", "is_return", expr("quantity < 0 AS minus")
    )
    totals = groups.agg(
        count("*").alias("line_count"),
        F.min("row_id").alias("row_id"),
        F.sum("quantity").alias("quantity"),
        F.max("unit_price").alias("unit_price"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return materialize(
        _join_dimensions(star, materialize(totals.drop("minus")), dim_tables)
    )


def _join_dimensions(
    star: Star,
    fact: DataFrame,
    dim_tables: Sequence[Table],
    columns: Sequence[str] = (),
) -> DataFrame:
    join_keys = [PRIMARY_KEY[table] for table in dim_tables]

    def prune_columns(df: DataFrame) -> DataFrame:
        return (
            _select_existing_columns(df, {"row_id", *join_keys, *columns})
            if columns
            else df
        )

    lookups = [
        (prune_columns(star[table].select(key, *_LINE_COLUMNS[table])), [key])
        for table, key in zip(dim_tables, join_keys)
    ]
    amounts = {
        "price": col("unit_price").cast("double"),
        "revenue_cents": money.to_cents(col("total_revenue")),
    }
    lines = lookup_unique(prune_columns(fact.withColumns(amounts)), lookups, "row_id")
    return lines.select(*columns) if columns else lines


def _select_existing_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    return df.select(*(name for name in df.columns if name in names))


@query
def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice line with its four dimension keys, in warehouse data types."""
    return build_star(read_shop_lines(spark, data_dir))[FACT_SALES].select(
        *FACT_SALES.columns
    )
