"""Resume an interrupted load in a second run and check the result for completeness."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, count_if, expr, lit

from tillstar.operators import dense_ids
from tillstar.operators.joins import lookup_all
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store, Table
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse.loader import load_in_chunks
from tillstar.warehouse.schema import DIMENSIONS, FACT_SALES, PRIMARY_KEY
from tillstar.warehouse.star import Star, read_star


def monthly_completeness(star: Star) -> DataFrame:
    """Return monthly net revenue and counts of fact rows, distinct source rows and orphan rows.

    The fact table is joined only to keys missing from its dimensions (normally none), and keys and
    row ids are compared as bitmaps. This avoids shuffling the fact rows, regardless of dimension
    size.
    """
    fact = star[FACT_SALES]

    def find_orphans(table: Table) -> tuple[DataFrame, list[str]]:
        key = PRIMARY_KEY[table]
        orphans = dense_ids.find_missing_ids(fact, star[table], key)
        return materialize(orphans.withColumn(f"not_in_{table.name}", lit(True))), [key]

    orphans = run_concurrently(
        fact.sparkSession, *(partial(find_orphans, t) for t in DIMENSIONS)
    )
    is_orphan = " OR ".join(
        f"not_in_{t.name} OR {PRIMARY_KEY[t]} IS NULL" for t in DIMENSIONS
    )
    month_exprs = (
        "int(date_key div 10000) AS year",
        "int(date_key div 100 % 100) AS month",
    )
    block_totals = (
        lookup_all(fact, orphans, spread=["sale_id"])
        .groupBy(*map(expr, month_exprs), "source", dense_ids.id_block("row_id"))
        .agg(
            count("*").alias("fact_rows"),
            bit_count(dense_ids.id_bits("row_id")).alias("source_rows"),
            F.sum("total_revenue").alias("net_revenue"),
            count_if(expr(is_orphan)).alias("orphan_rows"),
        )
    )
    return block_totals.groupBy("year", "month").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("source_rows").alias("source_rows"),
        F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        F.sum("orphan_rows").alias("orphan_rows"),
    )


@query
def resume_interrupted_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stop a fact table load halfway, resume it in a second run, and check monthly completeness."""
    target = target or new_folder(spark, "warehouse")
    raw = read_table(spark, data_dir, "invoice_lines")
    if not load_in_chunks(Store(spark, target), raw, chunks=2, stop_after=1):
        load_in_chunks(Store(spark, target), raw, chunks=2)
    return monthly_completeness(read_star(spark, target))
