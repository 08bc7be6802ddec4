"""Type 2 slowly changing dimension (SCD) of each product's name, category and list price.

Entries may be backdated, so a new entry can split, replace or merge existing versions. The store
therefore keeps the latest entry for every effective date, including those that changed no
attributes, and each batch rebuilds the versions of its stock codes from those entries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.operators.latest import keep_last
from tillstar.operators.ordering import running_sum, with_running_aggregates
from tillstar.registry import query
from tillstar.sources.batches import CATALOG_CUTS, split_by_arrival
from tillstar.sources.tables import validate_schema, read_table
from tillstar.storage.store import Store, Table
from tillstar.storage.workspace import materialize, new_folder

_ATTRIBUTE_COLUMNS = {
    "description": "string",
    "category": "string",
    "list_price": "decimal(10,2)",
}
_ENTRY_COLUMNS = {
    "entry_id": "bigint",
    **_ATTRIBUTE_COLUMNS,
    "valid_from": "timestamp_ntz",
}

CATALOG_ENTRIES = Table(
    "catalog_entries",
    {"stock_code": "string", **_ENTRY_COLUMNS},
    key=("stock_code", "valid_from"),
    clustered=True,
    upserted=True,
)

PRODUCT_HISTORY = Table(
    "product_history",
    {
        "stock_code": "string",
        "version_no": "int",
        **_ENTRY_COLUMNS,
        "valid_to": "timestamp_ntz",
        "is_latest": "boolean",
    },
    key=("stock_code", "version_no"),
    clustered=True,
    upserted=True,
    present_if="entry_id IS NOT NULL",
)


def build_product_history(entries: DataFrame) -> DataFrame:
    """Build product versions from stored entries that are unique per code and ``valid_from``."""
    attributes = f"struct({', '.join(_ATTRIBUTE_COLUMNS)})"
    changes = _with_adjacent_value(entries, attributes, step=-1).filter(
        f"NOT neighbour <=> {attributes}"
    )
    versions = _with_adjacent_value(
        materialize(changes.select(*entries.columns)), "valid_from", step=1
    )
    return versions.selectExpr(
        "*",
        "int(position) AS version_no",
        "neighbour AS valid_to",
        "neighbour IS NULL AS is_latest",
    ).select(*PRODUCT_HISTORY.columns)


def upsert_catalog_entries(entries: DataFrame, target: str) -> None:
    """Upsert a batch of catalog entries and update the product history in one commit.

    The highest ``entry_id`` is kept per stock code and ``valid_from``, so batches may arrive in
    any order and replays are idempotent. Only changed versions are written.
    """
    store = Store(entries.sparkSession, target)
    key = list(CATALOG_ENTRIES.key)
    entries = validate_schema(entries, CATALOG_ENTRIES.columns, "catalog entries")
    incoming = materialize(
        keep_last(entries.select(*CATALOG_ENTRIES.columns), key, ["entry_id"])
    )
    existing_entries = store.read_matching(CATALOG_ENTRIES, incoming.select(key))
    joined = incoming.join(
        existing_entries.selectExpr(*key, "entry_id AS rival"), key, "left"
    )
    upserts = materialize(joined.filter("rival IS NULL OR entry_id > rival"))
    if upserts.isEmpty():
        return
    store.append(CATALOG_ENTRIES, upserts)

    codes = materialize(upserts.select("stock_code").distinct())
    new_history = build_product_history(
        materialize(store.read_matching(CATALOG_ENTRIES, codes))
    )
    existing_history = store.read_matching(PRODUCT_HISTORY, codes).selectExpr(
        *PRODUCT_HISTORY.key, "entry_id AS stored_entry", "valid_to AS stored_end"
    )
    # A version that no longer exists gets a null `entry_id` from this join, making it a tombstone.
    changes = new_history.join(existing_history, [*PRODUCT_HISTORY.key], "full").filter(
        "NOT (entry_id <=> stored_entry AND valid_to <=> stored_end)"
    )
    store.append(PRODUCT_HISTORY, materialize(changes))
    for table in (CATALOG_ENTRIES, PRODUCT_HISTORY):
        store.compact(table)
    store.commit()


def _with_adjacent_value(entries: DataFrame, value_expr: str, step: int) -> DataFrame:
    """Add ``position`` (row number per code) and ``neighbour`` (the value ``step`` rows away).

    A self-join on the row number emulates ``lag`` and ``lead`` without sending all rows of a
    skewed stock code to a single task.
    """
    numbered = materialize(
        with_running_aggregates(
            entries, ["stock_code"], ["valid_from"], position=running_sum(lit(1))
        )
    )
    shifted = numbered.selectExpr(
        "stock_code", f"position - {step} AS position", f"{value_expr} AS neighbour"
    )
    return numbered.join(shifted, ["stock_code", "position"], "left")


@query
def maintain_product_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build each product's version history incrementally from three batches of catalog entries."""
    target = target or new_folder(spark, "product-history")
    catalog = read_table(spark, data_dir, "product_catalog")
    for batch in split_by_arrival(catalog, "published_at", CATALOG_CUTS):
        upsert_catalog_entries(batch, target)
    return Store(spark, target).read(PRODUCT_HISTORY)
