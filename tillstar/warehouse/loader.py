"""Load raw rows into a persisted star schema.

Initial loads, incremental batches, additional sources and streams share one procedure: lines that
are already loaded are skipped, existing dimension members keep their keys and attributes, and new
members get the next surrogate keys. Loads are therefore idempotent.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, percentile_approx, when

from tillstar import conventions
from tillstar.errors import IntegrityError, WarehouseNotReady
from tillstar.operators import dense_ids
from tillstar.operators.joins import lookup
from tillstar.operators.skew import bounded_scans
from tillstar.session import run_concurrently
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store, Table
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse.cleaning import normalize_columns
from tillstar.warehouse.dimensions import Members, build_dimensions
from tillstar.warehouse.lines import is_loadable, rejected_rows, row_digest, to_lines
from tillstar.warehouse.schema import DIMENSIONS, FACT_SALES, REJECTED_ROWS
from tillstar.warehouse.star import (
    LAST_SALE_ID,
    UNFINISHED_LOAD,
    Star,
    fact_rows,
    read_star,
)
from tillstar.warehouse.validation import validate

# Each task sorts the fact rows it writes. It processes this multiple of the usual row count, which
# still fits in memory and produces reasonably sized files.
_WRITE_PARTITIONS = 4


def summarize_id_blocks(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate raw rows into materialized blocks of consecutive ids in a single scan.

    Each block has its ``first_id`` and ``last_id``, an ``id_bits`` bitmap of its loadable lines,
    and any extra aggregates that the caller wants from the same scan.
    """
    line_bit = when(is_loadable(), dense_ids.id_bit("row_id"))
    blocks = raw.groupBy(
        dense_ids.id_block("row_id").alias(dense_ids.BLOCK_COLUMN)
    ).agg(
        F.min("row_id").alias("first_id"),
        F.max("row_id").alias("last_id"),
        bit_or(line_bit).alias("id_bits"),
        *extra_aggs,
    )
    return materialize(blocks)


def load_rows(
    store: Store,
    raw: DataFrame,
    source: str = conventions.SHOP,
    batch: int | None = None,
    census: DataFrame | None = None,
) -> None:
    """Clean raw rows and load them into the star schema in one atomic commit.

    New dimension members, rejected rows and fact rows are staged outside the table directories and
    validated there. Only then are the dimensions published, followed by the fact table. ``row_id``
    must be unique within its ``source`` across all batches; reusing an id for a different row
    raises an error.

    Args:
        batch: The caller's batch number, recorded as ``first_batch`` on new members.
        census: The result of :func:`summarize_id_blocks` for these rows, if already computed.
    """
    if UNFINISHED_LOAD in store.state:
        raise WarehouseNotReady(f"Finish the interrupted load into {store.root} first")
    store.state.setdefault(LAST_SALE_ID, 0)
    if staged := _stage_new_rows(store, normalize_columns(raw), source, batch, census):
        validate(staged)
    store.commit()


def get_or_load_star(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> Star:
    """Read the star schema at ``warehouse`` if given, or load a new one from the shop's lines."""
    if warehouse is None:
        warehouse = new_folder(spark, "warehouse")
        load_rows(Store(spark, warehouse), read_table(spark, data_dir, "invoice_lines"))
    return read_star(spark, warehouse)


def load_in_chunks(
    store: Store,
    raw: DataFrame,
    chunks: int,
    source: str = conventions.SHOP,
    stop_after: int | None = None,
) -> bool:
    """Load like :func:`load_rows`, but commit after the dimensions and after each fact chunk.

    A long-running load then loses at most one chunk on failure. Call this again with the same
    input to resume; the warehouse is marked unfinished until the load completes. Chunks are
    ``row_id`` ranges with roughly equal line counts, so surrogate keys match those of an
    uninterrupted load.

    Args:
        stop_after: Maximum chunks to write in this call, for example to fit a maintenance window.

    Returns:
        Whether the load is finished.
    """
    if chunks < 1:
        raise ValueError("chunks must be at least 1")
    raw = normalize_columns(raw)
    fingerprint = {"source": source, **_compute_fingerprint(raw)}
    if UNFINISHED_LOAD not in store.state:
        # Fail on invalid input now, before the warehouse is marked unfinished.
        new_rows = _drop_already_loaded_rows(store, raw, source)
        if new_rows is None:
            return True
        store.hold_back()
        lines = to_lines(new_rows, source)
        members = _stage_dimensions(store, lines, line_count=fingerprint["row_count"])
        validate(
            {
                **_get_referenced_dimensions(members),
                FACT_SALES: store.read(FACT_SALES).limit(0),
            }
        )
        store.state[UNFINISHED_LOAD] = {
            "input": fingerprint,
            "after_sale_id": store.state.setdefault(LAST_SALE_ID, 0),
            "chunks_left": _split_id_ranges(new_rows.filter(is_loadable()), chunks),
        }
        store.commit()
    progress = store.state[UNFINISHED_LOAD]
    if progress["input"] != fingerprint:
        raise WarehouseNotReady(
            f"The interrupted load had other input: {progress['input']}"
        )

    for first_id, last_id in progress["chunks_left"][:stop_after]:
        chunk = raw.filter(col("row_id").between(first_id, last_id))
        dimensions = {table: store.read(table, extras=True) for table in DIMENSIONS}
        staged = _stage_new_rows(store, chunk, source, dimensions=dimensions)
        del progress["chunks_left"][0]
        if not progress["chunks_left"]:
            # Validate the entire load before the final commit, not just the last chunk.
            first_sale_id = store.state.pop(UNFINISHED_LOAD)["after_sale_id"] + 1
            fact = store.read(FACT_SALES).filter(col("sale_id") >= first_sale_id)
            staged = {**dimensions, FACT_SALES: fact}
        if staged:
            validate(staged)
        store.commit()
    return UNFINISHED_LOAD not in store.state


def _stage_new_rows(
    store: Store,
    raw: DataFrame,
    source: str,
    batch: int | None = None,
    census: DataFrame | None = None,
    dimensions: Star | None = None,
) -> Star | None:
    """Stage rows not yet loaded or rejected; return their star schema, or None if there are none.

    A typical batch is entirely above the ``row_id`` high-water mark, so it does not need to be
    deduplicated against existing rows.

    Args:
        dimensions: The existing dimensions, if known to contain every member these rows reference.
    """
    census = summarize_id_blocks(raw) if census is None else census
    first_id, last_id, line_count = census.selectExpr(
        "min(first_id)", "max(last_id)", "nvl(sum(bit_count(id_bits)), 0)"
    ).first()
    if first_id is None:
        return None
    max_row_ids = store.state.setdefault("highest_row_ids", {})
    high_water_mark = max_row_ids.get(source, first_id - 1)
    max_row_ids[source] = max(high_water_mark, last_id)
    new_rows = (
        raw
        if first_id > high_water_mark
        else _drop_already_loaded_rows(store, raw, source)
    )
    if new_rows is None:
        return None
    blocks = (census if new_rows is raw else summarize_id_blocks(new_rows)).filter(
        "id_bits IS NOT NULL"
    )

    store.hold_back()
    lines = to_lines(new_rows, source)
    id_index, referenced_dims, _ = run_concurrently(
        store.spark,
        partial(
            dense_ids.index_blocks, blocks.select(dense_ids.BLOCK_COLUMN, "id_bits")
        ),
        lambda: dimensions
        or _get_referenced_dimensions(
            _stage_dimensions(store, lines, batch, line_count)
        ),
        lambda: store.append(REJECTED_ROWS, rejected_rows(new_rows, source)),
    )
    fact = fact_rows(lines, referenced_dims, id_index, store.state[LAST_SALE_ID])
    with bounded_scans(store.spark, line_count // _WRITE_PARTITIONS):
        written = store.append(FACT_SALES, fact)
    store.state[LAST_SALE_ID] += written.row_count
    return {**referenced_dims, FACT_SALES: written.rows}


def _drop_already_loaded_rows(
    store: Store, raw: DataFrame, source: str
) -> DataFrame | None:
    """Drop rows whose id is already stored, after verifying that their digests match."""
    keys = raw.select(lit(source).alias("source"), "row_id")
    loaded, rejected = run_concurrently(
        store.spark,
        *(partial(store.read_matching, t, keys) for t in (FACT_SALES, REJECTED_ROWS)),
    )
    existing = loaded.select("row_id", "digest").union(
        rejected.select("row_id", "digest")
    )
    if existing.isEmpty():
        return raw
    incoming = raw.select("row_id", row_digest())
    joined = incoming.join(existing.toDF("row_id", "stored"), "row_id", "left")
    new_or_changed = materialize(joined.filter("NOT digest <=> stored"))
    count, reused_id = new_or_changed.selectExpr(
        "count(*)", "min(row_id) FILTER (WHERE stored IS NOT NULL)"
    ).first()
    if reused_id is not None:
        raise IntegrityError(
            f"Source {source} already has a different row with id {reused_id}"
        )
    if not count:
        return None
    return materialize(
        lookup(
            raw, new_or_changed.select("row_id"), ["row_id"], ["row_id"], "left_semi"
        )
    )


def _stage_dimensions(
    store: Store, lines: DataFrame, batch: int | None = None, line_count: int = 0
) -> dict[Table, Members]:
    """Stage the dimension members referenced by ``lines`` that do not exist yet."""
    existing = {
        table: store.read(table, extras=True)
        for table in DIMENSIONS
        if store.folders(table)
    }
    members = build_dimensions(lines, existing, line_count)

    def append_new_members(table: Table) -> None:
        if table not in existing or not members[table].new.isEmpty():
            store.append(
                table, members[table].new.withColumn("first_batch", lit(batch))
            )

    run_concurrently(
        store.spark, *(partial(append_new_members, table) for table in DIMENSIONS)
    )
    return members


def _get_referenced_dimensions(members: Mapping[Table, Members]) -> Star:
    return {table: members[table].needed for table in DIMENSIONS}


def _compute_fingerprint(raw: DataFrame) -> dict[str, int | None]:
    summary = raw.selectExpr(
        "count(*) AS row_count", "bit_xor(xxhash64(*)) AS checksum"
    )
    return summary.first().asDict()


def _split_id_ranges(lines: DataFrame, count: int) -> list[list[int]]:
    """Split the full id space into up to ``count`` inclusive ranges with similar line counts."""
    quantiles = [i / count for i in range(1, count + 1)]
    *upper_bounds, last_id = lines.agg(percentile_approx("row_id", quantiles)).first()[
        0
    ] or [None]
    starts = [
        -(2**63),
        *sorted({bound + 1 for bound in upper_bounds if bound != last_id}),
        2**63,
    ]
    return [[start, next_start - 1] for start, next_start in zip(starts, starts[1:])]
