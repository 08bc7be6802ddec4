"""Join a large input to several large lookup tables with at most one compressed shuffle of its rows.

A regular shuffle join moves every row once per table, row by row, and leaves the rows in an order
that Parquet compresses poorly. Here rows are partitioned in runs of consecutive ids and shuffled
as compressed Parquet blobs ("parcels"). Each task's distinct keys are joined to the tables, and the
matches are sent back to that task. A key occurs once per task in those joins, so none can be hot.
If the compressed tables are small enough to broadcast, the rows are not shuffled at all.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.types import is_decimal, is_integer, is_string, is_timestamp
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.operators.joins import fits_broadcast, null_safe_join
from tillstar.operators.skew import task_count
from tillstar.session import run_concurrently
from tillstar.storage.workspace import materialize

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KeyedTable = tuple[DataFrame, Sequence[str]]

_TASK = "_task"
_PACKED_SCHEMA = f"{_TASK} int, parcel binary"

# Ids that differ only in this many low-order bits go to the same partition.
_RUN_BITS = 12

# Rows are buffered up to this size before they are split into Parquet blobs.
_BUFFER_BYTES = 16 * 2**20

# Maximum in-memory size of a decompressed broadcast table, as a multiple of the broadcast limit.
_MAX_UNPACKING = 8

# A deduplication task buffers about this much input, plus as much again for the rows it retains.
_FOLD_BYTES = 64 * 2**20

# A deduplication task can process this many times the rows of a task that holds them all in memory.
_FOLD_SHARES = 8


def lookup_unique(
    rows: DataFrame,
    tables: Sequence[KeyedTable],
    id_column: str,
    row_count: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to tables that have at most one row per key. Null keys match each other.

    Tables whose measured size is small enough are broadcast, as are the rest if each fits once
    compressed. Otherwise they share a single shuffle of the rows. Spark cannot prune columns
    inside a Parquet blob, so pass only the columns that are needed.

    Args:
        tables: Pairs of a table and its join keys, which have the same names and types in ``rows``.
        id_column: An integer column to partition by, in which no value is frequent.
        row_count: The number of rows, if known, to avoid counting them.
    """
    spark = rows.sparkSession
    broadcastable = run_concurrently(
        spark, *(partial(fits_broadcast, table) for table, _ in tables)
    )
    columns = [
        *rows.columns,
        *(name for table, on in tables for name in table.drop(*on).columns),
    ]
    if large_tables := [
        entry for entry, fits in zip(tables, broadcastable) if not fits
    ]:
        if packed := _pack_for_broadcast(large_tables):
            rows = _broadcast_join(rows, large_tables, packed)
        else:
            num_tasks = task_count(
                spark, rows.count() if row_count is None else row_count
            )
            task_id = pmod(
                xxhash64(shiftright(id_column, _RUN_BITS)), lit(num_tasks)
            ).cast("int")
            rows = _shuffle_join(
                rows.withColumn(_TASK, task_id), large_tables, num_tasks
            )
    for (table, on), fits in zip(tables, broadcastable):
        if fits:
            rows = null_safe_join(rows, broadcast(table), on, "left")
    return rows.select(*columns)


def shortlist(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    row_count: int,
) -> DataFrame:
    """Partially deduplicate ahead of a final aggregate, always keeping the first row per key.

    An aggregate alone shuffles a full row per key per task. Here those rows are shuffled as
    Parquet blobs. Duplicates remain only when a task has more keys than fit in its buffer.

    Args:
        order: Pairs of a column and ``ascending`` or ``descending``. Nulls sort last.
    """

    def keep_first_per_key(table: pa.Table) -> pa.Table:
        sorted_indices = pc.sort_indices(table, order)
        indexed_keys = (
            table.select(keys)
            .take(sorted_indices)
            .append_column("_row", sorted_indices)
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "first")]
        )
        return table.take(first_indices["_row_first"])

    def deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        deduplicated = []
        for table in _buffer_batches(batches, _FOLD_BYTES):
            deduplicated = [
                keep_first_per_key(
                    pa.concat_tables([*deduplicated, table]).combine_chunks()
                )
            ]
            if deduplicated[0].nbytes >= _FOLD_BYTES:
                yield deduplicated.pop()
        yield from deduplicated

    def deduplicate_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_split_by_task(table, keys) for table in deduplicate_batches(batches))

    def unpack_and_deduplicate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            _unpack(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        )
        for table in deduplicate_batches(
            batch for chunk in chunks for batch in chunk.to_batches()
        ):
            yield from table.drop_columns(_TASK).to_batches()

    num_tasks = task_count(rows.sparkSession, row_count // _FOLD_SHARES)
    task_id = pmod(xxhash64(*keys), lit(num_tasks)).cast("int")
    packed = rows.withColumn(_TASK, task_id).mapInArrow(
        deduplicate_and_pack, _PACKED_SCHEMA
    )
    return packed.repartitionById(num_tasks, _TASK).mapInArrow(
        unpack_and_deduplicate, rows.schema.toNullable()
    )


def _pack_for_broadcast(tables: Sequence[KeyedTable]) -> list[pa.Table] | None:
    """Serialize each table to Parquet blobs, or return None if any is too large to broadcast."""
    spark = tables[0][0].sparkSession

    def all_fit_broadcast(dfs: Iterable[DataFrame], shrunk_by: int = 1) -> bool:
        return all(
            run_concurrently(
                spark, *(partial(fits_broadcast, df, shrunk_by) for df in dfs)
            )
        )

    def pack(table: DataFrame, on: Sequence[str]) -> DataFrame:
        return materialize(_pack_dataframe(table.withColumn(_TASK, lit(0)), on))

    if not all_fit_broadcast((table for table, _ in tables), _MAX_UNPACKING):
        return None
    packed = run_concurrently(spark, *(partial(pack, *entry) for entry in tables))
    return [blobs.toArrow() for blobs in packed] if all_fit_broadcast(packed) else None


def _broadcast_join(
    rows: DataFrame, tables: Sequence[KeyedTable], packed: Sequence[pa.Table]
) -> DataFrame:
    broadcast_tables = rows.sparkSession.sparkContext.broadcast(packed)
    join_keys = [list(on) for _, on in tables]

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = [
            _unpack(blobs).drop_columns(_TASK).combine_chunks()
            for blobs in broadcast_tables.value
        ]
        # The tables are rehashed for each buffer of rows, so the buffer should be at least their size.
        buffer_bytes = _BUFFER_BYTES + sum(table.nbytes for table in unpacked)
        for result in _buffer_batches(batches, buffer_bytes):
            for table, on in zip(unpacked, join_keys):
                result = _append_matched_columns(result, table, on)
            yield from result.to_batches()

    return rows.mapInArrow(join_partition, _joined_schema(rows, tables))


def _shuffle_join(
    rows: DataFrame, tables: Sequence[KeyedTable], num_tasks: int
) -> DataFrame:
    rows_by_task = (
        _pack_dataframe(rows).repartitionById(num_tasks, _TASK).groupBy(_TASK)
    )

    def find_matches(
        table_index: int, table: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        key_columns = [_TASK, *on]

        def get_distinct_keys(blobs: pa.Table) -> pa.Table:
            return (
                _unpack(blobs, key_columns)
                .group_by(key_columns, use_threads=False)
                .aggregate([])
            )

        task_keys = rows_by_task.applyInArrow(
            get_distinct_keys, rows.select(key_columns).schema.toNullable()
        )
        matches = null_safe_join(task_keys, table.hint("merge"), on, "inner")
        return _pack_dataframe(matches, on).withColumn("table", lit(table_index))

    table_specs = [(to_arrow_schema(table.schema), list(on)) for table, on in tables]

    def join_partition(packed_rows: pa.Table, packed_matches: pa.Table) -> pa.Table:
        result = _unpack(packed_rows).drop_columns(_TASK)
        for table_index, (schema, on) in enumerate(table_specs):
            blobs = packed_matches.filter(
                pc.equal(packed_matches["table"], table_index)
            )
            table = _unpack(blobs, schema.names) if len(blobs) else schema.empty_table()
            result = _append_matched_columns(result, table, on)
        return _to_utc(result)

    all_matches = reduce(
        DataFrame.union, (find_matches(i, *entry) for i, entry in enumerate(tables))
    )
    matches_by_task = all_matches.repartitionById(num_tasks, _TASK).groupBy(_TASK)
    return rows_by_task.cogroup(matches_by_task).applyInArrow(
        join_partition, _joined_schema(rows.drop(_TASK), tables)
    )


def _joined_schema(rows: DataFrame, tables: Sequence[KeyedTable]) -> StructType:
    lookup_fields = (field for table, on in tables for field in table.drop(*on).schema)
    return StructType([*rows.schema, *lookup_fields]).toNullable()


def _to_utc(rows: pa.Table) -> pa.Table:
    """Cast timezone-aware timestamps to UTC. Spark passes the session time zone but expects UTC back."""
    fields = (
        (
            f.with_type(pa.timestamp(f.type.unit, "UTC"))
            if is_timestamp(f.type) and f.type.tz
            else f
        )
        for f in rows.schema
    )
    return rows.cast(pa.schema(list(fields)))


def _append_matched_columns(rows: pa.Table, table: pa.Table, on: list[str]) -> pa.Table:
    matches = table.drop_columns(on).take(_positions(rows, table, on))
    for name in matches.column_names:
        rows = rows.append_column(name, matches[name])
    return rows


def _positions(rows: pa.Table, table: pa.Table, on: Sequence[str]) -> pa.ChunkedArray:
    """Return, for each row, the index of the table row with the same key, or null if there is none."""
    probe_keys, build_keys = rows[on[0]], table[on[0]]
    table_size = pa.scalar(len(table), pa.int64())
    for name in on[1:]:
        # Encode the key prefix and the next column by their first index in the table, then combine.
        probe_keys = pc.index_in(probe_keys, build_keys)
        build_keys = pc.index_in(build_keys, build_keys)
        probe_keys = pc.add(
            pc.multiply(probe_keys, table_size), pc.index_in(rows[name], table[name])
        )
        build_keys = pc.add(
            pc.multiply(build_keys, table_size), pc.index_in(table[name], table[name])
        )
    return pc.index_in(probe_keys, build_keys)


def _pack_dataframe(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return rows.mapInArrow(lambda batches: _pack_batches(batches, keys), _PACKED_SCHEMA)


def _pack_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str] = ()
) -> Iterator[pa.RecordBatch]:
    return (
        _split_by_task(rows, keys) for rows in _buffer_batches(batches, _BUFFER_BYTES)
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_by_task(rows: pa.Table, keys: Sequence[str]) -> pa.RecordBatch:
    """Serialize rows to one Parquet blob per task, sorted by ``keys`` so the keys compress well."""
    rows = rows.combine_chunks().sort_by(
        [(name, "ascending") for name in (_TASK, *keys)]
    )
    task_ids, offsets, lengths = np.unique(
        rows[_TASK].to_numpy(), return_index=True, return_counts=True
    )
    # The high bytes of ids and amounts rarely vary, and compress best when split from the low bytes.
    numeric_columns = [
        f.name for f in rows.schema if is_integer(f.type) or is_decimal(f.type)
    ]
    string_keys = [name for name in keys if is_string(rows[name].type)]
    write_options = {
        "compression": "zstd",
        "use_dictionary": False,
        "write_statistics": False,
        "column_encoding": {
            **dict.fromkeys(numeric_columns, "BYTE_STREAM_SPLIT"),
            **dict.fromkeys(string_keys, "DELTA_BYTE_ARRAY"),
        },
    }
    blobs = []
    for offset, length in zip(offsets, lengths):
        sink = pa.BufferOutputStream()
        task_rows = rows.slice(offset, length)
        pq.write_table(task_rows, sink, **write_options)
        blobs.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        [pa.array(task_ids), pa.array(blobs, pa.binary())], [_TASK, "parcel"]
    )


def _unpack(blobs: pa.Table, columns: Sequence[str] | None = None) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(blob.as_buffer())) for blob in blobs["parcel"]
    )
    return pa.concat_tables(file.read(columns, use_threads=False) for file in files)
