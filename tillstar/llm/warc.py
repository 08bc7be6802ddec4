"""Read and write web archives (WARC) as a table of chunks.

A record is a sequence of rows keyed by ``record_id`` and ``chunk_no``, each with a bounded chunk of
the payload (see ``warc_format.CHUNK_SCHEMA``). Readers and writers stream one chunk at a time and
keep a running digest, so tasks process payloads of any size in bounded memory.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.batches import limit_arrow_batches
from tillstar.llm.corpus import read_corpus_table, utf8
from tillstar.llm.warc_format import CHUNK_SCHEMA, read_chunks, write_record
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import (
    number_rows,
    running_sum,
    with_running_aggregates,
)
from tillstar.storage.files import Folder
from tillstar.storage.workspace import materialize, new_folder

CHUNK_BYTES = 1 << 16

_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 500


def build_page_records(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build a record with an unchunked ``payload`` per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the record with the
    largest ``page_id`` is the response, and the others are revisits that refer to it and store no
    payload. Null ids sort first, and ties are broken by ``record_id``, which is unique even for
    duplicate rows. Null html becomes an empty payload, and a null url becomes ``about:blank``.
    """
    captures = pages.select("page_id", "url", utf8("html").alias("payload"))
    if captures.groupBy("page_id", "url").count().where("count > 1").isEmpty():
        captures = captures.withColumn("copy", lit(1))
    else:
        # Row numbering requires a shuffle, so only do it when (page_id, url) has duplicates.
        indexed = captures.withColumn("arrival", monotonically_increasing_id())
        order_by = [sha1("payload"), "arrival"]
        captures = with_running_aggregates(
            indexed, ["page_id", "url"], order_by, copy=running_sum(lit(1))
        )
    captures = captures.withColumn("payload_digest", sha1("payload"))
    record_hash = md5(to_json(struct("page_id", "url", "payload_digest", "copy")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    captures = captures.withColumn("record_id", record_id)

    responses = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.max(struct("page_id", "record_id")).alias("last"),
            count("*").alias("records"),
        )
        .where("records > 1")
        .select("payload_digest", col("last.record_id").alias("response_id"))
    )
    records = lookup(
        captures, materialize(responses), ["payload_digest"], spread=["record_id"]
    )
    is_revisit = col("response_id") != col("record_id")
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    http_headers = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        length("payload").cast("string"),
        lit("\r\n\r\n"),
    )
    return records.select(
        "record_id",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        when(is_revisit, col("response_id")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        http_headers.cast("binary").alias("http_headers"),
        "payload_digest",
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each record's ``payload`` into chunk rows, which stay contiguous and ordered."""
    last_idx = f"greatest(length(payload) - 1, 0) div {chunk_bytes}"
    chunk_expr = f"substr(payload, n * {chunk_bytes} + 1, {chunk_bytes})"
    array_expr = f"transform(sequence(0, last), n -> {chunk_expr})"
    columns = records.drop("payload").columns
    return (
        records.selectExpr(
            "*", "bigint(length(payload)) AS payload_bytes", f"int({last_idx}) AS last"
        )
        .selectExpr(
            *columns,
            "payload_bytes",
            "last",
            f"posexplode({array_expr}) AS (chunk_no, data)",
        )
        .withColumn("is_last", expr("chunk_no = last"))
        .drop("last")
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files; return their ``path``, ``records`` and ``bytes``.

    Each task attempt writes its own hidden temporary files. They are renamed only after Spark has
    determined the successful attempts, so a lost executor or a speculative task leaves no partial
    or duplicate archive. File names are unique per call, and existing files in the directory are
    preserved. An empty table writes nothing.

    Args:
        output_dir: A directory that is accessible to all executors and that pyarrow can open.
        in_order: Whether each record's chunks are already contiguous and ordered, as returned by
            :func:`chunk_records` and :func:`read_archives`. Otherwise they are shuffled.
        archive_bytes: Roll over to a new file after the record that reaches this size.
        compression_level: The gzip compression level, from 1 to 9.
    """
    limit_arrow_batches(chunks.sparkSession)
    output_dir, write_id = (
        Folder(chunks.sparkSession, output_dir).path,
        uuid.uuid4().hex,
    )
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        rows = (row for batch in batches for row in batch.to_pylist())
        # The inner loops also consume `rows`, so this loop sees only each archive's first row.
        for file_index, first_chunk in enumerate(rows):
            name = f"{write_id}-{context.partitionId():05d}-{file_index:03d}.warc.gz"
            temp_path = f"{output_dir}/.{name}.{context.taskAttemptId()}.open"
            num_records = 0
            fs, path = _resolve_path(temp_path)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as sink:
                while first_chunk:
                    write_record(sink, first_chunk, rows, compression_level)
                    num_records, size = num_records + 1, sink.tell()
                    first_chunk = next(rows, None) if size < archive_bytes else None
            archive = {
                "path": f"{output_dir}/{name}",
                "records": num_records,
                "bytes": size,
                "draft": temp_path,
            }
            yield pa.RecordBatch.from_pylist([archive])

    schema = "path string, records long, bytes long"
    projected = chunks.select(
        *(name for name in CHUNK_SCHEMA.names if name != "running_digest")
    )
    temp_files = materialize(
        projected.mapInArrow(write_partition, f"{schema}, draft string")
    )
    return materialize(temp_files.mapInArrow(_commit_temp_files, schema))


def _commit_temp_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.to_pylist():
            fs, path = _resolve_path(archive["path"])
            # An earlier attempt of this task may have already committed the file.
            if not fs.get_file_info(path).is_file:
                fs.move(_resolve_path(archive["draft"])[1], path)
        yield batch.drop_columns("draft")


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``path`` of every ``.warc`` and ``.warc.gz`` file under a directory, recursively."""
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files in ``archives.path`` into a chunk table, streaming each file in one task.

    A corrupt archive fails the job and reports its path, rather than silently dropping records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = _resolve_path(path)
            rows, size = [], 0
            try:
                with fs.open_input_stream(fs_path, compression=None) as source:
                    for row in read_chunks(source, chunk_bytes):
                        rows.append(row)
                        size += (
                            len(row["data"]) + len(row["http_headers"]) + _BYTES_PER_ROW
                        )
                        if size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                            rows, size = [], 0
            except (ValueError, EOFError, OSError, zlib.error) as exc:
                raise ValueError(f"Cannot read {path}: {exc}") from exc
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    paths = number_rows(archives.select("path"), ["path"], "task", after=-1)
    partitioned_paths = paths.repartitionById(
        max(paths.count(), 1), col("task").cast("int")
    )
    return partitioned_paths.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def describe_captures(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of the payload as read.

    A revisit inherits both from its response, whose ``page_id`` is returned as ``refers_to``.
    These values are null if that response is missing from ``chunks``.
    """
    records = materialize(
        chunks.where("is_last AND record_type IN ('response', 'revisit')").select(
            "record_id",
            "record_type",
            "page_id",
            "url",
            "refers_to",
            "payload_bytes",
            "running_digest",
        )
    )
    responses = records.where("record_type = 'response'")
    response_lookup = responses.dropDuplicates(["record_id"]).selectExpr(
        "record_id AS refers_to",
        "page_id AS response_page",
        "payload_bytes",
        "running_digest",
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "running_digest"
    )
    resolved = lookup(revisits, response_lookup, ["refers_to"], spread=["record_id"])
    return responses.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "running_digest AS payload_digest",
        "record_type",
        "response_page AS refers_to",
        "url",
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (with a scheme, not percent-encoded) to a filesystem and path."""
    return FileSystem.from_uri(quote(path, safe=":/@"))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record."""
    chunks = chunk_records(
        build_page_records(read_corpus_table(spark, data_dir, "pages"))
    )
    archives = write_archives(
        chunks, output_dir or new_folder(spark, "archives"), in_order=True
    )
    return describe_captures(read_archives(archives))
