"""Ingest uploaded spreadsheet files into one typed table of raw invoice lines.

Workbooks are not splittable, so the unit of parallelism is the file. Spark deduplicates files by
digest, distributes them across the cluster and casts their cells; Python only parses the XML.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, shiftleft, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.operators.joins import lookup
from tillstar.operators.ordering import number_rows
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.sources import xlsx
from tillstar.sources.tables import SCHEMAS, RAW_COLUMNS, validate_schema, read_table
from tillstar.storage.store import Store, Table
from tillstar.storage.workspace import materialize, new_folder

cloudpickle.register_pickle_by_value(xlsx)

# Log of all uploads. `file_no` numbers the distinct files, and `problem` records why an upload
# produced no rows.
WORKBOOKS = Table(
    "workbooks",
    {
        "workbook_id": "bigint",
        "file_name": "string",
        "digest": "string",
        "file_no": "bigint",
        "problem": "string",
    },
    key=("workbook_id", "digest"),
)

WORKBOOK_ROWS = Table(
    "workbook_rows", {"workbook_id": "bigint", "sheet_row": "int", **RAW_COLUMNS}
)

# A row id packs the file number into the high bits and the sheet row into this many low bits.
_ROW_BITS = 32

_FILES_PER_TASK = 500

# Excel serial dates count days from 1899-12-30. The range covers the years 1 to 9999.
_INVOICE_DATE = """
    CASE WHEN invoicedate >= -693593 AND invoicedate < 2958465.99999
    THEN TIMESTAMP_NTZ'1899-12-30' + floor(invoicedate * 86400 + 0.5) * INTERVAL 1 SECOND END"""
_QUANTITY = """
    CASE WHEN quantity = rint(quantity) AND quantity BETWEEN -2147483648 AND 2147483647
    THEN int(quantity) END"""


def read_new_files(store: Store, path: str) -> DataFrame:
    """Read the ``.xlsx`` files at or under ``path`` that the store has not ingested, as uploads.

    Workbook ids are assigned in file name order, continuing from the store's highest id.
    """
    reader = store.spark.read.format("binaryFile")
    files = reader.options(pathGlobFilter="*.xlsx", recursiveFileLookup=True).load(path)
    uploads = files.selectExpr("path AS file_name", "content AS file_bytes")
    ingested = store.read(WORKBOOKS)
    manifest = uploads.select("file_name", _digest())
    new_names = materialize(
        manifest.join(ingested, manifest.columns, "left_anti").drop("digest")
    )
    last_id = ingested.agg(F.max("workbook_id")).first()[0] or 0
    workbook_ids = number_rows(new_names, ["file_name"], "workbook_id", after=last_id)
    return lookup(
        uploads, workbook_ids, ["file_name"], spread=["file_name"], how="inner"
    )


def decode(files: DataFrame, file_count: int) -> DataFrame:
    """Decode numbered files into typed rows, with one ``problem`` row for each invalid file."""
    # Files are cheap to shuffle but slow to parse, so derive the partition count from file count.
    cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(file_count, cores), file_count // _FILES_PER_TASK, 1)
    decoded = (
        files.select("workbook_id", "file_no", "file_bytes")
        .repartition(num_partitions, "file_no")
        .mapInArrow(xlsx.decode_batches, from_arrow_schema(xlsx.DECODED_SCHEMA))
    )
    return decoded.withColumns(
        {
            "row_id": shiftleft("file_no", _ROW_BITS) + col("sheet_row"),
            "quantity": expr(_QUANTITY),
            "invoicedate": expr(_INVOICE_DATE),
        }
    )


def stage_uploads(store: Store, uploads: DataFrame) -> DataFrame:
    """Append the rows of new files to the store without committing, and return those rows.

    Uploads are deduplicated by content, keeping the first. Every upload is logged in
    :data:`WORKBOOKS`, with the reason if it was rejected or a duplicate.
    """
    uploads = validate_schema(uploads, SCHEMAS["invoice_workbooks"], "workbook uploads")
    manifest = uploads.select("workbook_id", "file_name", _digest())
    ingested = store.read(WORKBOOKS)
    new_uploads = materialize(manifest.join(ingested, [*WORKBOOKS.key], "left_anti"))
    unique_uploads = (
        new_uploads.groupBy("digest")
        .agg(F.min("workbook_id").alias("workbook_id"))
        .join(ingested.where("file_no IS NOT NULL"), "digest", "left_anti")
        .select("workbook_id")
    )
    last_file_no = store.state.get("workbook_files", 0)
    file_numbers = number_rows(
        unique_uploads, ["workbook_id"], "file_no", after=last_file_no
    )
    file_count = file_numbers.count()
    store.state["workbook_files"] = last_file_no + file_count

    files = lookup(
        uploads, file_numbers, ["workbook_id"], spread=["workbook_id"], how="inner"
    )
    decoded = materialize(decode(files, file_count))
    problems = decoded.where("problem IS NOT NULL").select("workbook_id", "problem")
    upload_log = (
        new_uploads.join(file_numbers, "workbook_id", "left")
        .join(problems, "workbook_id", "left")
        .withColumn(
            "problem", expr("if(file_no IS NULL, 'repeats an earlier upload', problem)")
        )
    )
    write_result, _ = run_concurrently(
        store.spark,
        lambda: store.append(WORKBOOK_ROWS, decoded.where("problem IS NULL")),
        lambda: store.append(WORKBOOKS, upload_log),
    )
    return write_result.rows


def with_sheet_position(df: DataFrame, store: Store) -> DataFrame:
    """Add the source ``workbook_id`` and ``sheet_row`` of each ``row_id``."""
    with_position = df.withColumns(
        {
            "file_no": shiftright("row_id", _ROW_BITS),
            "sheet_row": (col("row_id") % 2**_ROW_BITS).cast("int"),
        }
    )
    files = (
        store.read(WORKBOOKS)
        .where("file_no IS NOT NULL")
        .select("file_no", "workbook_id")
    )
    return lookup(with_position, files, ["file_no"], spread=["row_id"]).drop("file_no")


def _digest() -> Column:
    return sha2("file_bytes", 256).alias("digest")


@query
def ingest_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode the uploaded workbooks into a stored raw table, and return that table."""
    store = Store(spark, target or new_folder(spark, "workbooks"))
    stage_uploads(store, read_table(spark, data_dir, "invoice_workbooks"))
    store.commit()
    return store.read(WORKBOOK_ROWS).drop("row_id")
