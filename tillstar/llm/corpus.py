"""Shared corpus helpers for reading input tables, building document keys and deduplicating."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark parses it as a single identifier."""
    return f"`{name.replace('`', '``')}`"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def utf8(name: str = "text") -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty(name).cast("binary")


def document_key() -> Column:
    """Build a non-null key that distinguishes documents even if ``doc_id`` is null or duplicated.

    Keys sort by ``doc_id`` (nulls last), then by text hash.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add a ``document`` key, nesting input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document key, in the schema of :func:`with_document_key`.

    Ties are broken by the non-text columns. Spark drops duplicates both before and after the
    shuffle, which prevents hot keys. A subsequent join on ``document`` needs no extra shuffle.
    """
    tiebreak_cols = [quoted(name) for name in docs.columns if name.lower() != "text"]
    keyed_docs = docs.select(
        document_key().alias("document"),
        struct("*").alias("row"),
        struct(*tiebreak_cols).cast("string").alias("others"),
    )
    row_num = row_number().over(Window.partitionBy("document").orderBy("others"))
    return (
        keyed_docs.withColumn("turn", row_num)
        .filter("turn = 1")
        .select("document", "row")
    )
