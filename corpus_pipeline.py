"""From raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
returns the retained documents. All stages except the last return the same columns as their input,
regardless of column names. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import bpe, decontamination, line_dedup, quality, simhash
from tillstar.llm.corpus import read_corpus_table
from tillstar.storage.workspace import new_folder


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts."""
    return quality.filter_by_quality(
        docs, quality.fit_on_labelled_documents(spark, sf_dir)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines within one character or word edit of an earlier line.

    Duplicate rows and documents left empty by line removal are also dropped.
    """
    return line_dedup.remove_duplicate_lines(
        docs, min_edited_words=line_dedup.MIN_EDITED_WORDS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash near-duplicate cluster."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a ``benchmark`` item."""
    return decontamination.remove_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded_sha256``, the hash of the decoded tokens."""
    return bpe.with_round_trip(docs, bpe.load_vocabulary())


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet under ``target``.

    ``target`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    target = target or new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
