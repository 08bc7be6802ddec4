"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lower,
    lpad,
    monotonically_increasing_id,
)
from xxhash import xxh64_intdigest

from tillstar.llm.batches import limit_arrow_batches, pieces
from tillstar.llm.corpus import (
    deduplicate_documents,
    document_key,
    with_document_key,
    read_corpus_table,
    utf8,
)
from tillstar.llm.hamming import BITS, find_hamming_pairs
from tillstar.operators.components import connected_components
from tillstar.operators.joins import fits_broadcast, lookup
from tillstar.storage.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of non-null UTF-8 bytes, as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Words are
    split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return compute_fingerprints(text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(chunk.lower().split() for chunk in pieces(text))
    first_shingle = list(islice(words, shingle_words))
    word_iters = tee(chain(first_shingle, words), len(first_shingle))
    shingles = zip(
        *(islice(word_iter, start, None) for start, word_iter in enumerate(word_iters))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and its group's minimum key (``first``).

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and each group is a connected component. The pair search runs on distinct
    fingerprints, so exact duplicates do not add to its cost.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate input rows are
    preserved. Only ``doc_id`` and ``text`` are read, and an empty input returns an empty result.
    """
    limit_arrow_batches(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            document_key().alias("document"),
            simhash(utf8(), shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = connected_components(
        find_hamming_pairs(nodes, max_distance), "low", "high"
    )
    linked = materialize(
        nodes.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys = materialize(
        linked.groupBy("component").agg(F.min("first").alias("group_first"))
    )
    relabelled = lookup(
        linked.drop("first"), min_keys, ["component"], spread=["fingerprint"]
    )
    labels = nodes.join(relabelled, "fingerprint", "left").select(
        "fingerprint", coalesce("group_first", "first").alias("first")
    )
    # Duplicate rows differ only by position, so use it to distribute them across tasks.
    numbered = fingerprints.withColumn("position", monotonically_increasing_id())
    grouped = lookup(
        numbered, materialize(labels), ["fingerprint"], spread=["position"]
    )
    return grouped.drop("position")


def without_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all input columns.

    The row with the smallest ``doc_id`` is kept; a null id is kept only if the group has no other.

    Only the keys of documents with rows to remove are materialized. If their measured size fits a
    broadcast, all other texts stream through without a sort. Otherwise each text is shuffled once.
    """
    duplicate_keys = materialize(
        near_duplicate_groups(docs, **options)
        .groupBy("document", expr("document = first AS stays"))
        .count()
        .filter("count > 1 OR NOT stays")
        .drop("count")
    )
    keys_to_drop = duplicate_keys.filter("NOT stays")
    keys_to_dedupe = duplicate_keys.filter("stays")
    if not fits_broadcast(duplicate_keys):
        deduped = deduplicate_documents(docs).join(
            keys_to_drop.hint("merge"), "document", "anti"
        )
        return deduped.select("row.*")
    deduped = with_document_key(docs).join(
        broadcast(duplicate_keys), "document", "anti"
    )
    if not keys_to_dedupe.isEmpty():
        duplicates = with_document_key(docs).join(
            broadcast(keys_to_dedupe), "document", "semi"
        )
        deduped = deduped.union(deduplicate_documents(duplicates.select("row.*")))
    return deduped.select("row.*")


def group_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "document.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )
