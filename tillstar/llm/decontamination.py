"""Detect benchmark contamination in training documents, including edited or reworded items.

Every short word n-gram in a benchmark item is a seed. The corpus is scanned twice: once to count
the seeds and once to extract the candidate passages around them. Passages are joined to items, and
each pair is scored by local alignment. Only candidate passages are shuffled, not full documents.

A rare seed is used directly as a join key. A common seed is combined with each of its item's links
to form composite keys ("linked seeds"). A link is a skip-gram: two words with at most one between
them. A matching word raises the alignment score only if it is linked to the previous match in both
the item and the passage. A match scoring n words therefore shares n - 1 links with its item, so
pruning candidates that share fewer causes no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    median,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from tillstar.llm.alignment import MATCH, align
from tillstar.llm.batches import blocks, limit_arrow_batches
from tillstar.llm.corpus import document_key, with_document_key, read_corpus_table, utf8
from tillstar.llm.words import (
    WordHashes,
    folding_table,
    hash_skipgrams,
    hash_words,
    mix_hashes,
)
from tillstar.operators.joins import lookup, lookup_sparse
from tillstar.storage.workspace import materialize

# The Bloom filter uses 64 bytes per seed, capped at 32 MB, and hashes each seed to 3 cells.
_CELLS_PER_SEED = 64
_MAX_CELL_BITS = 25
_PROBES = 3
_FILTER_BLOCK_BITS = 12

# A seed with at most this many occurrences or distinct contexts is rare regardless of corpus size.
_LOW_COUNT_THRESHOLD = 10

# Minimum total weight of the links required for a match. Must fit in a Bloom filter cell (int8).
_FULL_WEIGHT = 120


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a passage matches a benchmark item.

    Alignments are scored in words: +1 for each matching word and -0.5 for each substitution,
    insertion or deletion.

    Attributes:
        seed_words: Seed n-gram length. A match must contain at least one intact seed, so items
            shorter than this never match.
        min_share: Minimum score for a match, as a fraction of the item's word count.
        min_words: Minimum absolute score, required in addition to ``min_share``. Shorter items
            must match in full.
        sure_words: Score that counts as a match regardless of item length.
        common_rate: A seed is common if it exceeds this fraction of the corpus's n-grams and is
            also far more frequent than its item's median seed. The second condition keeps the
            seeds of a heavily duplicated item rare. The rate is divided among the items that
            share a seed; otherwise a boilerplate question prefix would pair every passage that
            contains it with every item that does. An item-specific seed seen in only a few
            distinct contexts is never common, since it comes from one heavily duplicated passage.
            This setting affects only the lookup strategy, not which matches are found.
    """

    seed_words: int = 3
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    common_rate: float = 2e-7


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per matching pair of ``document`` key and benchmark ``item_id``.

    ``similarity`` is the best alignment score as a fraction of a perfect score. ``first_word`` and
    ``end_word`` give its span in the document. Null and empty texts on either side never match.
    Duplicate rows count once. Only the ID and ``text`` columns are read.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(document_key().alias("document"), utf8().alias("text"))
    items = materialize(_hash_benchmark_items(benchmark, criteria))
    seeds = materialize(_flag_rare_seeds(items, texts, criteria))
    rare = seeds.filter("rare")
    common = seeds.filter("NOT rare")
    linked = materialize(_build_linked_seeds(common, items))
    passages = materialize(
        _extract_candidate_passages(texts, rare, common, linked, criteria)
    )

    rare_keys = rare.selectExpr(
        "seed", "item", "seed AS anchor", "1 AS needed", "1L AS places"
    )
    join_keys = materialize(rare_keys.unionByName(_select_discriminative_links(linked)))
    passage_seeds = passages.select("passage", explode("seeds").alias("seed"))
    hits = lookup(passage_seeds, join_keys, ["seed"], spread=["passage"], how="inner")
    overlap = hits.groupBy("passage", "item", "anchor", "needed").agg(
        F.sum("places").alias("met")
    )
    pairs = materialize(
        overlap.filter("met >= needed").select("passage", "item").distinct()
    )
    candidates = lookup(
        pairs, items.drop("seeds"), ["item"], spread=["passage"], how="inner"
    )
    best = F.max(
        struct("similarity", (-col("first_word")).alias("earliness"), "end_word")
    )
    return (
        _aligned(candidates.join(passages.drop("seeds"), "passage"), criteria)
        .groupBy("document", "item_id")
        .agg(best.alias("best"))
        .selectExpr(
            "document",
            "item_id",
            "best.similarity",
            "-best.earliness AS first_word",
            "best.end_word",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    The best match is given by ``item_id`` and ``similarity``, with ties broken by lowest ID.
    Rows without a match get a null ``item_id`` and a similarity of 0.
    """
    best_match = F.min(struct((-col("similarity")).alias("distance"), "item_id"))
    matches = (
        find_benchmark_matches(docs, benchmark, criteria)
        .groupBy("document")
        .agg(count("*").alias("n_items"), best_match.alias("closest"))
    )
    return _join_findings(docs.select("doc_id", "text"), matches).selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "closest.item_id",
        "nvl(-closest.distance, 0D) AS similarity",
    )


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns of the remaining rows."""
    matches = (
        find_benchmark_matches(docs, benchmark, criteria).select("document").distinct()
    )
    flagged_docs = _join_findings(docs, matches.withColumn("found", lit(True)))
    return flagged_docs.filter("found IS NULL").select("row.*")


def _join_findings(docs: DataFrame, matches: DataFrame) -> DataFrame:
    # Duplicate rows differ only by position, so use it to spread them across tasks and avoid skew.
    keyed_docs = with_document_key(docs).withColumn(
        "position", monotonically_increasing_id()
    )
    return lookup_sparse(
        keyed_docs, materialize(matches), ["document"], spread=["position"]
    )


def _hash_benchmark_items(benchmark: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return distinct items with a surrogate key ``item``, hashed ``item_words`` and ``seeds``."""
    folding = folding_table()

    @arrow_udf("item_words array<long>, seeds array<long>")
    def hash_items_udf(texts: pa.Array) -> pa.Array:
        items = [hash_words([text.as_py()], folding) for text in texts]
        seeds = [np.unique(words.ngrams(criteria.seed_words)[1]) for words in items]
        columns = [
            _to_list_array([words.hashes for words in items]),
            _to_list_array(seeds),
        ]
        return pa.StructArray.from_arrays(columns, ["item_words", "seeds"])

    distinct_items = benchmark.select("item_id", "text").distinct()
    return distinct_items.select(
        "item_id", hash_items_udf(utf8()).alias("hashed")
    ).select(monotonically_increasing_id().alias("item"), "item_id", "hashed.*")


def _flag_rare_seeds(
    items: DataFrame, texts: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return one row per ``item`` and ``seed`` with a ``rare`` flag; see :class:`MatchCriteria`."""
    seeds = items.select(
        "item",
        ceil(log2(size("item_words") + 1)).alias("size"),
        (ceil(_min_match_words(criteria)) - 1).alias("links_needed"),
        explode("seeds").alias("seed"),
    )
    bloom_filter = _build_bloom_filter(seeds)
    folding = folding_table()

    def count_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch["text"]):
                words = hash_words(block, folding)
                yield _count_seeds(words, bloom_filter.value, criteria.seed_words)

    partial_counts = texts.select("text").mapInArrow(
        count_partition_seeds, "seed long, count long, contexts long"
    )
    counts = materialize(
        partial_counts.groupBy("seed").agg(
            F.sum("count").alias("count"),
            bit_count(bit_or("contexts")).alias("contexts"),
        )
    )
    total_ngrams = counts.filter("seed IS NULL").agg(F.sum("count")).first()[0] or 0
    item_counts = seeds.groupBy("seed").agg(count("*").alias("holders"))
    seed_stats = materialize(
        item_counts.join(counts, "seed", "left").fillna(0, ["count", "contexts"])
    )
    item_window = Window.partitionBy("item")
    count_limit = criteria.common_rate * total_ngrams / col("holders")
    is_infrequent = col("count") <= greatest(
        4 * median("count").over(item_window) + _LOW_COUNT_THRESHOLD, count_limit
    )
    is_item_specific = col("holders") <= median("holders").over(item_window)
    seed_is_match = col("links_needed") < criteria.seed_words
    return (
        lookup(seeds, seed_stats, ["seed"], spread=["item"])
        .withColumn(
            "rare",
            seed_is_match
            | is_infrequent
            | is_item_specific & (col("contexts") <= _LOW_COUNT_THRESHOLD),
        )
        .select(*seeds.columns, "rare")
    )


def _build_linked_seeds(common: DataFrame, items: DataFrame) -> DataFrame:
    """Combine each common seed (``anchor``) with each link in its item into a composite ``seed``.

    ``place`` identifies where the link ends in the item.
    """

    @arrow_udf("array<long>")
    def links_udf(item_words: pa.Array) -> pa.Array:
        return _to_list_array(
            [hash_skipgrams(words.values.to_numpy()).ravel() for words in item_words]
        )

    links = items.select(
        "item", posexplode(links_udf("item_words")).alias("number", "link")
    )
    return lookup(
        materialize(links), common, ["item"], spread=["number"], how="inner"
    ).selectExpr(
        "item",
        "links_needed",
        "seed AS anchor",
        "number >> 1 AS place",
        "seed ^ link AS seed",
    )


def _select_discriminative_links(linked: DataFrame) -> DataFrame:
    """Prune widely shared linked seeds and count the item positions (``places``) of the rest.

    A match must hit ``needed`` positions. Positions shared by many items are assumed to match
    without a lookup, up to one fewer than a match requires. This prevents a boilerplate prefix
    from pairing a passage with every item that contains it.
    """
    item_counts = materialize(linked.groupBy("seed").agg(count("*").alias("holders")))
    anchor_window = Window.partitionBy("item", "anchor")
    max_item_count = F.max("holders").over(
        anchor_window.orderBy("place").rangeBetween(0, 0)
    )
    is_pruned = (col("sharing") > _LOW_COUNT_THRESHOLD) & (
        col("rank") < col("links_needed")
    )
    n_pruned = F.max(when(is_pruned, col("rank")).otherwise(0)).over(anchor_window)
    return (
        lookup(linked, item_counts, ["seed"], spread=["item"])
        .withColumn("sharing", max_item_count)
        .withColumn(
            "rank", dense_rank().over(anchor_window.orderBy(desc("sharing"), "place"))
        )
        .withColumn("needed", col("links_needed") - n_pruned)
        .filter(~is_pruned)
        .groupBy("seed", "item", "anchor", "needed")
        .agg(count_distinct("place").alias("places"))
    )


def _count_seeds(
    words: WordHashes, bloom_filter: np.ndarray, seed_words: int
) -> pa.RecordBatch:
    """Return each seed's ``count`` and a 64-bit ``contexts`` bitmap (each context hashes to a bit).

    An extra row with a null seed holds the total n-gram count.
    """
    positions, ngrams = words.ngrams(seed_words)
    hits, _ = _probe_bloom_filter(bloom_filter, ngrams)
    seeds, inverse, counts = np.unique(
        ngrams[hits], return_inverse=True, return_counts=True
    )
    context_bits = words.contexts(positions[hits], seed_words) >> np.uint64(58)
    contexts = np.zeros(len(seeds) + 1, np.uint64)
    np.bitwise_or.at(contexts, inverse, np.uint64(1) << context_bits)
    return pa.record_batch(
        {
            "seed": pa.array([*seeds.tolist(), None], pa.int64()),
            "count": np.append(counts, len(ngrams)),
            "contexts": contexts.view(np.int64),
        }
    )


def _extract_candidate_passages(
    texts: DataFrame,
    rare: DataFrame,
    common: DataFrame,
    linked: DataFrame,
    criteria: MatchCriteria,
) -> DataFrame:
    """Extract passages around seed hits, wide enough to contain their items, and assign IDs."""
    folding = folding_table()
    weighted_links = linked.withColumn("size", ceil(_FULL_WEIGHT / col("links_needed")))
    broadcast_filters = [
        _build_bloom_filter(seeds) for seeds in (rare, common, weighted_links)
    ]

    def extract_partition_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = [bloom_filter.value for bloom_filter in broadcast_filters]
        for batch in batches:
            for first_row, block in blocks(batch["text"]):
                words = hash_words(block, folding)
                if windows := list(
                    _iter_seed_windows(words, *filters, criteria.seed_words)
                ):
                    rows, offsets, passage_words, seeds = zip(*windows)
                    yield pa.record_batch(
                        {
                            "document": batch["document"].take(
                                first_row + np.array(rows)
                            ),
                            "offset": np.array(offsets),
                            "words": _to_list_array(passage_words),
                            "seeds": _to_list_array(seeds),
                        }
                    )

    schema_template = texts.selectExpr(
        "document", "0L AS offset", "array(0L) AS words", "array(0L) AS seeds"
    )
    passages = texts.mapInArrow(
        extract_partition_passages, schema_template.schema.toNullable()
    )
    return passages.withColumn("passage", monotonically_increasing_id())


def _iter_seed_windows(
    words: WordHashes,
    rare_filter: np.ndarray,
    common_filter: np.ndarray,
    link_filter: np.ndarray,
    seed_words: int,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(row, offset, words, seeds)`` for each passage with rare or linked seeds.

    A window extends at least twice the item's length on each side of a seed. Seeds with the same
    radius that fall in the same radius-sized bucket share a passage, which keeps passages short
    even when a document contains an entire benchmark.
    """
    positions, ngrams = words.ngrams(seed_words)
    rare, rare_sizes = _probe_bloom_filter(rare_filter, ngrams)
    common, common_sizes = _probe_bloom_filter(common_filter, ngrams)
    hit_indices = np.append(rare, common)
    radii = 2 << np.append(rare_sizes, common_sizes)
    positions, ngrams = positions[hit_indices], ngrams[hit_indices].tolist()
    rows = np.searchsorted(words.bounds, positions, side="right") - 1
    offsets = positions - words.bounds[rows]
    buckets: dict[tuple[int, int, int], list[int]] = {}
    for hit, bucket_key in enumerate(
        zip(rows.tolist(), radii.tolist(), (offsets // radii).tolist())
    ):
        buckets.setdefault(bucket_key, []).append(hit)
    for (row, radius, _), hits in buckets.items():
        doc_words = words.hashes[words.bounds[row] : words.bounds[row + 1]]
        hit_offsets = offsets[hits].tolist()
        start = max(min(hit_offsets) - radius, 0)
        passage = doc_words[start : max(hit_offsets) + radius]
        seeds = {ngrams[hit] for hit in hits if hit < len(rare)}
        if common_seeds := {ngrams[hit] for hit in hits if hit >= len(rare)}:
            seeds.update(_find_linked_seeds(passage, common_seeds, link_filter))
        if seeds:
            yield row, start, passage, np.array(sorted(seeds))


def _find_linked_seeds(
    passage: np.ndarray, seeds: set[int], link_filter: np.ndarray
) -> Iterator[int]:
    """Yield the passage's linked seeds for each common seed with enough link weight to match."""
    links = hash_skipgrams(passage).ravel()
    for seed in seeds:
        linked = links ^ seed
        hits, weights = _probe_bloom_filter(link_filter, linked)
        if weights.sum() >= _FULL_WEIGHT:
            yield from linked[hits].tolist()


def _min_match_words(criteria: MatchCriteria) -> Column:
    """Return the minimum alignment score, in words, required to match ``item_words``."""
    item_length = size("item_words")
    return greatest(
        least(criteria.min_share * item_length, lit(criteria.sure_words)),
        least(item_length, lit(criteria.min_words)),
    )


def _aligned(pairs: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Align passage-item pairs and return the span and similarity of those that match."""

    @arrow_udf("array<long>")
    def align_udf(
        items: pa.Array, passages: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        alignments = (
            align(item.values.to_numpy(), passage.values.to_numpy(), min_score.as_py())
            for item, passage, min_score in zip(items, passages, min_scores)
        )
        return pa.array(alignments, pa.list_(pa.int64()))

    item_length = size("item_words")
    min_words = _min_match_words(criteria)
    # Mark as nondeterministic so Spark doesn't evaluate the UDF again for the filter.
    alignment = align_udf.asNondeterministic()(
        "item_words", "words", ceil(MATCH * min_words)
    )
    score, start, end = (col("alignment")[i] for i in range(3))
    return (
        pairs.withColumn("alignment", alignment)
        .filter("alignment IS NOT NULL")
        .select(
            "document",
            "item_id",
            (score / (MATCH * item_length)).alias("similarity"),
            (col("offset") + start).alias("first_word"),
            (col("offset") + end).alias("end_word"),
        )
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a bounded Bloom filter whose cells store their seeds' maximum ``size``.

    ``size`` is either the log2 of an item's length or a link's weight. The filter has no false
    negatives and never underestimates a size. The downstream join removes false positives.
    """
    bits = min(
        max((seeds.count() * _CELLS_PER_SEED).bit_length(), _FILTER_BLOCK_BITS),
        _MAX_CELL_BITS,
    )

    def hash_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["seed"].to_numpy().view(np.uint64)
            for _ in range(_PROBES):
                hashes = mix_hashes(hashes)
                cells = (hashes >> np.uint64(64 - bits)).astype(np.int32)
                yield pa.record_batch({"cell": cells, "size": batch["size"]})

    def build_filter_block(entries: pa.Table) -> pa.Table:
        block = np.zeros(1 << _FILTER_BLOCK_BITS, np.int8)
        cells = entries["cell"].to_numpy()
        block[cells % len(block)] = entries["size"].to_numpy()
        return pa.table(
            {"sheet": cells[:1] >> _FILTER_BLOCK_BITS, "sizes": [block.tobytes()]}
        )

    filter_blocks = (
        seeds.select("seed", col("size").cast("byte"))
        .mapInArrow(hash_to_cells, "cell int, size byte")
        .groupBy("cell")
        .agg(F.max("size").alias("size"))
        .groupBy(shiftright("cell", _FILTER_BLOCK_BITS))
        .applyInArrow(build_filter_block, "sheet int, sizes binary")
    )
    bloom_filter = np.zeros(
        (1 << (bits - _FILTER_BLOCK_BITS), 1 << _FILTER_BLOCK_BITS), np.int8
    )
    for block_idx, sizes in filter_blocks.collect():
        bloom_filter[block_idx] = np.frombuffer(sizes, np.int8)
    return seeds.sparkSession.sparkContext.broadcast(bloom_filter.ravel())


def _probe_bloom_filter(
    bloom_filter: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``ngrams`` that may be seeds, and upper bounds on their sizes."""
    shift = np.uint64(65 - len(bloom_filter).bit_length())
    indices = np.arange(len(ngrams))
    hashes = ngrams.view(np.uint64)
    sizes = np.full(len(ngrams), 127, np.int8)
    for _ in range(_PROBES):
        hashes = mix_hashes(hashes)
        sizes = np.minimum(sizes, bloom_filter[hashes >> shift])
        hits = np.flatnonzero(sizes)
        indices = indices[hits]
        hashes = hashes[hits]
        sizes = sizes[hits]
    return indices, sizes.astype(np.int64)


def _to_list_array(arrays) -> pa.ListArray:
    return pa.array(arrays, pa.list_(pa.int64()))


def flag_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document in ``data_dir`` for benchmark contamination and report its best match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))
