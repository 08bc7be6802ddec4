"""Line-level deduplication of exact matches and near duplicates (character or single-word edits).

Near duplicates are found by a deletion-neighbourhood join (FastSS; Bocek, Hunt and Stiller, 2007).
A variant is a line split at ``max_edits`` positions, with at most one character deleted at each
split. Two lines are within ``max_edits`` of each other if and only if they share a variant.
Variants encode their split positions, so all lines sharing one are pairwise within that distance.
Each line is therefore compared only with the earliest in its group, avoiding all-pairs comparison.

Long lines have many variants, and almost none of them match. For an edit distance of one,
candidates are pruned by deleting whole segments first: each half of the line, then each short
block of a candidate half. Single-character deletions are only needed within a block whose context
(the rest of the line) matches another line's. This pruning causes no false negatives. Lines that
differ by one word are found the same way, using words instead of characters.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    least,
    left,
    lit,
    ltrim,
    octet_length,
    posexplode,
    replace,
    right,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.arrays import let
from tillstar.llm.corpus import (
    deduplicate_documents,
    document_key,
    quoted,
    read_corpus_table,
    text_or_empty,
)
from tillstar.operators.joins import lookup_sparse
from tillstar.storage.workspace import materialize

# Segment boundaries use the length rounded down to a multiple of this, so that lines whose
# lengths differ by one can be split the same way.
_LENGTH_STEP = 6

# Each block requires a pass over its parent segment, so very long segments are split in stages.
_MAX_BLOCKS = 256

# At this minimum word count, a single-word edit changes at most 10% of a line's words.
MIN_EDITED_WORDS = 10


class _EditUnit(NamedTuple):
    """An edit granularity, with functions to prepare, measure and slice text in that unit."""

    name: str
    text: Callable[[Column], Column]
    length: Callable[[Column], Column]
    first: Callable[[Column, Column], Column]
    last: Callable[[Column, Column], Column]


def _prepend_space(words: Column) -> Column:
    return concat(lit(" "), words)


_CHARACTERS = _EditUnit("characters", lambda line: line, F.length, left, right)

# Each word keeps its leading space. Taking substrings is much cheaper than splitting into arrays.
_WORDS = _EditUnit(
    "words",
    _prepend_space,
    lambda text: octet_length(text) - octet_length(replace(text, lit(" "))),
    lambda text, n: call_function("substring_index", text, lit(" "), n + 1),
    lambda text, n: when(n == 0, "").otherwise(
        _prepend_space(call_function("substring_index", text, lit(" "), -n))
    ),
)


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_edited_chars: int = 10,
    min_edited_words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` each line that is within ``max_edits`` of an earlier line.

    Lines are delimited by ``\\n`` and ordered by ``doc_id`` (nulls last), then by position in the
    text. Different texts with the same ID are ordered by hash. An earlier line counts as a match
    even if it is itself removed. Blank lines are always kept.

    Adds or replaces ``n_lines`` (non-blank lines), ``n_exact_repeats`` and ``n_near_repeats``,
    and preserves the other columns. Null text stays null, and a document may end up empty. Rows
    with the same ID and text are deduplicated. Empty input returns an empty result.

    Args:
        max_edits: Maximum Levenshtein distance, in characters. Values 0 and 1 are cheap for any
            line length. Above that, a line has about ``(2 * length) ** max_edits`` variants.
        min_edited_chars: Shorter lines only match exactly, as one edit changes their meaning.
        min_edited_words: If set, lines with at least this many words also match when one word is
            substituted, inserted or deleted. Words are space-delimited and may be any length.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = docs.select("doc_id", "text")
    min_lengths = {_CHARACTERS: min_edited_chars} if max_edits == 1 else {}
    if min_edited_words is not None:
        min_lengths[_WORDS] = min_edited_words
    first_occurrences = materialize(_find_first_occurrences(texts, min_lengths))
    line_flags = first_occurrences.select("place", lit(False).alias("near"))
    match_dfs = []
    if min_lengths:
        lines = materialize(_find_candidate_lines(texts, first_occurrences))
        match_dfs += [
            _find_near_duplicates(_find_candidate_blocks(lines, unit), 1, unit)
            for unit in min_lengths
        ]
    if max_edits > 1:
        gaps = _whole_lines_as_gaps(texts, first_occurrences).filter(
            F.length("gap") >= min_edited_chars
        )
        match_dfs.append(_find_near_duplicates(gaps, max_edits, _CHARACTERS))
    if match_dfs:
        near_duplicates = materialize(reduce(DataFrame.union, match_dfs).distinct())
        line_flags = line_flags.union(near_duplicates.select("place", lit(True)))
    return _rewrite(docs, line_flags)


def _find_first_occurrences(
    texts: DataFrame, min_lengths: dict[_EditUnit, int]
) -> DataFrame:
    """Return each distinct line's first position (``place``) and context hashes (``halves``).

    ``halves`` is empty for lines ineligible for fuzzy matching. Lines are shuffled as hashes, and
    map-side aggregation emits each distinct line once per task.
    """
    line = col("line")
    lines = texts.select(
        document_key().alias("document"), _split_lines("text").alias("lines")
    ).select("document", posexplode("lines").alias("line_no", "line"))

    def hash_contexts(unit: _EditUnit, text: Column) -> Column:
        contexts = _split_into_halves(text, unit, with_gaps=False)
        return when(unit.length(text) >= min_lengths[unit], contexts).otherwise(array())

    halves = (
        let(unit.text(line), partial(hash_contexts, unit)) for unit in min_lengths
    )
    occurrences = lines.filter(_has_content(line)).select(
        xxhash64(line).alias("hash"),
        xxhash64(lit(1), line).alias("second_hash"),
        struct("document", "line_no").alias("place"),
        concat(array().cast("array<long>"), *halves).alias("halves"),
    )
    return (
        occurrences.groupBy("hash", "second_hash")
        .agg(F.min("place").alias("place"), F.first("halves").alias("halves"))
        .select("place", "halves")
    )


def _find_candidate_lines(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return ``place``, ``line`` and context hash (``wanted``) for halves with a shared context."""
    halves = _filter_shared_contexts(
        first_occurrences.select("place", explode("halves").alias("context"))
    )
    return _with_line_text(texts, halves.withColumnRenamed("context", "wanted"))


def _find_candidate_blocks(lines: DataFrame, unit: _EditUnit) -> DataFrame:
    """Return ``place``, ``context`` and ``gap`` for each short block with a shared context."""
    halves = let(unit.text(col("line")), lambda text: _split_into_halves(text, unit))
    gaps = lines.select("place", "wanted", inline(halves)).filter("context = wanted")
    blocks = _split_into_segments(
        col("context"),
        col("gap"),
        lambda length: least(ceil(sqrt(length + 1)), lit(_MAX_BLOCKS)),
        unit,
    )
    while True:
        gaps = materialize(
            _filter_shared_contexts(materialize(gaps.select("place", inline(blocks))))
        )
        if gaps.filter(unit.length(col("gap")) > _MAX_BLOCKS).isEmpty():
            return gaps


def _whole_lines_as_gaps(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return each distinct line as a single ``gap`` with an empty context."""
    lines = _with_line_text(texts, first_occurrences.select("place"))
    return materialize(lines.selectExpr("place", "0L AS context", "line AS gap"))


def _find_near_duplicates(
    gaps: DataFrame, max_edits: int, unit: _EditUnit
) -> DataFrame:
    """Join on variants to find the ``place`` of lines within ``max_edits`` of an earlier line."""
    variants = gaps.selectExpr("*", "0L AS variant", "gap AS rest")
    suffix = col("rest")
    for _ in range(max_edits):
        # Choice 2n splits after n units; choice 2n + 1 also deletes the next unit.
        choices = explode(sequence(lit(0), 2 * unit.length(suffix)))
        variants = variants.withColumn("choice", choices).select(
            *gaps.columns,
            xxhash64("variant", unit.first(suffix, expr("choice >> 1"))).alias(
                "variant"
            ),
            unit.last(suffix, unit.length(suffix) - expr("(choice + 1) >> 1")).alias(
                "rest"
            ),
        )
    variants = variants.selectExpr(*gaps.columns, "xxhash64(variant, rest) AS variant")
    shared_variants = (
        variants.groupBy("variant", "context")
        .agg(
            F.min(struct("place", "gap")).alias("earliest"), count("*").alias("holders")
        )
        .filter("holders > 1")
    )
    duplicates = variants.join(shared_variants, ["variant", "context"]).filter(
        "earliest.place < place"
    )
    if unit is _CHARACTERS:
        duplicates = duplicates.filter(
            f"levenshtein(gap, earliest.gap, {max_edits}) >= 0"
        )
    return duplicates.select("place")


def _split_into_halves(text: Column, unit: _EditUnit, with_gaps: bool = True) -> Column:
    return _split_into_segments(
        lit(unit.name), text, lambda length: lit(2), unit, with_gaps
    )


def _split_into_segments(
    context: Column,
    text: Column,
    count_segments: Callable[[Column], Column],
    unit: _EditUnit,
    with_gaps: bool = True,
) -> Column:
    """Split text into ``count_segments(length)`` segments and return ``(context, gap)`` for each.

    ``gap`` is the segment, and ``context`` is a hash of the surrounding text. Prefixes are
    measured from the start and suffixes from the end, so two texts one edit apart share the
    context of the segment containing the edit. If ``with_gaps`` is false, only the context hashes
    are returned.
    """

    def build_segments(length: Column, rounded_length: Column) -> Column:
        n_segments = count_segments(rounded_length).cast("long")

        def build_segment(index: Column) -> Column:
            prefix_len = floor(index * rounded_length / n_segments).cast("int")
            suffix_len = (
                rounded_length - floor((index + 1) * rounded_length / n_segments)
            ).cast("int")
            context_hash = xxhash64(
                context,
                rounded_length,
                unit.first(text, prefix_len),
                unit.last(text, suffix_len),
            )
            gap = unit.last(
                unit.first(text, length - suffix_len), length - prefix_len - suffix_len
            )
            return (
                struct(context_hash.alias("context"), gap.alias("gap"))
                if with_gaps
                else context_hash
            )

        return transform(sequence(lit(0), n_segments - 1), build_segment)

    def build_all_segments(length: Column) -> Column:
        max_rounded, min_rounded = (
            size - size % _LENGTH_STEP for size in (length, length - 1)
        )
        rounded_lengths = sequence(min_rounded, max_rounded, lit(_LENGTH_STEP))
        return flatten(
            transform(
                rounded_lengths,
                lambda rounded_length: build_segments(length, rounded_length),
            )
        )

    return let(unit.length(text), build_all_segments)


def _filter_shared_contexts(gaps: DataFrame) -> DataFrame:
    """Keep rows whose ``context`` occurs more than once, using a skew-tolerant join."""
    shared_contexts = materialize(
        gaps.groupBy("context").count().filter("count > 1").select("context")
    )
    return lookup_sparse(
        gaps, shared_contexts, ["context"], spread=["place"], how="inner"
    )


def _with_line_text(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the ``line`` at each ``place``. Each document collects only a few requests per line."""
    by_document = requests.groupBy(col("place.document").alias("document")).agg(
        collect_list(struct("*")).alias("requests")
    )

    def attach_lines(lines: Column) -> Column:
        return transform(
            "requests",
            lambda request: request.withField(
                "line", lines[request["place"]["line_no"]]
            ),
        )

    requested_docs = deduplicate_documents(texts).join(by_document, "document")
    return requested_docs.select(inline(let(_split_lines("row.text"), attach_lines)))


def _rewrite(docs: DataFrame, line_flags: DataFrame) -> DataFrame:
    """Rebuild each document from blank lines and first occurrences, excluding near duplicates."""
    by_document = line_flags.groupBy(col("place.document").alias("document")).agg(
        expr("collect_list(place.line_no) FILTER (WHERE NOT near) AS firsts"),
        expr("collect_list(place.line_no) FILTER (WHERE near) AS near"),
    )
    first_occurrences, near_duplicates = (
        coalesce(name, array()) for name in ("firsts", "near")
    )

    def build_row(lines: Column, blank_indices: Column) -> Column:
        retained_indices = sort_array(
            concat(blank_indices, array_except(first_occurrences, near_duplicates))
        )
        text = array_join(transform(retained_indices, lambda index: lines[index]), "\n")
        n_lines = (F.size(lines) - F.size(blank_indices)).cast("long")
        return (
            col("row")
            .withField("text", when(isnotnull("row.text"), text))
            .withField("n_lines", n_lines)
            .withField("n_exact_repeats", n_lines - F.size(first_occurrences))
            .withField("n_near_repeats", F.size(near_duplicates).cast("long"))
        )

    def rewrite_document(lines: Column) -> Column:
        nullable_indices = transform(
            lines, lambda line, index: when(~_has_content(line), index)
        )
        return let(
            array_compact(nullable_indices),
            lambda blank_indices: build_row(lines, blank_indices),
        )

    flagged_docs = deduplicate_documents(docs).join(by_document, "document", "left")
    return flagged_docs.select(
        inline(array(let(_split_lines("row.text"), rewrite_document)))
    )


def _split_lines(column_name: str) -> Column:
    return split(text_or_empty(column_name), "\n")


def _has_content(line: Column) -> Column:
    return ltrim(line, lit(" \t\r\f\v")) != ""


def remove_duplicate_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Apply :func:`dedup_lines` and drop documents that lost all their non-blank lines.

    Returns only the input columns, recomputing ``n_chars`` if present.
    """
    other_columns = struct("*").dropFields("text").alias("rest")
    deduped = dedup_lines(docs.select("doc_id", "text", other_columns), **options)
    retained_docs = deduped.filter(
        "n_lines = 0 OR n_lines > n_exact_repeats + n_near_repeats"
    )
    result = retained_docs.select("rest.*", "text")
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast("long"))
    return result.select(*map(quoted, docs.columns))


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents and remove lines within one character or word edit of an earlier line."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs, min_edited_words=MIN_EDITED_WORDS)
