"""Main-content extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive weights, tags have negative weights, and the article is the highest-scoring
token span. Weights are learned from pages labelled either with ground-truth main text or by their
own ``article`` or ``main`` elements, then applied to all pages regardless of markup.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnotnull, length

from tillstar.llm.batches import limit_arrow_batches
from tillstar.llm.corpus import read_corpus_table, utf8
from tillstar.llm.markup import (
    BLOCK_TAGS,
    BOILERPLATE,
    INLINE_TAGS,
    ITEM_TAGS,
    LINK_WORDS,
    MENU_ITEM,
    OTHER_TAG,
    WORDS,
    Token,
    tokenize,
)

Weights = Mapping[str, float]

# Default weight of each token kind before fitting, relative to one plain word.
PRIOR_WEIGHTS: Weights = {
    **dict.fromkeys(BLOCK_TAGS, -2.0),
    **dict.fromkeys(INLINE_TAGS | ITEM_TAGS, -0.2),
    **dict.fromkeys("blockquote br h1 h2 h3 h4 h5 h6 p pre".split(), -0.2),
    OTHER_TAG: -1.0,
    MENU_ITEM: -2.0,
    BOILERPLATE: -2.0,
    WORDS: 1.0,
    LINK_WORDS: 0.1,
}

# Strength of the prior, as a pseudocount of labelled tokens per kind.
_PRIOR_TOKENS = 10
_MIN_WEIGHT = 0.05

# Assumed fraction of incorrect labels. Without it, the penalty for a tag that never appears
# inside an article would grow without bound as the corpus grows.
_LABEL_NOISE = 0.01


def fit_token_weights(pages: DataFrame, known_text: str | None = None) -> Weights:
    """Fit weights on labelled pages from each token kind's odds of appearing in the article.

    Each task emits only aggregated counts for a fixed set of token kinds. If no pages are
    labelled, the result is :data:`PRIOR_WEIGHTS`.

    Args:
        known_text: Column with the ground-truth main text, one block per line. A page is
            unlabelled if this text is null or not found in it. By default, labels come from the
            page's markup.
    """
    limit_arrow_batches(pages.sparkSession)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page, *article in zip(*batch.columns):
                tokens = _tokenize_page(page)
                if article:
                    tokens = _label_article_tokens(_decode_utf8(*article), tokens)
                if any(token.marked for token in tokens):
                    for token in tokens:
                        counts[token.kind, token.marked] += token.count
        if counts:
            kinds, labels = zip(*counts)
            yield pa.record_batch(
                {"kind": kinds, "marked": labels, "count": [*counts.values()]}
            )

    if known_text is None:
        labelled = pages.filter(col("html").rlike("(?i)<(article|main)")).select(
            utf8("html")
        )
    else:
        labelled = pages.filter(isnotnull(known_text)).select(
            utf8("html"), utf8(known_text)
        )
    partial_counts = labelled.mapInArrow(
        count_partition_tokens, "kind string, marked boolean, count long"
    )
    totals = partial_counts.groupBy("kind", "marked").sum("count").collect()
    return _compute_log_odds_weights(
        Counter({(kind, marked): count for kind, marked, count in totals})
    )


def _label_article_tokens(article: str, tokens: list[Token]) -> list[Token]:
    """Return the tokens with ``marked`` set on the block span that best matches the article."""
    article_lines = {" ".join(line.split()) for line in article.split("\n")}
    match_scores = [
        len(token.text.split()) * (1 if line in article_lines else -1)
        for line, block in _iter_blocks(tokens)
        for token in block
    ]
    start, end = find_max_subarray(match_scores)
    return [
        token._replace(marked=start <= index < end)
        for index, token in enumerate(tokens)
    ]


def _compute_log_odds_weights(counts: Counter) -> Weights:
    """Compute each token kind's log odds of being in an article, relative to plain words (1).

    Weights are shrunk towards the prior and keep their signs: words positive, tags negative.
    """

    def log_odds(kind: str) -> float:
        inside = counts[kind, True]
        outside = counts[kind, False]
        smoothing = 1 + _LABEL_NOISE * (inside + outside)
        return math.log((inside + smoothing) / (outside + smoothing))

    weights = {}
    for kind, prior in PRIOR_WEIGHTS.items():
        n_tokens = counts[kind, True] + counts[kind, False]
        learned = (
            log_odds(kind) / max(log_odds(WORDS), 1.0) if prior > 0 else log_odds(kind)
        )
        clamped = max(learned, _MIN_WEIGHT) if prior > 0 else min(learned, -_MIN_WEIGHT)
        weights[kind] = (n_tokens * clamped + _PRIOR_TOKENS * prior) / (
            n_tokens + _PRIOR_TOKENS
        )
    return weights


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the slice bounds of the first maximum-sum subarray, or (0, 0) if none is positive."""
    best_span = (0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_span, best_total = (start, index + 1), total
    return best_span


def select_main_text(tokens: Sequence[Token], weights: Weights) -> str:
    """Return blocks overlapping the top-scoring span, one per line, with whitespace collapsed."""
    start, end = find_max_subarray(
        [weights[token.kind] * token.count for token in tokens]
    )
    if start == end:
        return ""
    while start > 0 and not tokens[start - 1].ends_block:
        start -= 1
    while end < len(tokens) and not tokens[end].ends_block:
        end += 1
    return "\n".join(line for line, _ in _iter_blocks(tokens[start:end]) if line)


def _iter_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, list[Token]]]:
    """Yield ``(text, tokens)`` for each block and each sequence of tags between blocks."""
    for _, group in groupby(tokens, key=lambda token: token.ends_block):
        block = list(group)
        yield " ".join("".join(token.text for token in block).split()), block


def extract_main_text(pages: DataFrame, weights: Weights = PRIOR_WEIGHTS) -> DataFrame:
    """Add or replace ``text`` with the article from each row's full ``html``, without a shuffle.

    The text is empty for null, empty or boilerplate-only pages. Malformed HTML is parsed on a
    best-effort basis. Ties between spans are broken in favour of the earlier one.
    """
    limit_arrow_batches(pages.sparkSession)

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (select_main_text(_tokenize_page(page), weights) for page in htmls),
            pa.string(),
        )

    return pages.withColumn("text", extract(utf8("html")))


def _tokenize_page(page: pa.BinaryScalar) -> list[Token]:
    return tokenize(_decode_utf8(page))


def _decode_utf8(text: pa.BinaryScalar) -> str:
    return text.as_py().decode("utf-8-sig", errors="replace")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights fitted on the same pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
