"""Document quality scoring based on line-level classification.

A conditional random field (CRF) labels each line good or bad from its features and those of
adjacent lines. A document's ``good_share`` is the length-weighted mean of its line marginals,
and its score is that share calibrated against the document labels.
"""

import math
import operator
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    xxhash64,
)

from tillstar.llm.batches import blocks, limit_arrow_batches
from tillstar.llm.corpus import read_corpus_table, utf8
from tillstar.llm.crf import ChainModel, fit_chain_model

# Character classes for byte counts. Non-ASCII bytes count as lowercase, unlisted bytes as symbols.
_CHAR_CLASSES = {
    b"l": ascii_lowercase.encode() + bytes(range(128, 256)),
    b"u": ascii_uppercase.encode(),
    b"d": digits.encode(),
    b".": b".,;:?'\"()-",
    b" ": b" \t\r\f\v",
}
_SYMBOL_CLASS = b"#"
_BYTE_TO_CLASS = b"".join(
    next(
        (name for name, members in _CHAR_CLASSES.items() if byte in members),
        _SYMBOL_CLASS,
    )
    for byte in range(256)
)
_NUM_LINE_FEATURES = 14

_LINES_AT_ONCE = 1 << 13

_SCORE_SCHEMA = "score double, good_share double, line_quality array<float>"


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF (``lines``) and a ``calibration`` model from ``good_share`` to a score."""

    lines: ChainModel
    calibration: ChainModel

    def assess(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return the score, ``good_share`` and line marginals of each text."""
        lines = _Lines.of([_extract_line_features(text) for text in texts])
        probs = self.lines.marginals_from_odds(
            lines.log_odds(self.lines.weights), lines.starts()
        )
        shares = lines.weighted_mean(probs)
        scores = self.calibration.marginals(*_build_calibration_inputs(shares))
        offsets = np.concatenate([[0], lines.counts.cumsum()]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.where(lines.counts > 0, scores, 0.0)),
                pa.array(shares),
                pa.ListArray.from_arrays(offsets, probs.astype(np.float32)),
            ],
            ["score", "good_share", "line_quality"],
        )

    def assessment(self, text: Column) -> Column:
        """Apply :meth:`assess` to a column of non-null UTF-8 bytes."""

        @arrow_udf(_SCORE_SCHEMA)
        def assess_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([self.assess(block) for _, block in blocks(texts)])

        return assess_texts(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000
) -> QualityModel:
    """Fit a model on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Line labels are inferred from document labels. All lines of a good document are labelled good.
    In a bad document, a line is labelled bad only if an initial per-line classifier agrees, since
    even low-quality pages contain some normal lines.

    Null and conflicting labels are ignored. Without any labels every text scores 0.5.

    Args:
        sample_size: Maximum number of labelled documents to train on, sampled by a hash of their
            id. Training and calibration use whole documents, as scoring does, so memory usage
            grows with the number of lines in the sample.
    """
    limit_arrow_batches(docs.sparkSession)
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("good"))
        .filter("good IN (0, 1)")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = [_extract_line_features(text.as_py()).ravel() for text in texts]
        return pa.array(features, pa.list_(pa.float32()))

    # Mark the UDF nondeterministic so it is not pushed below the join and run on every document.
    training_data = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "good",
            extract_features.asNondeterministic()(utf8()).alias("shapes"),
        )
        .filter("size(shapes) > 0")
        .orderBy(xxhash64("doc_id"), "shapes")
        .limit(sample_size)
        .toArrow()
    )
    lines = _Lines.of(
        [features.values.to_numpy() for features in training_data["shapes"]]
    )
    return _fit(lines, training_data["good"].to_numpy() == 1)


def _fit(lines: "_Lines", doc_labels: np.ndarray) -> QualityModel:
    weak_labels = doc_labels.repeat(lines.counts)
    base = _build_base_features(lines.shapes)
    all_starts = np.ones(len(weak_labels), bool)
    predictions = (
        fit_chain_model(base, all_starts, weak_labels).marginals(base, all_starts) > 0.5
    )
    starts = lines.starts()
    features = _build_context_features(lines.shapes, starts)
    crf = fit_chain_model(features, starts, weak_labels | predictions)
    shares = lines.weighted_mean(crf.marginals(features, starts))
    return QualityModel(
        crf, fit_chain_model(*_build_calibration_inputs(shares), doc_labels, 0.01)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, ``good_share`` and ``line_quality`` without a shuffle.

    ``line_quality`` holds the probability that each non-blank line is good. Null, empty and blank
    texts score 0. Each row is scored independently, using only its full text.
    """
    limit_arrow_batches(docs.sparkSession)
    assessment = model.assessment(utf8())
    return docs.withColumns(
        {name: assessment[name] for name in ("score", "good_share", "line_quality")}
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    limit_arrow_batches(docs.sparkSession)
    return docs.filter(model.assessment(utf8())["score"] >= min_score)


@dataclass(frozen=True)
class _Lines:
    """Concatenated line features (``shapes``) and per-document line ``counts`` for a batch."""

    shapes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, documents: Sequence[np.ndarray]) -> "_Lines":
        features = np.concatenate(
            [np.empty(0, np.float32), *(doc.ravel() for doc in documents)]
        )
        counts = np.array([doc.size // _NUM_LINE_FEATURES for doc in documents], int)
        return cls(features.reshape(-1, _NUM_LINE_FEATURES), counts)

    def owners(self) -> np.ndarray:
        return np.arange(len(self.counts)).repeat(self.counts)

    def starts(self) -> np.ndarray:
        return np.diff(self.owners(), prepend=-1) != 0

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``_build_context_features(...) @ weights`` in batches to limit memory usage."""
        starts = self.starts()
        logits = np.empty(len(starts))
        for offset in range(0, len(starts), _LINES_AT_ONCE):
            overlap = min(offset, 1)
            window = slice(offset - overlap, offset + _LINES_AT_ONCE + 1)
            batch_logits = (
                _build_context_features(self.shapes[window], starts[window]) @ weights
            )
            logits[offset : offset + _LINES_AT_ONCE] = batch_logits[
                overlap : overlap + _LINES_AT_ONCE
            ]
        return logits

    def weighted_mean(self, values: np.ndarray) -> np.ndarray:
        lengths = self.shapes[:, 0]
        doc_indices = self.owners()
        num_docs = len(self.counts)
        doc_lengths = np.maximum(np.bincount(doc_indices, lengths, num_docs), 1)
        return np.minimum(
            np.bincount(doc_indices, lengths * values, num_docs) / doc_lengths, 1.0
        )


def _build_base_features(line_features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(line_features)), line_features[:, 1:]])


def _build_context_features(
    line_features: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Combine each line's features with the deltas to the previous and next lines."""
    base = _build_base_features(line_features)
    prev_delta = (np.roll(base, 1, axis=0) - base) * ~starts[:, None]
    next_delta = (np.roll(base, -1, axis=0) - base) * ~np.append(starts[1:], True)[
        :, None
    ]
    return np.column_stack([base, prev_delta[:, 1:], next_delta[:, 1:], starts])


def _extract_line_features(text: bytes) -> np.ndarray:
    """Return one row per non-blank line: its byte length, then roughly unit-scale features."""
    features, seen = array("f"), set()
    for line in filter(None, map(bytes.strip, text.split(b"\n"))):
        size, classes, words = len(line), line.translate(_BYTE_TO_CLASS), line.split()
        line_features = (
            size,
            math.log(size) / 5,
            *(
                math.sqrt(classes.count(name) / size)
                for name in (b"u", b"d", b".", b" ", _SYMBOL_CLASS)
            ),
            (classes.count(_SYMBOL_CLASS + b" ") + classes.endswith(_SYMBOL_CLASS))
            / len(words),
            math.log(size / len(words)) / 2,
            1 - len(set(words)) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            classes.startswith(b"u"),
            classes.endswith(b"."),
            line in seen,
        )
        features.extend(line_features)
        seen.add(line)
    return np.frombuffer(features, np.float32).reshape(-1, _NUM_LINE_FEATURES)


def _build_calibration_inputs(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build features and start flags that reduce a CRF to logistic regression on ``shares``."""
    return np.column_stack([np.ones_like(shares), 2 * shares - 1]), np.ones(
        len(shares), bool
    )


def is_held_out() -> Column:
    """Return whether a document is in the held-out test split (one third of the documents)."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def fit_on_labelled_documents(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a model on the ``documents`` in ``data_dir``, excluding held-out ``labels``."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_on_labelled_documents(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "good_share",
    )
