"""Tests for the linear-chain CRF and the quality classifier, using synthetic low-quality texts."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    read_input_rows,
    has_clashing_columns,
    make_prose,
    make_sentence,
    table,
    with_conflicting_columns,
    words,
)
from tillstar.llm import quality
from tillstar.llm.crf import ChainModel, fit_chain_model


def make_low_quality_text(seed: int) -> str:
    return "\n".join("$$$ ".join(words(seed + line, 30)).upper() for line in range(3))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_prose(n) if n % 3 else f"{make_sentence(n, 8)}\n{make_low_quality_text(n)}"
        for n in range(60)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (99, 1),
    ]
    return quality.fit_quality_model(
        documents(spark, [*enumerate(texts), (99, None)]),
        table(spark, labels, doc_id="int64", quality="int32"),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(length, 3)) for length in (1, 7, 2, 5)]
    expected_marginals = []
    expected_log_partition = 0.0
    for chain in chains:
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        weights = np.exp(paths @ chain @ crf.weights + transition_scores)
        expected_marginals += list(weights @ paths / weights.sum())
        expected_log_partition += np.log(weights.sum())
    starts = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    marginals, _, log_partition = crf.forward_backward(np.vstack(chains), starts)
    assert marginals[:, 1] == pytest.approx(expected_marginals)
    assert log_partition == pytest.approx(expected_log_partition)


def test_fitted_crf_outperforms_independent_labelling():
    rng = np.random.default_rng(2)
    labels = (rng.random(4000) < 0.05).cumsum() % 2
    features = np.column_stack([np.ones(4000), labels + rng.normal(size=4000)])

    def compute_accuracy(starts):
        crf = fit_chain_model(features[:2000], starts, labels[:2000])
        return ((crf.marginals(features[2000:], starts) > 0.5) == labels[2000:]).mean()

    assert (
        compute_accuracy(np.arange(2000) % 100 == 0)
        > compute_accuracy(np.ones(2000, bool)) + 0.1
    )


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    text = f"{make_sentence(500, 300)}\n\n{make_low_quality_text(500)}"
    [row] = quality.score_quality(documents(spark, [(1, text)]), model).collect()
    assert [score > 0.5 for score in row.line_quality] == [True, False, False, False]
    lengths = [len(line.encode()) for line in text.split("\n") if line]
    assert row.good_share == pytest.approx(
        np.average(row.line_quality, weights=lengths)
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    texts = [
        None,
        "",
        " \n\t",
        make_low_quality_text(700),
        make_prose(700),
        make_prose(700),
        (make_sentence(1) + "\n") * 20_000,
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    scores = {
        row.text: row.score for row in quality.score_quality(docs, model).collect()
    }
    assert [scores[text] for text in texts[:3]] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores.values())
    retained_rows = quality.filter_by_quality(
        docs.filter("nvl(length(text), 0) < 5000"), model
    ).collect()
    assert [row.text for row in retained_rows] == [make_prose(700)] * 2
    assert all(map(has_clashing_columns, retained_rows))


def test_model_fitted_without_labels_returns_neutral_score(spark):
    docs = documents(spark, [(1, make_low_quality_text(1))])
    neutral_model = quality.fit_quality_model(
        docs, table(spark, [], doc_id="int64", quality="int32")
    )
    assert quality.score_quality(docs, neutral_model).first().score == 0.5
    assert quality.score_quality(docs.limit(0), neutral_model).collect() == []


@pytest.mark.parametrize("sample_size", [20, 4000])
def test_learns_from_low_quality_text_late_in_long_documents(spark, sample_size):
    def make_text(n: int) -> str:
        suffix = (
            make_prose(100 + n, 60)
            if n % 2
            else "\n".join(make_low_quality_text(99 * n + 3 * k) for k in range(20))
        )
        return f"{make_prose(n, 100)}\n{suffix}"

    fitted_model = quality.fit_quality_model(
        documents(spark, [(n, make_text(n)) for n in range(20)]),
        table(spark, [(n, n % 2) for n in range(20)], doc_id="int64", quality="int32"),
        sample_size,
    )
    scores = fitted_model.assess([make_text(n).encode() for n in range(20, 40)]).field(
        "score"
    )
    assert scores.to_pylist() == pytest.approx([0, 1] * 10, abs=0.1)


def test_held_out_accuracy(spark, medium_tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_input_rows(medium_tables, "labels")
    }
    scored_rows = quality.score_document_quality(spark, medium_tables).collect()
    held_out_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(scored_rows) == len(read_input_rows(medium_tables, "documents"))
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in held_out_pairs
                    if true_label == label
                ]
            )
            >= 0.95
        )


def test_scores_are_independent_of_batch_size(monkeypatch):
    rng = np.random.default_rng(5)
    model = quality.QualityModel(
        ChainModel(rng.normal(size=41), rng.normal(size=(2, 2))),
        ChainModel(np.ones(2), np.zeros((2, 2))),
    )
    texts = [
        make_prose(seed, n_lines).encode()
        for seed, n_lines in enumerate([1, 6, 0, 40, 2, 7])
    ]
    single_batch_scores = model.assess(texts).field("line_quality").values.to_numpy()
    monkeypatch.setattr(quality, "_LINES_AT_ONCE", 7)
    monkeypatch.setattr("tillstar.llm.crf._POSITIONS_AT_ONCE", 7)
    multi_batch_scores = model.assess(texts).field("line_quality").values.to_numpy()
    assert np.allclose(multi_batch_scores, single_batch_scores, rtol=1e-6, atol=0)
