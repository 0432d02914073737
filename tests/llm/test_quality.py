"""Tests for the quality classifier, including its accuracy on held-out documents."""

from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from offermill.llm import quality, queries
from offermill.llm.quality import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_edge_case_docs_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def test_predicts_held_out_labels(spark, corpus_dir, corpus):
    labels = dict(
        collect_sorted(
            queries.read_table(spark, corpus_dir, "labels"), "doc_id", "quality"
        )
    )
    predictions = queries.document_quality(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(corpus)
    for label in (0, 1):
        held_out = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert fmean(row.predicted == label for row in held_out) >= 0.9


def test_score_matches_softmax_of_mean_embedding_logits():
    model = QualityClassifier(64, 4, np.random.default_rng(1).normal(0, 1, 66 * 4 + 2))
    embeddings, output_weights, biases = model.matrices()
    texts = pa.array(EDGE_CASE_TEXTS)
    features = quality._TextFeatures(texts, 64).by_text()
    exp_logits = np.exp(
        [
            weights @ embeddings[indices] @ output_weights + biases
            for indices, weights in features
        ]
    )
    assert model.predict(texts).to_pylist() == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), 1e-5
    )


def test_distributed_training_learns_subwords_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_DOCS_PER_TASK", 20)

    def make_text(n, language="en"):
        return generate_text(n, 30, language).replace(" ", " " if n % 2 else "$$$ ")

    docs_df = make_docs_df(spark, [*map(make_text, range(60)), None])
    edge_case_labels = [(1, 1), (3, None), (None, 0)]
    labels_df = make_docs_df(
        spark, [(n, n % 2) for n in range(61)] + edge_case_labels, LABELS_SCHEMA
    )
    model, repartitioned_model = (
        fit_quality_classifier(docs_df.repartition(n), labels_df, n_rounds=1)
        for n in (1, 5)
    )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-6)
    noisy_score, clean_score = model.predict(
        pa.array([make_text(100, "de"), make_text(101)])
    ).to_pylist()
    assert noisy_score < 0.2 and clean_score > 0.8

    docs_df = make_edge_case_docs_df(spark, "score")
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)


def test_empty_training_set_yields_neutral_scores(spark):
    model = fit_quality_classifier(
        make_docs_df(spark, []), make_docs_df(spark, [], LABELS_SCHEMA), n_rounds=1
    )
    assert (
        collect_sorted(
            score_quality(make_docs_df(spark, ["text", None]), model), "score"
        )
        == [(0.5,)] * 2
    )
    assert score_quality(make_docs_df(spark, []), model).collect() == []
