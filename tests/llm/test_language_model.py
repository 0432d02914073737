"""Tests for the GRU language model: gradients, normalisation and held-out likelihood."""

from math import isfinite

import numpy as np
import pytest

from offermill.llm import gru, language_model, queries
from offermill.llm.arrays import lengths_to_offsets
from offermill.llm.gru import END, Gru, Trainer
from offermill.llm.language_model import fit_language_model, score_documents
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_edge_case_docs_df

NETWORK = Gru(np.array([0, 1, 3, 7]), n_units=4)


def make_random_weights():
    return np.random.default_rng(1).normal(
        0, 0.7, len(NETWORK.initial_weights(np.ones(7)))
    )


def compute_log_likelihoods(weights, sequences, network=NETWORK):
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    return network.log_likelihoods(weights, np.concatenate(sequences), offsets)


def test_gradient_matches_finite_differences(monkeypatch):
    weights = make_random_weights()
    sequences = [[3, 1, END], [6, 2, END], [4, 4, 5, 1, 3, END]]
    window = np.array([[END, *sequences[0], *sequences[1]], [END, *sequences[2]]]).T
    approx_gradient, _ = NETWORK.gradient(weights, window, NETWORK.blank_states(2))
    monkeypatch.setattr(
        gru, "_rough_exp", lambda weight, bias, states: np.exp(weight @ states.T + bias)
    )
    gradient, _ = NETWORK.gradient(weights, window, NETWORK.blank_states(2))
    assert np.linalg.norm(approx_gradient - gradient) < 0.06 * np.linalg.norm(gradient)
    central_differences = [
        (
            compute_log_likelihoods(weights - step, sequences)
            - compute_log_likelihoods(weights + step, sequences)
        ).sum()
        for step in 0.005 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(
        np.array(central_differences) / 0.01 / 12, abs=2e-4
    )


def test_next_symbol_probabilities_sum_to_one():
    scores = compute_log_likelihoods(
        make_random_weights(), [[3, 1], *([3, 1, symbol] for symbol in range(7))]
    )
    assert np.exp(scores[1:] - scores[0]).sum() == pytest.approx(1, abs=1e-5)


def test_hidden_state_is_carried_across_windows(monkeypatch):
    sequences = [
        np.random.default_rng(n).integers(1, 7, n) for n in (1, 300, 40, 40, 7)
    ]
    expected = [
        compute_log_likelihoods(make_random_weights(), [sequence])[0]
        for sequence in sequences
    ]
    monkeypatch.setattr(gru, "_SCORING_WINDOW", 3)
    assert compute_log_likelihoods(make_random_weights(), sequences) == pytest.approx(
        expected, rel=1e-5
    )


def test_training_learns_long_range_dependency():
    # The last symbol repeats the first, separated by five uninformative filler symbols.
    sequences = [[first, *[3] * 5, first, END] for first in (1, 2)]
    stream = np.concatenate(
        [sequences[n] for n in np.random.default_rng(0).integers(0, 2, 4000)]
    )
    network = Gru(np.array([0, 1, 4]), n_units=8)
    weights = network.initial_weights(np.ones(4))
    Trainer(network, weights, n_lanes=8).read(stream, rate=0.02)
    assert np.exp(compute_log_likelihoods(weights, sequences, network)).sum() > 0.9


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, corpus, monkeypatch
):
    # Lower the limit so that most words are looked up through the join.
    monkeypatch.setattr(language_model, "_TASK_WORDS", 1000)
    rows = queries.document_likelihoods(spark, corpus_dir).collect()
    training_texts = [corpus[row.doc_id] for row in rows if not row.held_out]
    expected = brute_force.compute_unigram_scores(training_texts, corpus)
    assert len(rows) == len(corpus)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id]
        )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out) / sum(
        r.n_tokens for r in held_out
    )
    assert gain > 0.3


@pytest.mark.parametrize("trained_on", ["doc_id IS DISTINCT FROM 12", "false"])
def test_handles_edge_case_rows(spark, monkeypatch, trained_on):
    monkeypatch.setattr(language_model, "_WARM_UP_UPDATES", 5)
    docs = make_edge_case_docs_df(spark, "score", "rare")
    model = fit_language_model(docs.filter(trained_on))
    rows = score_documents(docs, model, keep=("text", "rare", "score")).collect()
    training_texts = [row.text for row in docs.filter(trained_on).collect()]
    expected = brute_force.compute_unigram_scores(
        training_texts, {row.text: row.text for row in rows}
    )
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.text]
        )
        assert isfinite(row.score) and row.score < 0 and row.rare == "theirs"
    assert score_documents(make_docs_df(spark, []), model).collect() == []
