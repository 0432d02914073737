"""Tests for language identification: lattice sums against enumeration, and held-out accuracy."""

from collections import Counter
from math import log, prod
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from offermill.llm import queries
from offermill.llm.language_id import fit_language_identifier, identify_languages
from offermill.llm.segmentation import Lattice, PieceTrie
from tests.builders import collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    SYLLABLES,
    make_docs_df,
    make_edge_case_docs_df,
    generate_text,
)

LABELLED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang STRING"
PIECE_PROBABILITIES = {
    b"a": 0.3,
    b"b": 0.2,
    b"ab": 0.25,
    b"ba": 0.1,
    b"abab": 0.1,
    b"bbb": 0.05,
}


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece in filter(word.startswith, PIECE_PROBABILITIES):
        yield from (
            [piece, *rest] for rest in enumerate_segmentations(word[len(piece) :])
        )


def test_lattice_sums_over_all_segmentations():
    words = {b"a": 1, b"abab": 2, b"bbbb": 3, b"babababbba": 1, b"ba": 5}
    lattice = Lattice(PieceTrie(list(PIECE_PROBABILITIES)), pa.array(list(words)))
    likelihoods, expected_counts = [], Counter()
    for word, count in words.items():
        paths = [
            (path, prod(map(PIECE_PROBABILITIES.get, path)))
            for path in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece in path:
                expected_counts[piece] += count * probability / likelihoods[-1]
    probabilities = np.array(list(PIECE_PROBABILITIES.values()))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(
        [*map(log, likelihoods)]
    )
    actual = lattice.expected_uses(probabilities, np.array(list(words.values())))
    assert actual == pytest.approx(
        [expected_counts[piece] for piece in PIECE_PROBABILITIES]
    )


def test_long_word_is_scored_without_truncation():
    lattice = Lattice(PieceTrie([b"a", b"b"]), pa.array([b"a" * 999 + b"b"]))
    assert lattice.log_likelihoods(np.array([1e-8, 1])) == pytest.approx(
        [999 * log(1e-8)]
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = dict(
        collect_sorted(
            queries.read_table(spark, corpus_dir, "documents"), "doc_id", "lang"
        )
    )
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_handles_edge_case_rows(spark):
    examples = [
        (n, generate_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    examples += [(50, None, "en"), (None, generate_text(0, 900, "de"), None)]
    identifier = fit_language_identifier(
        make_docs_df(spark, examples, LABELLED_DOCUMENTS_SCHEMA), n_rounds=2
    )
    docs = make_edge_case_docs_df(spark, "score", "_result")
    rows = identify_languages(docs, identifier).collect()
    assert len(rows) == docs.count()
    assert all(
        0 <= row.score <= 1 and row["_result"] == row["a.b"] == "theirs" for row in rows
    )
    undetermined = {
        row.text for row in rows if (row.lang_pred, row.score) == ("und", 0)
    }
    assert undetermined == {None, "", " \t\n\v\f\r", "\n\n", "123 !!! ..."}
    mostly_russian_text = f"{LONG_TEXT} {generate_text(1, 60_000, 'ru').upper()}"
    predicted = identifier.predict(pa.array([LONG_TEXT, mostly_russian_text])).field(
        "lang_pred"
    )
    assert predicted.to_pylist() == ["en", "ru"]
    assert identify_languages(docs.limit(0), identifier).collect() == []


@pytest.mark.parametrize(
    ("examples", "answer"),
    [([], ("und", 0)), ([(1, "a b", "y"), (2, "a b", "x")], ("x", 0.5))],
)
def test_handles_empty_training_set_and_tied_scores(spark, examples, answer):
    identifier = fit_language_identifier(
        make_docs_df(spark, examples, LABELLED_DOCUMENTS_SCHEMA), n_rounds=1
    )
    result_df = identify_languages(make_docs_df(spark, ["a"]), identifier)
    assert collect_sorted(result_df, "lang_pred", "score") == [answer]
