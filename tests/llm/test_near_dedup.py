"""Tests for near-duplicate detection against an all-pairs reference, and MinHash statistics."""

import random

import numpy as np
import pyarrow as pa
import pytest

from offermill.llm import near_dedup, queries
from offermill.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from offermill.llm.near_dedup import classify_near_duplicates, drop_near_duplicates
from offermill.operators.distribution import BROADCAST_LIMIT_SETTING
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    make_docs_df,
    make_edge_case_docs_df,
    generate_text,
)


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1, 1, 1], [1, 1, 2]),
        ([3, 20], [30, 7]),
        ([1000], [801]),
        ([5, 1] * 900, [6, 3] * 900),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    elements = np.tile(np.arange(len(a), dtype=np.uint64), 2)
    sig_a, sig_b = compute_signatures(
        Bags(elements, np.array(a + b), len(a) * np.arange(3)), 8192
    )
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (sig_a == sig_b).mean() == pytest.approx(similarity, abs=0.02)


def test_signature_is_independent_of_batching():
    texts = [generate_text(1, 6), "same " * 40, None, LONG_TEXT]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 64)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text], pa.string()), 5), 64)
            == signature
        ).all()


def test_corpus_clusters_match_reference(spark, corpus_dir, corpus):
    expected = brute_force.cluster_near_duplicates(corpus)
    assert len(set(expected.values())) < len(set(corpus.values()))
    assert dict(queries.near_duplicate_classes(spark, corpus_dir).collect()) == expected


def test_skewed_buckets_cluster_correctly_without_all_pairs_comparison(
    spark, configure, monkeypatch
):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    rng = random.Random(1)
    pair_counts = []
    original_verify = near_dedup._VerifiedComponents.verify

    def replace_random_words(text, n_edits):
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = str(rng.random())
        return " ".join(words)

    def count_and_verify(self, pairs):
        pair_counts.append(pairs.filter("node != other").distinct().count())
        original_verify(self, pairs)

    # Cover variants above and below the similarity threshold, shared boilerplate with a few
    # near-duplicates, and a transitive chain of overlapping texts.
    texts = [replace_random_words(generate_text(1, 200), n % 7) for n in range(300)]
    texts += [
        f"{generate_text(2, 140)} {generate_text(n, 60)}" for n in range(100, 400)
    ]
    texts += [replace_random_words(text, 3) for text in texts[-20:]]
    texts += [
        " ".join(generate_text(3, 600).split()[start : start + 100])
        for start in range(0, 400, 10)
    ]
    texts += ["same " * n for n in (104, 84, 67)] + [generate_text(4, 50)] * 300
    monkeypatch.setattr(near_dedup._VerifiedComponents, "verify", count_and_verify)
    actual = dict(
        collect_sorted(
            classify_near_duplicates(make_docs_df(spark, texts)), "doc_id", "class_id"
        )
    )
    assert actual == brute_force.cluster_near_duplicates(dict(enumerate(texts)))
    assert sum(pair_counts) < 15 * len(set(texts))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_docs_df(spark, "class_id", "_key", "node")
    near_duplicate_df = docs.filter("doc_id = 12").selectExpr(
        "NULL", "concat(upper(text), ' end')", "* EXCEPT (doc_id, text)"
    )
    deduped_df = drop_near_duplicates(docs.union(near_duplicate_df))
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "_key") == [
        (n, "theirs") for n in (0, *range(4, 13), 99, None)
    ]


def test_handles_empty_input(spark):
    assert classify_near_duplicates(make_docs_df(spark, [])).collect() == []
