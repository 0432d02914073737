"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offermill.llm import queries, queries_sql
from offermill.llm.arrays import lengths_to_offsets
from offermill.llm.decontamination import find_contamination, remove_contamination
from offermill.llm.suffix_automaton import SuffixAutomaton
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    make_docs_df,
    make_edge_case_docs_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    *(
        st.lists(st.lists(st.integers(low, 2), max_size=14), max_size=4)
        for low in (0, -1)
    )
)
def test_automaton_finds_longest_match_at_each_position(sequences, streams):
    substrings = {
        tuple(s[a:b]) for s in sequences for b in range(len(s) + 1) for a in range(b)
    } | {()}
    expected = [
        max(n for n in range(end + 1) if tuple(stream[end - n : end]) in substrings)
        for stream in streams
        for end in range(1, len(stream) + 1)
    ]
    symbols = np.array([symbol for stream in streams for symbol in stream], np.int32)
    offsets = lengths_to_offsets(np.array([*map(len, streams)], int))
    _, lengths = SuffixAutomaton(sequences).match(symbols, offsets)
    assert lengths.tolist() == expected


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir, rows_by_sql):
    expected = rows_by_sql(queries_sql.BENCHMARK_OVERLAP)
    assert any(contaminated for *_, contaminated in expected)
    assert collect_sorted(queries.benchmark_overlap(spark, corpus_dir)) == expected


@pytest.mark.parametrize(("coverage", "block_bytes"), [(1.0, 10_000), (0.5, 300)])
def test_detects_overlapping_and_short_items_across_block_sizes(
    spark, coverage, block_bytes
):
    rng = random.Random(1)

    def make_random_text(n_words):
        words = rng.choices("aAbé", k=n_words)
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    items = [(n % 25, make_random_text(rng.randint(3, 14))) for n in range(30)]
    texts = {n: make_random_text(rng.randint(0, 60)) for n in range(200)}
    result_df = find_contamination(
        make_docs_df(spark, texts.items()),
        make_docs_df(spark, items, ITEMS_SCHEMA),
        6,
        coverage,
        block_bytes,
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids)
        for row in result_df.collect()
    }
    assert actual == brute_force.measure_contamination(texts, items, 6, coverage)


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    passage = generate_text(1, 12)
    filler = f"{generate_text(2, 30, 'ru')} 😀"
    texts = [
        f"{filler} {passage.upper()}! {filler} {passage}",
        f"{passage} more",
        filler,
        None,
    ]
    result_df = find_contamination(
        make_docs_df(spark, texts), make_docs_df(spark, [passage], ITEMS_SCHEMA)
    )
    assert collect_sorted(
        remove_contamination(result_df), "doc_id", "longest_match", "text"
    ) == [
        (0, 12, f"{filler} \n! {filler} \n"),
        (2, 0, filler),
        (3, 0, None),
    ]


@pytest.mark.parametrize(
    "items",
    [
        [],
        [
            (1, None),
            (2, "?"),
            (3, "école"),
            (3, "école"),
            (None, "x"),
            (4, LONG_TEXT[-200:]),
        ],
    ],
)
def test_handles_edge_case_rows(spark, items):
    docs = make_edge_case_docs_df(spark, "spans", "_found")
    items_df = make_docs_df(spark, items, ITEMS_SCHEMA)
    rows = find_contamination(docs, items_df).collect()
    expected = brute_force.measure_contamination(
        {row.text: row.text for row in rows}, items
    )
    assert len(rows) == docs.count()
    for row in rows:
        n_words, n_hit, item_ids = expected[row.text]
        assert (row.n_words, row.n_hit, row["_found"]) == (n_words, n_hit, "theirs")
        assert row.item_ids == [item_id for item_id in item_ids if item_id != "None"]
    assert find_contamination(docs.limit(0), items_df).collect() == []
