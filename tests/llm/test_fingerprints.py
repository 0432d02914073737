"""Tests for multiset fingerprints: parity with a Python reference and algebraic properties."""

import struct
from hashlib import sha512

import pytest
from pyspark.sql.functions import array_join, avg, expr, lit

from offermill.llm.fingerprints import (
    add_fingerprints,
    delete_paragraphs,
    fingerprint,
    from_hex,
    insert_paragraphs,
    fingerprint_similarity,
    to_hex,
)
from tests.llm.corpora import make_edge_case_docs_df


def reference_fingerprint(text):
    lanes = [0] * 64
    for paragraph in filter(None, (text or "").split("\n")):
        hashes = struct.unpack(">16I", sha512(paragraph.encode()).digest())
        for lane, value in [*enumerate(hashes), (16 + hashes[0] % 48, hashes[1] | 1)]:
            lanes[lane] = (lanes[lane] + value) % 2**32
    return struct.pack(">64I", *lanes).hex()


def test_handles_edge_case_rows(spark, capsys):
    docs = make_edge_case_docs_df(spark, "fingerprint")
    result_df = add_fingerprints(docs)
    assert [row.fingerprint for row in result_df.collect()] == [
        reference_fingerprint(r.text) for r in docs.collect()
    ]
    assert add_fingerprints(docs.limit(0)).collect() == []
    result_df.explain()
    assert not any(
        operator in capsys.readouterr().out for operator in ("Exchange", "Python")
    )


def test_fingerprint_ignores_order_but_counts_duplicates():
    assert (
        reference_fingerprint("a\nb\nb")
        == reference_fingerprint("b\n\na\nb\n")
        != reference_fingerprint("a\nb")
    )


def test_incremental_updates_are_order_independent(spark):
    stored = from_hex(lit(reference_fingerprint("a\nb\nb")))
    deleted = lit("b\nd")
    inserted = lit("c\nd")
    updated_df = spark.range(1).select(
        to_hex(insert_paragraphs(delete_paragraphs(stored, deleted), inserted)),
        to_hex(delete_paragraphs(insert_paragraphs(stored, inserted), deleted)),
    )
    assert tuple(updated_df.first()) == (reference_fingerprint("a\nb\nc"),) * 2


def test_similarity_approximates_paragraph_jaccard(spark):
    def make_paragraphs(start):
        paragraphs = expr(
            f"transform(sequence({start}, {start} + 5), n -> id || '/' || n)"
        )
        return array_join(paragraphs, "\n")

    mean_similarities = [
        avg(
            fingerprint_similarity(
                fingerprint(make_paragraphs(0)), fingerprint(make_paragraphs(start))
            )
        )
        for start in (0, 2, 6)
    ]
    identical, overlapping, disjoint = (
        spark.range(200).select(mean_similarities).first()
    )
    assert (identical, disjoint) == (1, 0) and overlapping == pytest.approx(
        0.5, abs=0.05
    )
