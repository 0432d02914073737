"""Tests for shard assignment against a pure-Python cumulative-sum reference."""

import zlib
from collections import Counter

import pytest

from offermill.llm import queries
from offermill.llm.sharding import assign_shards, write_shards
from tests.builders import collect_sorted
from tests.llm.corpora import make_docs_df, make_edge_case_docs_df


def reference_shard_assignments(sizes, n_shards):
    offset, shard_counts = 0, Counter()
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * sum(sizes))
        yield size, shard, shard_counts[shard]
        offset += size
        shard_counts[shard] += 1


def test_corpus_shards_are_contiguous_and_balanced(spark, corpus_dir, corpus):
    shards_df = queries.document_shards(spark, corpus_dir)
    rows = collect_sorted(shards_df, "doc_id", "text_crc32", "size", "shard", "slot")
    encoded = [text.encode() for _, text in sorted(corpus.items())]
    sizes = [len(text) + 16 for text in encoded]
    assert [row[1] for row in rows] == [*map(zlib.crc32, encoded)]
    assert [row[2:] for row in rows] == [*reference_shard_assignments(sizes, 40)]
    shard_sizes = [
        sum(row[2] for row in rows if row[3] == shard) for shard in range(40)
    ]
    assert all(
        abs(shard_size - sum(sizes) / 40) <= max(sizes) for shard_size in shard_sizes
    )


@pytest.mark.parametrize("n_shards", [1, 50])
def test_assign_shards_handles_edge_cases(spark, n_shards):
    docs_df = make_edge_case_docs_df(spark, "size", "slot", "_range")
    rows = collect_sorted(
        assign_shards(docs_df, n_shards), "doc_id", "size", "shard", "slot", "_range"
    )
    sizes = [
        len((text or "").encode()) + 16
        for _, text in collect_sorted(docs_df, "doc_id", "text")
    ]
    assert [row[1:] for row in rows] == [
        (*assignment, "theirs")
        for assignment in reference_shard_assignments(sizes, n_shards)
    ]


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(make_docs_df(spark, []), 3).collect() == []


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    docs_df = make_docs_df(spark, [(-(n**5), "text") for n in range(30)])
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    (shard_file,) = (tmp_path / "shards" / "shard=2").glob("*.parquet")
    doc_ids = [row.doc_id for row in spark.read.parquet(str(shard_file)).collect()]
    assert doc_ids == [-(n**5) for n in reversed(range(10))]
