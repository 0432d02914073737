"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offermill.llm import queries
from offermill.llm.byte_bpe import ByteBpe, encode_documents, with_round_trip_checks
from offermill.llm.vocabulary import read_pieces
from tests.builders import collect_sorted
from tests.llm.corpora import make_docs_df, make_edge_case_docs_df

# The GPT-2 split pattern.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.from_rank_file()


@pytest.fixture(scope="module")
def encode():
    ranks = {piece: rank for rank, piece in enumerate(read_pieces())}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_corpus_encode_decode_round_trip(spark, corpus_dir, corpus, encode):
    def compute_count_and_digests(text):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), sha256(packed).hexdigest(), sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sorted(corpus.items())
    ]
    assert collect_sorted(queries.token_round_trip(spark, corpus_dir)) == expected


def test_matches_tiktoken_on_mixed_whitespace_and_scripts(spark, codec, encode):
    rng = random.Random(1)
    spaces = [character for character in map(chr, range(0x3001)) if character.isspace()]
    parts = [
        *spaces,
        *" " * 20,
        *"\n" * 5,
        *"aéà…7٣'.\u180e\u200b日😀",
        "'s",
        "'ll",
        "the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [f"a{chr(code)}1{chr(code)}. {chr(code)}" for code in range(1, 0xD800, 7)]
    for row in encode_documents(make_docs_df(spark, texts), codec).collect():
        assert row.token_ids == encode(row.text), row.text


def test_multibyte_character_split_across_tokens(spark, codec):
    encoded = encode_documents(
        make_docs_df(spark, ["é", "a\U0001f9ff b"]), codec, with_offsets=True
    )
    row = (
        encoded.filter("doc_id = 1")
        .select(
            "offsets",
            codec.decode(col("token_ids")),
            codec.decode(F.slice("token_ids", 1, 2)),
        )
        .first()
    )
    offsets = [tuple(span) for span in row.offsets]
    assert len(offsets) > 3 and offsets == [
        (0, 1),
        *[(1, 2)] * (len(offsets) - 2),
        (2, 4),
    ]
    assert row[1:] == ("a\U0001f9ff b", "a\ufffd")


def test_decode_rejects_unknown_token_ids(codec):
    with pytest.raises(ValueError, match="token ids"):
        codec.decode_bytes(pa.array([[-1]]))


def test_handles_edge_case_rows(spark, codec, encode):
    docs = make_edge_case_docs_df(spark, "token_ids", "_result")
    rows = with_round_trip_checks(docs, codec).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.token_ids, row["_result"]) == (encode(row.text or ""), "theirs")
        assert row.decoded_sha256 == sha256((row.text or "").encode()).hexdigest()
    assert with_round_trip_checks(docs.limit(0), codec).collect() == []
    assert collect_sorted(
        with_round_trip_checks(make_docs_df(spark, [None]), codec), "n_tokens"
    ) == [(0,)]
