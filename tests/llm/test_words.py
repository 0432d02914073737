"""Tests for word splitting, hashing and chunking of Arrow batches."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offermill.llm.arrays import chunks
from offermill.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    hash_words,
    split_and_hash_words,
    split_words,
)
from tests.llm import brute_force

TEXTS_STRATEGY = st.lists(st.none() | st.text("aZ9 _\t\n\x1c\xa0É😀", max_size=12))


@settings(deadline=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_split_words_matches_regex_reference(texts):
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    splitters = {
        WHITE_SPACE: brute_force.spaced_words,
        NOT_ALPHANUMERIC: brute_force.plain_words,
    }
    for separators, split in splitters.items():
        words = split_words(batch, separators)
        decoded = [word.decode() for word in words.distinct.take(words.ids).to_pylist()]
        assert [decoded[start:end] for start, end in pairwise(words.bounds)] == [
            *map(split, texts)
        ]
        assert len(set(hash_words(words.distinct))) == len(words.distinct)


@settings(deadline=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_word_hash_and_suffix_are_context_independent(texts):
    words = [word.encode() for text in texts for word in brute_force.spaced_words(text)]
    hashes, suffixes, _ = split_and_hash_words(pa.array(texts, pa.string()))
    assert hashes.tolist() == [hash_words(pa.array([word]))[0] for word in words]
    assert suffixes.tolist() == [int.from_bytes(word[-2:], "little") for word in words]


@settings(deadline=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_chunking_preserves_text_boundaries(texts):
    text_chunks = [
        chunk.to_pylist() for chunk in chunks(pa.array(texts, pa.string()), 10)
    ]
    assert [text for chunk in text_chunks for text in chunk] == texts
    assert all(
        len("".join(filter(None, chunk[:-1])).encode()) < 10 for chunk in text_chunks
    )
