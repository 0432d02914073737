"""Vectorised splitting of text batches into dictionary-encoded or hashed words."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from offermill.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    byte_view,
    mix64,
    concat_ranges,
    reduce_lists,
)

# Word separators. All are ASCII, so multi-byte characters are never split.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

_LOWER_CASE = bytes(range(256)).lower()
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a text batch, so expensive work runs once per distinct word."""

    distinct: pa.Array
    """Dictionary of distinct words, as bytes."""
    ids: np.ndarray
    """Index into `distinct` for each word occurrence."""
    bounds: np.ndarray
    """Word offsets per text: text `i` spans words `bounds[i]:bounds[i + 1]`."""
    starts: np.ndarray
    """Start offset of each word in the batch's byte buffer."""
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        """Count the occurrences of each word in `distinct`."""
        return np.bincount(self.ids, minlength=len(self.distinct))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which is aligned with `distinct`, over the words of each text."""
        return reduce_lists(values.take(self.ids, axis=0), self.bounds)


def split_words(
    texts: pa.Array, separators: bytes, lower_case: bool = True
) -> EncodedWords:
    """Split on `separators` and dictionary-encode non-empty words. `lower_case` is ASCII-only."""
    raw, starts, ends, word_offsets = _find_words(texts, separators)
    word_bytes = raw.translate(_LOWER_CASE if lower_case else None, separators)
    encoded = binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), word_offsets, starts, ends
    )


class HashedWords(NamedTuple):
    """Hashed words of a text batch. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    endings: np.ndarray
    """The last two bytes of each word, packed into a uint16."""
    bounds: np.ndarray


def split_and_hash_words(texts: pa.Array) -> HashedWords:
    """Split on whitespace and hash the ASCII-lowercased words. Much faster than `split_words`."""
    raw, starts, ends, word_offsets = _find_words(texts, WHITE_SPACE)
    raw = raw.translate(_LOWER_CASE)
    lengths = ends - starts
    suffix_lengths = np.minimum(lengths, 2)
    suffixes = (
        _uint64_windows(raw)[ends - suffix_lengths] & _BYTE_PREFIX_MASKS[suffix_lengths]
    )
    return HashedWords(
        _hash_spans(raw, starts, lengths), suffixes.astype(np.uint16), word_offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a deterministic, platform-independent 64-bit hash of each word."""
    data, offsets = byte_view(words)
    return _hash_spans(data.tobytes(), offsets[:-1], np.diff(offsets))


def _find_words(texts: pa.Array, separators: bytes) -> tuple:
    """Return the batch's bytes, word start and end byte offsets, and word offsets per text."""
    data, text_offsets = byte_view(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return raw, starts, ends, np.searchsorted(starts, text_offsets)


def _uint64_windows(raw: bytes) -> np.ndarray:
    """Return the zero-padded 8-byte window at each byte offset as a little-endian uint64."""
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))


def _hash_spans(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte block hashes, each salted with the remaining length."""
    blocks = _uint64_windows(raw)

    def hash_blocks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        masked_blocks = blocks[offsets] & _BYTE_PREFIX_MASKS[np.minimum(n_remaining, 8)]
        return mix64(masked_blocks + n_remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
    )
    return hashes
