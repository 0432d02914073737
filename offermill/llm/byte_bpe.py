"""Byte-level BPE encoding, backed by the `tokenizers` library, and decoding.

The library maps each byte to one printable character. Encoding deduplicates the words of an Arrow
batch, tokenizes each once and copies its ids to every occurrence. Decoding inverts the byte mapping.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from offermill.llm.arrays import (
    CHUNK_BYTES,
    binary_array,
    lengths_to_offsets,
    byte_view,
    chunks,
    list_array,
    list_view,
    list_parent_indices,
    concat_ranges,
    struct_array,
)
from offermill.llm.frames import make_arrow_udf, make_chunked_udf, with_struct_fields
from offermill.llm.vocabulary import read_pieces

# Non-ASCII Unicode White_Space characters, which the split pattern's `\s` also matches.
_MULTIBYTE_SPACES = [chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES
]
# The library's memory usage is about 100x the size of its input text.
_BYTES_PER_CALL = 8 << 10
_WORDS_AT_ONCE, _IDS_AT_ONCE = 1 << 16, 1 << 18


def bytes_to_unicode() -> str:
    """Map each byte to a character: itself if visible in Latin-1, else the next from U+0100."""
    fallback_codes = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return "".join(
        chr(byte if is_visible[byte] else next(fallback_codes)) for byte in range(256)
    )


class ByteBpe:
    """A byte-level BPE codec whose token ids are also the merge ranks.

    Texts are pre-tokenized with the GPT-2 pattern, and no string is treated as a special token.
    """

    def __init__(self, pieces: Sequence[bytes]):
        byte_to_char = bytes_to_unicode()
        self._tokens = [
            piece.decode("latin-1").translate(byte_to_char) for piece in pieces
        ]
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_char)}
        token_bytes = "".join(self._tokens).translate(char_to_byte).encode("latin-1")
        self._bytes = np.frombuffer(token_bytes, np.uint8)
        self._lengths = np.array([len(token) for token in self._tokens], np.int32)
        self._starts = lengths_to_offsets(self._lengths)[:-1]

    @classmethod
    def from_rank_file(cls, path: str | None = None) -> "ByteBpe":
        """Load the vocabulary from a `.tiktoken` file; see `read_pieces` for the default."""
        return cls(read_pieces(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null gives an empty array; invalid UTF-8 becomes U+FFFD."""

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = None
            for batch in batches:
                tokenizer = tokenizer or self._tokenizer()
                for texts in chunks(batch, 2 * CHUNK_BYTES):
                    yield from self._encode_chunk(tokenizer, texts)

        return make_arrow_udf(encode_texts, "array<int>")(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text.

        Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens.
        An incomplete character, such as at the edge of a slice of ids, becomes U+FFFD.
        """
        decoded = make_chunked_udf(self.decode_bytes, "binary", _IDS_AT_ONCE)(ids)
        return make_valid_utf8(decoded.cast("string"))

    def offsets(self, ids: Column) -> Column:
        """Return each token's span in the text as code point offsets [`start`, `end`).

        A character split across tokens is included in the span of each of them.
        """
        schema = "array<struct<start: int, end: int>>"
        return make_chunked_udf(self._offsets, schema, _IDS_AT_ONCE)(ids)

    def decode_bytes(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow batch of token id lists to bytes, treating null lists as empty."""
        ids, offsets = list_view(id_lists)
        data, token_offsets = self._spell(ids.to_numpy())
        return binary_array(data, token_offsets[offsets]).cast(pa.binary())

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._tokens):
            raise ValueError(f"token ids must be from 0 to {len(self._tokens) - 1}")
        lengths = self._lengths[ids]
        return self._bytes[
            concat_ranges(self._starts[ids], lengths)
        ], lengths_to_offsets(lengths)

    def _offsets(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = list_view(id_lists)
        data, token_offsets = self._spell(ids.to_numpy())
        cumulative_chars = lengths_to_offsets(data & 0xC0 != 0x80)
        text_start = cumulative_chars[token_offsets[offsets]][
            list_parent_indices(offsets)
        ]
        start = cumulative_chars[token_offsets[:-1] + 1] - 1 - text_start
        end = cumulative_chars[token_offsets[1:]] - text_start
        spans = struct_array(start=start.astype(np.int32), end=end.astype(np.int32))
        return list_array(spans, offsets)

    def _tokenizer(self) -> Tokenizer:
        """Build the tokenizer. Rank files list no merges, so each pair takes its result's rank."""
        vocab = {token: rank for rank, token in enumerate(self._tokens)}
        merges = [
            (token[:split], token[split:])
            for token in self._tokens
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        ]
        tokenizer = Tokenizer(
            models.BPE(vocab, merges, cache_capacity=0, ignore_merges=True)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return tokenizer

    def _encode_chunk(
        self, tokenizer: Tokenizer, texts: pa.Array
    ) -> Iterator[pa.Array]:
        distinct_words, word_id_lists = _dictionary_encode_words(texts)
        encoded = [np.empty(0, np.int32)]
        for chunk in chunks(distinct_words, _BYTES_PER_CALL):
            encoding = tokenizer.encode(chunk.to_pylist(), is_pretokenized=True)
            encoded.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(encoded)
        # Tokens cover their words byte for byte, so token lengths give each word's offset in `ids`.
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._lengths[ids]), byte_view(distinct_words)[1]
        )
        n_ids = np.diff(id_offsets)
        for chunk in chunks(word_id_lists, _WORDS_AT_ONCE):
            word_ids, offsets = list_view(chunk)
            word_ids = word_ids.to_numpy()
            gathered_ids = ids[concat_ranges(id_offsets[word_ids], n_ids[word_ids])]
            yield list_array(gathered_ids, lengths_to_offsets(n_ids[word_ids])[offsets])


def encode_documents(
    docs_df: DataFrame, codec: ByteBpe, with_offsets: bool = False
) -> DataFrame:
    """Add `token_ids` (empty for null or empty text) and, optionally, their `offsets`."""
    docs_df = docs_df.withColumn("token_ids", codec.encode(col("text")))
    return (
        docs_df.withColumn("offsets", codec.offsets(col("token_ids")))
        if with_offsets
        else docs_df
    )


def with_round_trip_checks(docs_df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Encode and decode each text in one pass, adding checksums to verify a lossless round trip.

    Adds `token_ids`, `n_tokens`, `ids_sha256` over the ids as little-endian 32-bit integers, and
    `decoded_sha256`, which equals the SHA-256 of the text. Null text is treated as empty.
    """

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids, offsets = list_view(id_lists)
        return struct_array(
            token_ids=id_lists,
            n_tokens=np.diff(offsets),
            ids_sha256=_sha256(ids.to_numpy().astype("<u4"), offsets),
            decoded_sha256=_sha256(*byte_view(codec.decode_bytes(id_lists))),
        )

    schema = "token_ids ARRAY<INT>, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    return with_struct_fields(
        docs_df,
        make_chunked_udf(compute_checksums, schema, _IDS_AT_ONCE)(codec.encode("text")),
    )


def _sha256(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        sha256(values[start:end]).hexdigest() for start, end in pairwise(offsets)
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct words, with leading whitespace, and each text's dictionary indices."""
    data, text_offsets = byte_view(texts)
    word_offsets = _find_word_boundaries(data, text_offsets)
    words = binary_array(data, word_offsets).dictionary_encode()
    word_id_lists = list_array(
        words.indices, np.searchsorted(word_offsets, text_offsets)
    )
    return words.dictionary.cast(pa.large_string()), word_id_lists


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or line feeds after non-whitespace.

    Splitting there is safe because the split pattern never matches or looks across them.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)] + 1] = (
        False
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
