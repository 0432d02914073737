"""Detect and remove benchmark (test set) contamination in training documents.

Benchmark items and documents are split into words: runs of ASCII letters, digits and any non-ASCII
characters, with A to Z lowercased. Documents are matched map-side against a suffix automaton of the
items, so the corpus is never shuffled, and words are compared exactly rather than by hash.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
    zip_with,
)

from offermill.llm.arrays import (
    byte_view,
    chunks,
    list_array,
    list_view,
    list_parent_indices,
    concat_ranges,
    reduce_lists,
    struct_array,
)
from offermill.llm.frames import make_arrow_udf, unique_column_name
from offermill.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from offermill.llm.words import NOT_ALPHANUMERIC, EncodedWords, split_words
from offermill.workspace import checkpointed

WINDOW_WORDS = 10
# Bytes of benchmark text per automaton. The automaton uses about 10x this much memory in a task.
BLOCK_BYTES = 8 << 20
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_CONTAMINATION_SCHEMA = f"n_words BIGINT, n_hit BIGINT, longest_match INT, item_ids ARRAY<STRING>, spans {_SPANS_TYPE}"


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_coverage: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with their overlap with `items_df`, a table of `item_id` and `text`.

    A match is a hit if it reaches `window_words` words or the fraction `item_coverage` of its item.
    Adds `n_words`; `n_hit`, the number of words in hits; `longest_match`, in words, whether or not
    it is a hit; `item_ids`, as sorted strings; and `spans`, the byte ranges of the hit words.

    The total item size is computed first. Above `block_bytes`, items are hash-partitioned into
    blocks of about that size, and the corpus is scanned once per block. Null text has no words. An
    item without words matches nothing; one with a null id matches but is omitted from `item_ids`.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window_words must be positive, and item_coverage above 0 and at most 1"
        )
    temp_name = unique_column_name(docs_df, "_found")
    matches = col(temp_name)
    docs_df = docs_df.withColumns(
        {
            "longest_match": lit(0),
            "item_ids": array().cast("array<string>"),
            "spans": array().cast(_SPANS_TYPE),
        }
    )
    for block_index, block in enumerate(_iter_item_blocks(items_df, block_bytes)):
        if block_index:
            docs_df = checkpointed(docs_df)
        matcher = _BenchmarkMatcher(block, window_words, item_coverage)
        merged_columns = {
            "n_words": matches.n_words,
            "n_hit": matches.n_hit,
            "longest_match": greatest("longest_match", matches.longest_match),
            "item_ids": sort_array(
                array_union("item_ids", array_compact(matches.item_ids))
            ),
            "spans": matches.spans,
        }
        docs_df = (
            docs_df.withColumn(temp_name, matcher.findings())
            .withColumns(merged_columns)
            .drop(temp_name)
        )
    return docs_df


def remove_contamination(
    annotated_df: DataFrame, max_hit_ratio: float = 0.5
) -> DataFrame:
    """Replace each span of `text` reported by `find_contamination` with a newline.

    Documents with more than `max_hit_ratio` of their words in hits are considered mostly benchmark
    data and dropped. Texts without spans, including nulls, are left unchanged.
    """
    text_bytes = col("text").cast("binary")
    spans = col("spans")
    starts = concat(array(lit(0)), spans["end"]).cast("array<int>")
    ends = concat(spans["start"], array(octet_length("text"))).cast("array<int>")
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    cleaned_text = when(size(spans) == 0, col("text")).otherwise(
        array_join(clean_segments, "\n")
    )
    filtered_df = annotated_df.filter(col("n_hit") <= max_hit_ratio * col("n_words"))
    return filtered_df.withColumn("text", cleaned_text)


def _iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items_df = items_df.select(col("item_id").cast("string"), "text").distinct()
    n_bytes = items_df.select(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = (n_bytes or 0) // block_bytes + 1
    for block_index in range(n_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_index
        ).toArrow()


class _BenchmarkMatcher:
    """A suffix automaton over a block of items, with an inverted index from windows to items.

    An item's windows are its shortest word n-grams that count as a hit.
    """

    def __init__(self, items: pa.Table, window_words: int, item_coverage: float):
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.distinct
        self._automaton = SuffixAutomaton(
            words.ids[start:end].tolist() for start, end in pairwise(words.bounds)
        )
        states, lengths = self._automaton.match(words.ids, words.bounds)
        word_to_item = list_parent_indices(words.bounds)
        coverage_words = np.ceil(np.round(item_coverage * np.diff(words.bounds), 9))
        widths = np.clip(coverage_words, 1, window_words).astype(int)[word_to_item]
        self._windows = []
        for width in np.unique(widths):
            state_to_window = self._automaton.suffix_states(width)
            is_end = (widths == width) & (lengths >= width)
            windows, window_items = _distinct_pairs(
                state_to_window[states[is_end]], word_to_item[is_end]
            )
            self._windows.append((width, state_to_window, windows, window_items))

    def findings(self) -> Column:
        """Return this block's matches in `text`, merged with the `spans` of previous blocks."""

        def scan_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch, spans in batches:
                for texts in chunks(batch):
                    yield self._scan(texts, spans[: len(texts)])
                    spans = spans[len(texts) :]

        return make_arrow_udf(scan_batches, _CONTAMINATION_SCHEMA)("text", "spans")

    def _scan(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC)
        symbols = (
            pc.index_in(words.distinct, self._vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        states, lengths = self._automaton.match(symbols[words.ids], words.bounds)
        text_offsets = byte_view(texts)[1]
        word_to_text = list_parent_indices(words.bounds)
        is_hit = _spans_to_hit_mask(words, previous_spans, text_offsets)
        matched_texts = [np.empty(0, int)]
        matched_items = [np.empty(0, int)]
        for width, state_to_window, windows, window_items in self._windows:
            ends = np.flatnonzero(lengths >= width)
            ends = ends[np.isin(state_to_window[states[ends]], windows)]
            for shift in range(width):
                is_hit[ends - shift] = True
            text_indices, matched_windows = _distinct_pairs(
                word_to_text[ends], state_to_window[states[ends]]
            )
            item_starts = np.searchsorted(windows, matched_windows)
            n_items = np.searchsorted(windows, matched_windows, "right") - item_starts
            matched_texts.append(np.repeat(text_indices, n_items))
            matched_items.append(window_items[concat_ranges(item_starts, n_items)])
        text_indices, item_indices = _distinct_pairs(
            np.concatenate(matched_texts), np.concatenate(matched_items)
        )
        item_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return struct_array(
            n_words=np.diff(words.bounds),
            n_hit=reduce_lists(is_hit, words.bounds),
            longest_match=reduce_lists(lengths, words.bounds, np.maximum),
            item_ids=list_array(self._item_ids.take(item_indices), item_offsets),
            spans=_hit_mask_to_spans(words, is_hit, text_offsets[word_to_text]),
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 1 << 32)


def _hit_mask_to_spans(
    words: EncodedWords, is_hit: np.ndarray, parent_offsets: np.ndarray
) -> pa.Array:
    """Return the byte ranges of consecutive hit words in each text."""
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[:-1] & is_hit[1:]
    continues_span[words.bounds] = False
    first = np.flatnonzero(is_hit & ~continues_span[:-1])
    last = np.flatnonzero(is_hit & ~continues_span[1:])
    text_start = parent_offsets[first]
    spans = struct_array(
        start=words.starts[first] - text_start, end=words.ends[last] - text_start
    )
    return list_array(spans, np.searchsorted(first, words.bounds))


def _spans_to_hit_mask(
    words: EncodedWords, span_lists: pa.Array, text_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte spans to a per-word hit mask; the inverse of `_hit_mask_to_spans`."""
    spans, offsets = list_view(span_lists)
    text_start = text_offsets[list_parent_indices(offsets)]
    first, end = (
        np.searchsorted(words.starts, text_start + np.array(field))
        for field in spans.flatten()
    )
    is_hit = np.zeros(len(words.ids), bool)
    is_hit[concat_ranges(first, end - first)] = True
    return is_hit
