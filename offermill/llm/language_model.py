"""Score documents by their likelihood under a recurrent language model trained on a corpus.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token added per document.
Every token of the training corpus is counted under a 64-bit key, in a table that stays distributed.
The most frequent words each have a dedicated network symbol. Other words share one symbol per
suffix bucket, and that symbol's probability is divided among them according to their counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    struct,
)

from offermill.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    chunks,
    list_array,
    reduce_lists,
    struct_array,
)
from offermill.llm.averaging import train_and_average
from offermill.llm.frames import make_arrow_udf, hash_uniform
from offermill.llm.gru import END, Gru, Trainer
from offermill.llm.words import split_and_hash_words
from offermill.operators.distribution import skew_join
from offermill.workspace import stored

# Each task holds counts for at most this many words (4 MB). The rest are looked up with a join.
_TASK_WORDS = 250_000
# A word's suffix bucket is its last two bytes modulo this prime, stored in the low byte of its key.
_N_ENDINGS = 251
_WARM_UP_TOKENS, _WARM_UP_UPDATES = 1_000_000, 400
_WARM_UP_RATE, _CORPUS_RATE = 0.02, 0.005
# Symbols are compact, so the network can batch the texts of several chunks together.
_NETWORK_BYTES = 8 * CHUNK_BYTES
# Tokenisation is fastest when the text fits in the CPU cache.
_CACHED_BYTES = 256 << 10
_PARTIAL_SCORES = "n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, log_shares DOUBLE, rare ARRAY<BIGINT>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words of a corpus and the mapping from words to network symbols."""

    words: pd.Index
    counts: np.ndarray
    n_ends: int
    word_symbols: np.ndarray
    """Dedicated symbols for the leading entries of `words`."""
    ending_symbols: np.ndarray
    masses: np.ndarray
    """Sum of count + 1 over each symbol's words. Each suffix bucket includes one unseen word."""

    def symbols(
        self, word_keys: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Encode tokenised texts as symbols. `ranks` is each word's index in `self.words`, or -1."""
        has_word_symbol = (ranks >= 0) & (ranks < len(self.word_symbols))
        lookup = np.append(self.ending_symbols, self.word_symbols)
        symbols = lookup[
            np.where(has_word_symbol, _N_ENDINGS + ranks, word_keys & 0xFF)
        ]
        return np.insert(symbols, offsets[1:], END)

    def streams(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the encoded texts in chunks of bounded size, split at document boundaries."""
        get_ranks = self.words[: len(self.word_symbols)].get_indexer
        for batch in chunks(texts, _NETWORK_BYTES):
            tokenised = map(_word_keys, chunks(batch, _CACHED_BYTES))
            yield np.concatenate(
                [
                    self.symbols(keys, offsets, get_ranks(keys))
                    for keys, offsets in tokenised
                ]
            )


@dataclass(frozen=True)
class LanguageModel:
    """The result of `fit_language_model`. `word_counts` maps each `word` key to its count `n`."""

    word_counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    network: Gru
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    n_words: int = 768,
    n_classes: int = 24,
    n_units: int = 16,
    n_passes: int = 1,
) -> LanguageModel:
    """Count all tokens in `docs` and train the network on them for `n_passes` epochs.

    The `n_words` most frequent words get dedicated symbols. In each epoch, every partition trains a
    copy of the network and the weights are averaged. Averaging requires a common starting point, so
    the network is first warmed up on about a million tokens. Duplicate rows are counted each time,
    and a null text counts as a single end token.
    """
    docs = docs.select("doc_id", "text")
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word BIGINT, n BIGINT"
    )
    word_counts = stored(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    occurrences, distinct = _build_histograms(word_counts)
    n_docs = docs.count()
    n_tokens = int(occurrences.sum()) + n_docs
    n_distinct = int(distinct.sum()) + min(n_docs, 1)
    top_words = _get_most_frequent_words(word_counts, distinct.sum(axis=0))
    lexicon = _build_lexicon(
        top_words, (occurrences + distinct).sum(axis=1) + 1, n_docs, n_words
    )
    network = Gru(_compute_frequency_classes(lexicon.masses, n_classes), n_units)

    def warm_up(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        streams = [
            stream for batch in batches for stream in lexicon.streams(batch["text"])
        ]
        trainer = Trainer(network, weights, n_lanes=128)
        while streams and trainer.n_updates < _WARM_UP_UPDATES:
            trainer.read(np.concatenate(streams), _WARM_UP_RATE)
        return sum(map(len, streams))

    def train_partition(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        trainer = Trainer(network, weights, n_lanes=512)
        n_processed = 0
        for batch in batches:
            for stream in lexicon.streams(batch["text"]):
                trainer.read(stream, _CORPUS_RATE)
                n_processed += len(stream)
        return n_processed

    sample_key = hash_uniform("doc_id", "text")
    sample = (
        docs.where(sample_key * n_tokens < _WARM_UP_TOKENS)
        .repartition(1)
        .sortWithinPartitions(sample_key)
    )
    weights = train_and_average(
        sample, network.initial_weights(lexicon.masses), warm_up
    )
    for _ in range(n_passes):
        weights = train_and_average(docs.select("text"), weights, train_partition)
    return LanguageModel(word_counts, n_tokens, n_distinct, lexicon, network, weights)


def score_documents(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each full text and return the scores alongside the columns named in `keep`.

    `score` is the text's log10 probability under the model, and `base_score` is the same under
    add-one smoothed unigram counts. `n_tokens` includes the end token, so it is 1 for a null or
    empty text. `n_known` counts the tokens seen in training. Texts are only shuffled if `keep`
    includes them.
    """
    score_udf = _make_partial_scorer(model.lexicon, model.network, model.weights)
    partial_scores = stored(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            struct(*keep).alias("kept"),
            score_udf("text").alias("scores"),
        ).select("row_no", "kept", "scores.*")
    )
    rare_words = partial_scores.select("row_no", explode("rare").alias("word"))
    rare_word_stats = (
        skew_join(rare_words, model.word_counts.hint("shuffle_hash"), ["word"])
        .groupBy("row_no")
        .agg(count("*").alias("n_rare"), F.sum(log1p("n")).alias("log_rare"))
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    unigram_log_prob = log_counts - col("n_tokens") * log(
        model.n_tokens + model.n_distinct + 1
    )
    score_cols = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + coalesce("n_rare", lit(0)),
        "base_score": unigram_log_prob / log(10),
        "score": (log_counts + col("log_shares")) / log(10),
    }
    passthrough_cols = {
        name: col("kept")[name] for name in keep if name.lower() not in score_cols
    }
    joined = partial_scores.join(rare_word_stats, "row_no", "left")
    return joined.select(
        [column.alias(name) for name, column in (passthrough_cols | score_cols).items()]
    )


def _make_partial_scorer(lexicon: Lexicon, network: Gru, weights: np.ndarray):
    """Build a UDF whose scores omit only the counts of `rare` words (those not in the lexicon).

    A token's probability is (count + 1) * (symbol probability / symbol mass). The logs of these
    two factors are summed in `log_counts` and `log_shares` respectively.
    """
    log_masses = np.log(lexicon.masses)
    log_counts = np.append(np.log1p(lexicon.counts), 0)

    def encode_chunk(texts: pa.Array) -> tuple:
        word_keys, offsets = _word_keys(texts)
        ranks = lexicon.words.get_indexer(word_keys)
        symbols = lexicon.symbols(word_keys, offsets, ranks)
        n_tokens = np.diff(offsets) + 1
        rare_indices = np.flatnonzero(ranks < 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        return (
            symbols,
            n_tokens,
            np.diff(offsets - rare_offsets) + (lexicon.n_ends > 0),
            reduce_lists(log_counts[ranks], offsets) + log(lexicon.n_ends + 1),
            reduce_lists(log_masses[symbols], lengths_to_offsets(n_tokens)),
            list_array(word_keys[rare_indices], rare_offsets),
        )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in chunks(batch, _NETWORK_BYTES):
                *numeric_fields, rare_words = zip(
                    *map(encode_chunk, chunks(texts, _CACHED_BYTES))
                )
                symbols, n_tokens, n_known, log_count, log_mass = map(
                    np.concatenate, numeric_fields
                )
                log_probs = network.log_likelihoods(
                    weights, symbols, lengths_to_offsets(n_tokens)
                )
                yield struct_array(
                    n_tokens=n_tokens,
                    n_known=n_known,
                    log_counts=log_count,
                    log_shares=log_probs - log_mass,
                    rare=pa.concat_arrays(rare_words),
                )

    return make_arrow_udf(score_batches, _PARTIAL_SCORES)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch["text"], _NETWORK_BYTES):
            keys = np.concatenate(
                [_word_keys(chunk)[0] for chunk in chunks(texts, _CACHED_BYTES)]
            )
            yield pa.record_batch(list(np.unique_counts(keys)), ["word", "n"])


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit key of each word and the offsets that delimit the texts."""
    hashes, suffixes, offsets = split_and_hash_words(texts)
    return (hashes << 8 | suffixes % _N_ENDINGS).view(np.int64), offsets


def _build_histograms(word_counts: DataFrame) -> np.ndarray:
    """Count occurrences and distinct words by suffix bucket and floor(log2(count))."""
    histograms = np.zeros((2, _N_ENDINGS, 64), np.int64)
    bins = word_counts.groupBy(col("word").bitwiseAND(0xFF), length(F.bin("n")) - 1)
    for suffix, exponent, *totals in bins.agg(F.sum("n"), count("*")).collect():
        histograms[:, suffix, exponent] = totals
    return histograms


def _get_most_frequent_words(
    word_counts: DataFrame, log2_histogram: np.ndarray
) -> pa.Table:
    """Collect up to `_TASK_WORDS` words by descending count, using a power-of-two count cutoff."""
    exponent = int((log2_histogram[::-1].cumsum() > _TASK_WORDS).sum())
    top_words = word_counts.where(col("n") >= 1 << exponent).toArrow()
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])


def _build_lexicon(
    top_words: pa.Table, suffix_masses: np.ndarray, n_docs: int, n_words: int
) -> Lexicon:
    """Build a lexicon with the end symbol first and the rest numbered by descending mass."""
    word_keys = top_words["word"].to_numpy()
    counts = top_words["n"].to_numpy()
    word_masses = counts[:n_words] + 1
    assigned_masses = np.bincount(word_keys[:n_words] & 0xFF, word_masses, _N_ENDINGS)
    masses = np.concatenate([word_masses, suffix_masses - assigned_masses])
    order = np.argsort(-masses, kind="stable")
    symbols = np.split(np.argsort(order).astype(np.int32) + 1, [len(word_masses)])
    masses = np.append(n_docs + 1, masses[order])
    return Lexicon(pd.Index(word_keys), counts, n_docs, *symbols, masses)


def _compute_frequency_classes(masses: np.ndarray, n_classes: int) -> np.ndarray:
    """Return class bounds that balance total sqrt frequency, so common symbols get small classes."""
    sqrt_masses = np.sqrt(masses)
    class_ids = (np.cumsum(sqrt_masses) - sqrt_masses) * n_classes // sqrt_masses.sum()
    return np.append(np.flatnonzero(np.diff(class_ids, prepend=-1)), len(masses))
