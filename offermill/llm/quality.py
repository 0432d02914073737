"""A document quality classifier based on subword embeddings.

A document is represented by the mean embedding of its words, word bigrams and per-word character
n-grams, all hashed into one embedding table. A softmax layer over that mean predicts the label
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). Case and punctuation are
preserved because they are strong signals for separating junk from prose.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod

from offermill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    byte_view,
    chunks,
    mix64,
    concat_ranges,
    reduce_lists,
)
from offermill.llm.averaging import train_and_average
from offermill.llm.frames import make_chunked_udf, hash_uniform
from offermill.llm.words import WHITE_SPACE, hash_words, split_words
from offermill.operators.distribution import AdaptiveLookup
from offermill.workspace import checkpointed

_NGRAM_LENGTHS = (2, 3, 4)
_N_LABELS = 2
_DOCS_PER_TASK = 2_000
# A task with few documents repeats them until it has run this many SGD steps in a round.
_MIN_STEPS = 2_000


@dataclass(frozen=True)
class QualityClassifier:
    """The model trained by `fit_quality_classifier`."""

    n_buckets: int
    n_dimensions: int
    weights: np.ndarray

    def matrices(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedding table, output weights and biases as views of `weights`."""
        embeddings, output, biases = np.split(
            self.weights, [self.n_buckets * self.n_dimensions, -2]
        )
        return (
            embeddings.reshape(self.n_buckets, -1),
            output.reshape(-1, _N_LABELS),
            biases,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text in a batch.

        The output layer is linear, so it is applied to the embedding table first and only scalars
        need to be averaged.
        """
        embeddings, output, biases = self.matrices()
        bucket_logits = embeddings @ (output[:, 1] - output[:, 0]).astype(np.float64)
        features = _TextFeatures(texts, self.n_buckets)
        word_sums = reduce_lists(bucket_logits[features.of_words], features.word_bounds)
        bigram_sums = reduce_lists(
            bucket_logits[features.of_pairs], features.words.bounds
        )
        mean_logits = (
            features.words.sum_by_text(word_sums) + bigram_sums
        ) / np.maximum(features.sizes(), 1)
        return pa.array((1 + np.tanh((mean_logits + biases[1] - biases[0]) / 2)) / 2)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 12_000,
    n_buckets: int = 1 << 17,
    n_dimensions: int = 8,
    n_rounds: int = 3,
    rate: float = 1.0,
) -> QualityClassifier:
    """Train on `docs` joined to `labels` on `doc_id`, ignoring any `label` that is not 0 or 1.

    With more than `max_docs` valid labels, a deterministic sample of about that many full texts is
    used. In each round, tasks run stochastic gradient descent on their partitions and the weights
    are averaged. The model does not depend on the input partitioning. With no training rows, it
    predicts 0.5 for every text.
    """
    labels = labels.select(col("doc_id").cast("long"), "label").filter(
        col("label").isin(0, 1)
    )
    n_labels = labels.count()
    sampled_labels = AdaptiveLookup(
        labels.filter(hash_uniform("doc_id") * n_labels < max_docs).distinct()
    )
    n_tasks = sampled_labels.n_rows // _DOCS_PER_TASK + 1
    train_df = checkpointed(
        sampled_labels.join_to(
            docs.select(col("doc_id").cast("long"), "text"), ["doc_id"]
        )
        .repartitionById(n_tasks, pmod(F.hash("doc_id", "text"), lit(n_tasks)))
        .sortWithinPartitions(hash_uniform("doc_id", "text"), "label")
        .select(make_valid_utf8("text").alias("text"), col("label").cast("int"))
    )
    weights = np.zeros((n_buckets + _N_LABELS) * n_dimensions + _N_LABELS, np.float32)
    model = QualityClassifier(n_buckets, n_dimensions, weights)
    output = model.matrices()[1]
    output[:] = np.random.default_rng(0).normal(0, n_dimensions**-0.5, output.shape)
    for round_idx in range(n_rounds):
        trainer = _make_sgd_trainer(
            n_buckets, n_dimensions, rate * (1 - round_idx / n_rounds), round_idx
        )
        model = replace(
            model, weights=train_and_average(train_df, model.weights, trainer)
        )
    return model


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add `score`, the probability of label 1, predicted from `text` only.

    Null texts and texts without words are scored from the biases alone.
    """
    predict_udf = make_chunked_udf(classifier.predict, "double")
    return docs.withColumn("score", predict_udf(make_valid_utf8("text")))


class _TextFeatures:
    """Embedding indices for a batch of texts: a list per distinct word and an index per bigram."""

    def __init__(self, texts: pa.Array, n_buckets: int):
        self.words = split_words(texts, WHITE_SPACE, lower_case=False)
        word_hashes = hash_words(self.words.distinct)
        hashes, self.word_bounds = _subword_hashes(self.words.distinct, word_hashes)
        self.of_words = _buckets(hashes, n_buckets)
        current = word_hashes[self.words.ids]
        previous = np.append(np.uint64(0), current)
        previous[self.words.bounds] = 0
        # Hashing the difference maps all bigrams of two identical words to the same embedding.
        self.of_pairs = _buckets(mix64(current - previous[:-1]), n_buckets)

    def sizes(self) -> np.ndarray:
        """Return the number of features in each text."""
        return self.words.sum_by_text(np.diff(self.word_bounds) + 1)

    def by_text(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding indices and their relative frequencies."""
        lengths = np.diff(self.word_bounds)
        for start, end in pairwise(self.words.bounds):
            word_ids = self.words.ids[start:end]
            subwords = self.of_words[
                concat_ranges(self.word_bounds[word_ids], lengths[word_ids])
            ]
            indices, counts = np.unique_counts(
                np.append(subwords, self.of_pairs[start:end])
            )
            yield indices, (counts / counts.sum()).astype(np.float32)


def _subword_hashes(
    words: pa.Array, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word's space-padded n-grams and the word itself, with offsets."""
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(
        space, words.cast(pa.large_string()), space, empty
    )
    code_points = np.frombuffer(
        byte_view(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(padded).to_numpy()
    remaining_chars = -concat_ranges(-lengths, lengths)
    ngram_hashes = np.zeros((len(code_points), len(_NGRAM_LENGTHS)), np.uint64)
    rolling_hash = np.zeros(len(code_points), np.uint64)
    for n in range(1, max(_NGRAM_LENGTHS) + 1):
        rolling_hash = (rolling_hash + np.roll(code_points, 1 - n)) * GOLDEN_GAMMA
        if n in _NGRAM_LENGTHS:
            ngram_hashes[:, _NGRAM_LENGTHS.index(n)] = rolling_hash
    is_valid = remaining_chars[:, None] >= _NGRAM_LENGTHS
    # No n-gram starts at the trailing space, so reuse that slot for the whole-word hash.
    ngram_hashes[remaining_chars == 1, 0], is_valid[remaining_chars == 1, 0] = (
        word_hashes,
        True,
    )
    counts = 1 + sum(np.maximum(lengths - n + 1, 0) for n in _NGRAM_LENGTHS)
    return ngram_hashes[is_valid], lengths_to_offsets(counts)


def _buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).astype(np.int32)


def _make_sgd_trainer(n_buckets: int, n_dimensions: int, rate: float, seed: int):
    """Build a function that runs one round of SGD on a single partition."""

    def train_partition(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        matrices = QualityClassifier(n_buckets, n_dimensions, weights).matrices()
        rng, n_docs = np.random.default_rng(seed), 0
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            n_repeats = -(-_MIN_STEPS // max(batch.num_rows, 1))
            for texts in chunks(batch["text"]):
                examples = list(zip(_TextFeatures(texts, n_buckets).by_text(), labels))
                for i in rng.permutation(n_repeats * len(examples)):
                    (indices, frequencies), label = examples[i % len(examples)]
                    _sgd_step(*matrices, indices, frequencies, label, rate)
            n_docs += batch.num_rows
        return n_docs

    return train_partition


def _sgd_step(
    embeddings, output, biases, indices, frequencies, label: int, rate: float
) -> None:
    """Apply one in-place SGD update for a single document's cross-entropy loss."""
    vectors = embeddings.take(indices, axis=0)
    doc_embedding = frequencies @ vectors
    logits = doc_embedding @ output + biases
    grad_logits = np.exp(logits - np.logaddexp.reduce(logits))
    grad_logits[label] -= 1
    # Each feature contributes little to the mean, so embeddings use a much higher learning rate.
    embeddings[indices] = vectors - np.outer(
        frequencies, 20 * rate * (output @ grad_logits)
    )
    output -= np.outer(doc_embedding, 0.02 * rate * grad_logits)
    biases -= 0.02 * rate * grad_logits
