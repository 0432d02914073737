"""Language identification using one unigram model per language over a shared, fixed vocabulary.

Each language is modelled as a distribution over subword pieces. The forward algorithm sums a word's
likelihood over all its segmentations, so each language can segment a text differently. The
probabilities are fitted by expectation maximisation, with the E step distributed across tasks.
Words are lowercased runs of letters, as digits and ASCII punctuation say little about a language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, make_valid_utf8

from offermill.llm.arrays import chunks, struct_array
from offermill.llm.frames import make_chunked_udf, hash_uniform, with_struct_fields
from offermill.llm.id_ranges import constant_array
from offermill.llm.segmentation import Lattice, PieceTrie
from offermill.llm.vocabulary import read_pieces
from offermill.llm.words import NOT_LETTERS, split_words
from offermill.workspace import scratch_table

UNDETERMINED = "und"
# With 50,000 pieces, this keeps the model sent to each task within 100 MB.
MAX_LANGUAGES = 500
# Probability mass that each language reserves for foreign and unseen pieces.
_FOREIGN_SHARE, _UNSEEN_SHARE = 0.02, 0.001


@dataclass(frozen=True)
class LanguageIdentifier:
    """The fitted model returned by `fit_language_identifier`."""

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    piece_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its posterior probability for each text."""
        predictions = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            words = split_words(texts, NOT_LETTERS)
            lattice = _build_lattice(self.trie, words.distinct)
            log_joint = np.log(self.priors) + np.column_stack(
                [
                    words.sum_by_text(lattice.log_likelihoods(p))
                    for p in self.piece_probabilities
                ]
            )
            has_letter = np.array(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            log_joint = log_joint[has_letter]
            predictions[has_letter] = log_joint.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return struct_array(lang_pred=labels.take(predictions), score=score)


def fit_language_identifier(
    labelled_docs: DataFrame,
    pieces: Sequence[bytes] | None = None,
    docs_per_language: int = 2_000,
    n_rounds: int = 4,
) -> LanguageIdentifier:
    """Fit a model for each language in the `lang` column, ignoring rows with a null label.

    A language with more than `docs_per_language` documents is fitted on a deterministic sample of
    about that many full texts. Priors use all labelled rows. `pieces` defaults to `read_pieces()`.
    """
    trie = PieceTrie(pieces or read_pieces())
    labelled_docs = labelled_docs.select("doc_id", "text", "lang").filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
    probabilities = np.full(
        (len(doc_counts), len(trie.lengths)), 1 / len(trie.lengths), np.float32
    )
    if doc_counts:
        language_index = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
            "int"
        )
        n_docs = constant_array(doc_counts.values())[language_index]
        is_sampled = hash_uniform("doc_id", "text") * n_docs < docs_per_language
        sample = labelled_docs.filter(is_sampled).select(
            language_index.alias("language"), make_valid_utf8("text").alias("text")
        )
        partial_counts = sample.mapInArrow(
            _count_words, "language INT, word BINARY, n BIGINT"
        )
        with scratch_table(
            partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        ) as word_counts:
            for _ in range(n_rounds):
                probabilities = _normalise_counts(
                    _compute_expected_counts(word_counts, trie, probabilities)
                )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageIdentifier(trie, list(doc_counts), priors, probabilities)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score`, using only the `text` column.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first.
    """
    predict_udf = make_chunked_udf(identifier.predict, "lang_pred STRING, score DOUBLE")
    return with_struct_fields(docs, predict_udf(make_valid_utf8("text")))


def _build_lattice(trie: PieceTrie, words: pa.Array) -> Lattice:
    """Build a lattice of lowercased words, prefixed with the vocabulary's word-start space."""
    lowercased = pc.utf8_lower(words.cast(pa.large_string()))
    return Lattice(trie, pc.binary_replace_slice(lowercased, 0, 0, " "))


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in _group_by_language(batches):
        for texts in chunks(rows["text"]):
            words = split_words(texts, NOT_LETTERS)
            languages = np.full(len(words.distinct), language, np.int32)
            columns = [languages, words.distinct.cast(pa.binary()), words.counts()]
            yield pa.record_batch(columns, ["language", "word", "n"])


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run the E step, collecting at most one count per language and piece to the driver."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, rows in _group_by_language(batches):
            lattice = _build_lattice(trie, rows["word"])
            counts = lattice.expected_uses(
                probabilities[language], rows["n"].to_numpy()
            )
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": language * len(counts) + piece_ids, "uses": counts[piece_ids]}
            )

    partial_counts = word_counts.mapInArrow(count_pieces, "cell BIGINT, uses DOUBLE")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    """Run the M step, with smoothing so that a few foreign words do not rule out a language."""
    counts = counts + 1e-12
    probs = counts / counts.sum(axis=1, keepdims=True)
    smoothing = _FOREIGN_SHARE * probs.mean(axis=0) + _UNSEEN_SHARE / probs.shape[1]
    return ((1 - _FOREIGN_SHARE - _UNSEEN_SHARE) * probs + smoothing).astype(np.float32)
