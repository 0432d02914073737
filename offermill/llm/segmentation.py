"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from offermill.llm.arrays import byte_view, concat_ranges

# Longer words are split into parts of this length. With probabilities scaled by e^9 per byte and
# floored at 1e-8 per piece, the sum for a part cannot overflow or underflow a double.
PART_BYTES = 64
_LOG_SCALE = 9.0
MIN_PROBABILITY = 1e-8


class PieceTrie:
    """A byte-level trie of vocabulary pieces. Node 0 is the root (the empty prefix)."""

    def __init__(self, pieces: Sequence[bytes]):
        nodes, transitions = {b"": 0}, []
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    transitions.append(nodes[piece[: end - 1]] << 8 | piece[end - 1])
                    nodes[piece[:end]] = len(nodes)
        self._steps = pd.Index(transitions)
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self.lengths = np.array([len(piece) for piece in pieces])

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or 0 if there is no such transition."""
        return self._steps.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """A segmentation lattice with an edge for every piece occurrence in a batch of words.

    Word parts are sorted by descending length, so those that reach a given position always come
    first, and each step can be vectorized across all parts at that position.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = byte_view(words)
        n_parts = -(-np.diff(offsets) // PART_BYTES)
        word_ids = np.repeat(np.arange(len(words)), n_parts)
        starts = offsets[word_ids] + PART_BYTES * concat_ranges(0, n_parts)
        lengths = np.minimum(offsets[word_ids + 1] - starts, PART_BYTES)
        order = np.argsort(-lengths, kind="stable")
        self._trie, self._n_words = trie, len(words)
        self._word = word_ids[order]
        self._lengths = lengths[order]
        self._n_reaching = [*np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1], 0]
        self._edges = list(self._find_pieces(data, starts[order]))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        totals = self._totals(self._forward(self._scaled(probabilities)))
        return np.bincount(
            self._word, np.log(totals) - _LOG_SCALE * self._lengths, self._n_words
        )

    def expected_uses(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their probability."""
        scaled_probs = self._scaled(probabilities)
        forward = self._forward(scaled_probs)
        part_weights = word_counts[self._word] / self._totals(forward)
        backward = [
            np.where(self._lengths[:n] == position, part_weights[:n], 0)
            for position, n in enumerate(self._n_reaching)
        ]
        expected_counts = np.zeros(len(probabilities))
        for begin, end, parts, pieces in reversed(self._edges):
            suffix_scores = scaled_probs[pieces] * backward[end][parts]
            backward[begin][parts] += suffix_scores
            np.add.at(expected_counts, pieces, forward[begin][parts] * suffix_scores)
        return expected_counts

    def _find_pieces(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """Yield each span's begin and end, the parts matching a piece there, and the piece ids."""
        columns = [
            data[starts[:n] + position]
            for position, n in enumerate(self._n_reaching[1:])
        ]
        for begin in range(len(columns)):
            parts = np.arange(len(columns[begin]), dtype=np.int32)
            nodes = np.zeros(len(parts), np.int64)
            for end, column in enumerate(columns[begin:], begin + 1):
                n_active = np.searchsorted(parts, len(column))
                if not n_active:
                    break
                nodes = self._trie.follow(
                    nodes[:n_active], column.take(parts[:n_active])
                )
                active = np.flatnonzero(nodes)
                parts, nodes = parts[active], nodes[active]
                pieces = self._trie.piece_at[nodes]
                matched = np.flatnonzero(pieces >= 0)
                yield begin, end, parts[matched], pieces[matched]

    def _scaled(self, probabilities: np.ndarray) -> np.ndarray:
        scales = np.exp(_LOG_SCALE * np.minimum(self._trie.lengths, PART_BYTES))
        return np.maximum(probabilities, MIN_PROBABILITY) * scales

    def _forward(self, scaled_probs: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass, summing over all prefix segmentations by position and part."""
        forward = [np.zeros(n) for n in self._n_reaching]
        forward[0][:] = 1
        for begin, end, parts, pieces in self._edges:
            np.add.at(
                forward[end],
                parts,
                forward[begin].take(parts) * scaled_probs.take(pieces),
            )
        return forward

    def _totals(self, forward: list[np.ndarray]) -> np.ndarray:
        totals_by_length = [
            sums[n_longer:] for sums, n_longer in zip(forward, self._n_reaching[1:])
        ]
        return np.concatenate(totals_by_length[::-1])
