"""A generalized suffix automaton that recognizes every substring of a set of sequences.

The construction follows Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and
Analysis" (1987), and creates at most two states per input symbol. A state represents substrings
with the same end positions, and its suffix link points to the state of their next shorter suffix.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd

ROOT = 0
UNKNOWN = -1
_SYMBOL_BITS = 32


class SuffixAutomaton:
    """A suffix automaton over sequences of non-negative integers, stored in flat arrays."""

    def __init__(self, sequences: Iterable[list[int]]):
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = builder.extend(state, symbol)
        self._link = np.array(builder.link, np.int32)
        self._longest = np.array(builder.longest, np.int32)
        transition_keys = [
            s << _SYMBOL_BITS | symbol
            for s, transitions in enumerate(builder.moves)
            for symbol in transitions
        ]
        self._moves = pd.Index(transition_keys, dtype=np.int64)
        # The last entry is a sentinel: missing transitions get index -1 and resolve to ROOT.
        targets = [
            target for transitions in builder.moves for target in transitions.values()
        ]
        self._targets = np.array([*targets, ROOT], np.int32)

    def match(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest indexed substring ending at each position in a batch of streams.

        Returns each match's state and length. A match cannot span a bigram that is absent from the
        indexed sequences, so the streams split into independent runs that are processed in lockstep.
        """
        states = self._move(np.full(len(symbols), ROOT), symbols)
        lengths = (states != ROOT).astype(np.int32)
        continues_run = np.zeros(len(symbols) + 1, bool)
        bigram_starts = np.flatnonzero(lengths[:-1] & lengths[1:])
        continues_run[bigram_starts + 1] = (
            self._move(states[bigram_starts], symbols[bigram_starts + 1]) != ROOT
        )
        continues_run[offsets] = False
        positions = np.flatnonzero(continues_run[1:] & ~continues_run[:-1]) + 1
        state = states[positions - 1]
        length = lengths[positions - 1]
        while len(positions):
            target = self._move(state, symbols[positions])
            has_transition = target != ROOT
            # On a mismatch, follow the suffix link to shorten the match and retry the same symbol.
            state = np.where(has_transition, target, self._link[state])
            length = np.where(has_transition, length + 1, self._longest[state])
            states[positions], lengths[positions] = state, length
            positions = positions + has_transition
            is_active = continues_run[positions]
            positions = positions[is_active]
            state = state[is_active]
            length = length[is_active]
        return states, lengths

    def suffix_states(self, length: int) -> np.ndarray:
        """Map each state to the state of its `length`-symbol suffix, if it has one that long.

        The resulting state and `length` together uniquely identify the suffix.
        """
        state_ids = np.arange(len(self._link), dtype=np.int32)
        ancestors = np.where(self._longest[self._link] >= length, self._link, state_ids)
        ancestors[ROOT] = ROOT
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors

    def _move(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        transition_keys = states.astype(np.int64) << _SYMBOL_BITS | symbols
        return self._targets[self._moves.get_indexer(transition_keys)]


class _AutomatonBuilder:
    """Mutable state for building the automaton incrementally."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [UNKNOWN]
        self.longest = [0]

    def extend(self, last: int, symbol: int) -> int:
        """Append a symbol to the sequence that ends in state `last`, and return its new state."""
        if symbol in self.moves[last]:
            return self._exact_target(last, symbol)
        new_state = self._add({}, ROOT, self.longest[last] + 1)
        while last != UNKNOWN and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.link[last]
        if last != UNKNOWN:
            self.link[new_state] = self._exact_target(last, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return a transition's target, cloning it first if it also represents longer substrings."""
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state != UNKNOWN and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1
