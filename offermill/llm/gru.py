"""A gated recurrent unit (GRU) network over symbols, with a class-factored softmax.

The cell follows Cho et al. (2014) but uses the softsign activation x / (1 + |x|), which takes a
third of the time of tanh. P(symbol) is factored as P(class) * P(symbol | class), so each step
computes a few dozen logits rather than all of them. Symbol 0 marks the end of a sequence and is
also the first input of one, where the hidden state is zero.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import log, prod
from typing import NamedTuple

import numpy as np

from offermill.llm.arrays import lengths_to_offsets, concat_ranges

END = 0
_SCORING_WINDOW = 16_384
# Hidden states lie between -1 and 1, so bounding each output's L1 weight norm and bias keeps every
# exponential within float32 range, and the softmax does not need to subtract the max logit.
_MAX_OUTPUT_NORM, _MAX_OUTPUT_BIAS = 60, 20
_SQUASH_SCALES = np.array([0.5, 0.5, 1], np.float32).reshape(3, 1, 1)


class _Weights(NamedTuple):
    """Views into a flat vector. A leading axis of 3 holds update gate, reset gate and candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_output: np.ndarray
    output_bias: np.ndarray

    def drives(self) -> np.ndarray:
        """Return each symbol's input projections for the gates and the candidate state."""
        return self.embedding @ self.from_input + self.gate_bias


class Gru:
    """A GRU architecture. The weights are passed to its methods as one flat vector.

    Symbols are numbered by class: class `c` covers `[class_bounds[c], class_bounds[c + 1])`.
    """

    def __init__(self, class_bounds: np.ndarray, n_units: int):
        if n_units < 2 or n_units % 2:
            raise ValueError("n_units must be positive and even")
        self.n_units = n_units
        self._class_bounds = class_bounds
        n_classes = len(class_bounds) - 1
        n_symbols = class_bounds[-1]
        self._class_of = np.repeat(
            np.arange(n_classes, dtype=np.int16), np.diff(class_bounds)
        )
        self._shapes = _Weights(
            embedding=(n_symbols, n_units),
            from_input=(3, n_units, n_units),
            from_state=(3, n_units, n_units),
            gate_bias=(3, 1, n_units),
            to_output=(n_classes + n_symbols, n_units),
            output_bias=(n_classes + n_symbols, 1),
        )
        # Output slices for the class softmax and for each within-class softmax.
        self._classes = slice(0, n_classes)
        self._members = [
            slice(*ends) for ends in pairwise((class_bounds + n_classes).tolist())
        ]

    def initial_weights(self, frequencies: np.ndarray) -> np.ndarray:
        """Return weights initialised to predict the unigram distribution."""
        weights = np.zeros(sum(map(prod, self._shapes)), np.float32)
        params = self._parts(weights)
        rng = np.random.default_rng(0)
        params.embedding[:] = rng.normal(0, 0.1, params.embedding.shape)
        for matrix in (params.from_input, params.from_state):
            matrix[:] = rng.normal(0, self.n_units**-0.5, matrix.shape)
        # Update gates initially retain from half to most of the state, for short and long memory.
        params.gate_bias[0] = np.linspace(0, 2, self.n_units)
        totals = np.add.reduceat(frequencies, self._class_bounds[:-1])
        probs = np.append(totals / totals.sum(), frequencies / totals[self._class_of])
        params.output_bias[:, 0] = np.log(probs)
        self.constrain(weights)
        return weights

    def constrain(self, weights: np.ndarray) -> None:
        """Clip the output layer's weight norms and biases in place."""
        params = self._parts(weights)
        norms = np.abs(params.to_output).sum(axis=1, keepdims=True)
        params.to_output[:] /= np.maximum(norms / _MAX_OUTPUT_NORM, 1)
        params.output_bias.clip(
            -_MAX_OUTPUT_BIAS, _MAX_OUTPUT_BIAS, out=params.output_bias
        )

    def log_likelihoods(
        self, weights: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each full sequence.

        Sequences are processed in parallel, longest first, one window of time steps at a time.
        Hidden states carry over between windows, so the result does not depend on batching.
        """
        params = self._parts(weights)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        input_proj = params.drives()
        n_active = np.bincount(lengths)[:0:-1].cumsum()[::-1]
        state = self.blank_states(len(order))
        totals = np.zeros(len(order))
        for steps in _windows(n_active):
            batch_sizes = n_active[steps]
            lanes = concat_ranges(0, batch_sizes)
            step = np.repeat(steps, batch_sizes)
            positions = starts[lanes] + step
            inputs = np.where(step > 0, symbols[positions - 1], END).astype(np.intp)
            states = self.blank_states(len(positions))
            for start, end in pairwise(lengths_to_offsets(batch_sizes).tolist()):
                prev_state = state[: end - start]
                state = states[start:end]
                _forward_step(
                    params.from_state,
                    input_proj.take(inputs[start:end], axis=1),
                    prev_state,
                    state,
                )
            log_probs = self._log_probabilities(params, states, symbols[positions])
            totals[order[: batch_sizes[0]]] += np.bincount(lanes, log_probs)
        return totals

    def gradient(
        self, weights: np.ndarray, window: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over a window, and the final hidden states.

        `window` has one column per lane (batch element). Its first row is the next input for
        `state`, and the remaining rows are targets. Backpropagation stops at the window's start.
        """
        gradient = np.zeros_like(weights)
        inputs = window[:-1].astype(np.intp)
        params = self._parts(weights)
        grads = self._parts(gradient)
        input_proj, tape = params.drives(), []
        states = np.empty((*inputs.shape, self.n_units), weights.dtype)
        for indices, next_state in zip(inputs, states):
            prev_state = state.copy()
            restarts = np.flatnonzero(indices == END)
            prev_state[restarts] = 0
            cache = _forward_step(
                params.from_state,
                input_proj.take(indices, axis=1),
                prev_state,
                next_state,
            )
            tape.append((restarts, prev_state, *cache))
            state = next_state

        flat_states = states.reshape(-1, self.n_units)
        targets = window[1:].ravel()
        d_states = self._output_slopes(params, grads, flat_states, targets).reshape(
            states.shape
        )
        d_input_proj = np.zeros_like(input_proj)
        d_state = 0
        # Pack adjacent units into one complex number to halve the number of scatter-adds.
        pair_dtype = np.result_type(weights, np.complex64)
        pair_indices = np.arange(params.embedding.size // 2).reshape(
            len(params.embedding), -1
        )
        from_state_t = params.from_state.mT.copy()
        for step, (restarts, prev_state, *cache) in reversed(list(enumerate(tape))):
            d_state, d_proj = _backward_step(d_state + d_states[step], *cache)
            indices = pair_indices.take(inputs[step], axis=0).ravel()
            for totals, token_grads in zip(
                d_input_proj.view(pair_dtype), d_proj.view(pair_dtype)
            ):
                np.add.at(totals.ravel(), indices, token_grads.ravel())
            d_proj[2] *= cache[0][1]
            grads.from_state[:] += prev_state.T @ d_proj
            for gate_contribution in d_proj @ from_state_t:
                d_state += gate_contribution
            d_state[restarts] = 0
        grads.gate_bias[:, 0] = d_input_proj.sum(axis=1)
        grads.from_input[:] = params.embedding.T @ d_input_proj
        grads.embedding[:] = (d_input_proj @ params.from_input.mT).sum(axis=0)
        return gradient / inputs.size, state

    def blank_states(self, n_lanes: int) -> np.ndarray:
        """Return the all-zero initial hidden states."""
        return np.zeros((n_lanes, self.n_units), np.float32)

    def _parts(self, weights: np.ndarray) -> _Weights:
        bounds = pairwise(accumulate(map(prod, self._shapes), initial=0))
        return _Weights(
            *(
                weights[a:b].reshape(shape)
                for (a, b), shape in zip(bounds, self._shapes)
            )
        )

    def _by_class(
        self, classes: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
        """Return indices that sort tokens by class, and (token, output) slices per class present."""
        bounds = pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
        groups = [
            (slice(a, b), members)
            for (a, b), members in zip(bounds, self._members)
            if a < b
        ]
        return np.argsort(classes, kind="stable"), groups

    def _log_probabilities(
        self, params: _Weights, states: np.ndarray, targets: np.ndarray
    ):
        def sum_exp(outputs: slice, hidden: np.ndarray) -> np.ndarray:
            logits = params.to_output[outputs] @ hidden.T
            return np.exp(params.output_bias[outputs, 0]) @ np.exp(logits, out=logits)

        order, groups = self._by_class(self._class_of[targets])
        hidden = states.take(order, axis=0)
        member_sums = np.empty(len(targets), np.float32)
        member_sums[order] = np.concatenate(
            [sum_exp(members, hidden[span]) for span, members in groups]
        )
        # A single dot product gives the sum of the symbol logit and its class logit.
        symbol_outputs = slice(self._classes.stop, None)
        to_symbol = params.to_output[symbol_outputs] + params.to_output[self._class_of]
        biases = (
            params.output_bias[symbol_outputs, 0]
            + params.output_bias[self._class_of, 0]
        )
        target_logits = (
            np.einsum("ij,ij->i", states, to_symbol.take(targets, axis=0))
            + biases[targets]
        )
        return (
            target_logits - np.log(sum_exp(self._classes, states)) - np.log(member_sums)
        )

    def _output_slopes(
        self, params: _Weights, grads: _Weights, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Write the output layer's gradients to `grads` and return the hidden state gradients."""

        def backprop_softmax(
            outputs: slice, hidden: np.ndarray, labels: np.ndarray
        ) -> np.ndarray:
            d_logits = _rough_exp(
                params.to_output[outputs], params.output_bias[outputs], hidden
            )
            d_logits *= 1 / (np.ones(len(d_logits), d_logits.dtype) @ d_logits)
            d_logits.ravel()[labels * len(hidden) + token_indices[: len(hidden)]] -= 1
            grads.to_output[outputs] = d_logits @ hidden
            grads.output_bias[outputs, 0] = d_logits @ ones[: len(hidden)]
            return d_logits.T @ params.to_output[outputs]

        token_indices = np.arange(len(targets))
        ones = np.ones(len(targets), states.dtype)
        classes = self._class_of[targets]
        order, groups = self._by_class(classes)
        hidden = states.take(order, axis=0)
        ranks = (targets - self._class_bounds[classes])[order]
        d_within_class = [
            backprop_softmax(members, hidden[span], ranks[span])
            for span, members in groups
        ]
        inverse_order = np.empty_like(order)
        inverse_order[order] = token_indices
        d_states = backprop_softmax(self._classes, states, classes.astype(np.intp))
        return d_states + np.concatenate(d_within_class).take(inverse_order, axis=0)


class Trainer:
    """Truncated backpropagation through time with Adam, updating `weights` in place."""

    def __init__(
        self, network: Gru, weights: np.ndarray, n_lanes: int, n_steps: int = 16
    ):
        self.n_updates = 0
        self._network, self._weights = network, weights
        self._n_lanes, self._n_steps = n_lanes, n_steps
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def read(self, symbols: np.ndarray, rate: float) -> None:
        """Train on concatenated sequences, split into lanes that are processed as one batch."""
        n_lanes = min(self._n_lanes, len(symbols) // self._n_steps + 1)
        length = -(-len(symbols) // n_lanes)
        # Pad the last lane by wrapping around, so every symbol is predicted at least once.
        stream = np.concatenate(
            [[END], np.resize(symbols, n_lanes * length)], dtype=symbols.dtype
        )
        lanes = np.vstack([stream[:-1:length], stream[1:].reshape(n_lanes, length).T])
        state = self._network.blank_states(n_lanes)
        for start in range(0, length, self._n_steps):
            window = lanes[start : start + self._n_steps + 1]
            gradient, state = self._network.gradient(self._weights, window, state)
            self._update(gradient / max(1, np.linalg.norm(gradient)), rate)

    def _update(self, gradient: np.ndarray, rate: float) -> None:
        self.n_updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_corrected_rate = (
            rate * (1 - 0.99**self.n_updates) ** 0.5 / (1 - 0.9**self.n_updates)
        )
        self._weights -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-8)
        )
        self._network.constrain(self._weights)


def _windows(n_active: np.ndarray) -> Iterator[np.ndarray]:
    """Yield windows of consecutive time steps, each with about `_SCORING_WINDOW` tokens."""
    window_ids = lengths_to_offsets(n_active)[:-1] // _SCORING_WINDOW
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(window_ids, prepend=-1)), len(n_active)]
    ):
        yield np.arange(start, end)


def _forward_step(
    from_state, input_proj, prev_state, next_state
) -> tuple[np.ndarray, ...]:
    """Write the new hidden states to `next_state` and return the cache for `_backward_step`."""
    hidden_proj = prev_state @ from_state
    divisors = np.empty_like(input_proj)
    gates = input_proj[:2]
    recurrent_term = hidden_proj[2]
    candidate = input_proj[2]
    gates += hidden_proj[:2]
    _softsign_in_place(gates, divisors[:2])
    gates += 1
    gates *= 0.5
    candidate += gates[1] * recurrent_term
    _softsign_in_place(candidate, divisors[2])
    state_diff = prev_state - candidate
    np.add(candidate, gates[0] * state_diff, out=next_state)
    return gates, recurrent_term, state_diff, divisors


def _softsign_in_place(values: np.ndarray, divisors: np.ndarray) -> None:
    np.abs(values, out=divisors)
    divisors += 1
    values /= divisors


def _backward_step(
    d_next_state, gates, recurrent_term, state_diff, divisors
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients for the previous state (direct path only) and the three input projections."""
    d_prev_state = d_next_state * gates[0]
    d_proj = np.divide(_SQUASH_SCALES, np.square(divisors, out=divisors), out=divisors)
    d_proj[2] *= d_next_state - d_prev_state
    d_proj[0] *= d_next_state * state_diff
    d_proj[1] *= d_proj[2] * recurrent_term
    return d_prev_state, d_proj


def _rough_exp(
    to_output: np.ndarray, biases: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Approximate exp(logits) to within 6%, which is accurate enough for a gradient.

    Each logit is written directly into the exponent bits of a float (Schraudolph, 1999).
    """
    scale, exponent_bias = 2**23 / log(2), 127 << 23
    bits = (scale * to_output) @ states.T
    bits += scale * biases + exponent_bias
    return bits.astype(np.int32).view(np.float32)
