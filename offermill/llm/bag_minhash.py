"""BagMinHash signatures over word shingles, weighted by shingle frequency.

Based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Each shingle seeds
a Poisson process over the (time, weight) plane, whose points are each assigned to a signature
component. A text accepts the points below its weight for that shingle, and each component stores
the minimum time of its accepted points. The probability that two texts match in a component is
exactly their weighted Jaccard similarity: sum(min(counts)) / sum(max(counts)).

Weights are integers, and the weight axis is partitioned into the dyadic levels [0, 1), [1, 2),
[2, 4) and so on, each with its own process. A count needs only the levels that it reaches, and
a process stops as soon as its next point cannot lower any component's minimum.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from offermill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    list_array,
    mix64,
    list_parent_indices,
    concat_ranges,
)
from offermill.llm.words import split_and_hash_words

# Times are fixed-point integers, so that a point's time does not depend on summation order.
_TIME_SCALE = float(1 << 44)
_MAX_TIME = np.iinfo(np.int64).max
_POINTS_PER_CHUNK = 1 << 16


class Bags(NamedTuple):
    """Flattened multisets: `bounds` holds each bag's offsets into `elements` and `counts`."""

    elements: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total count of each bag."""
        return np.diff(lengths_to_offsets(self.counts)[self.bounds])

    def as_sets(self) -> pa.Array:
        """Expand bags to one value per occurrence, so set intersection matches bag intersection."""
        occurrence_indices = concat_ranges(0, self.counts).view(np.uint64)
        values = (
            np.repeat(self.elements, self.counts) + occurrence_indices * GOLDEN_GAMMA
        )
        return list_array(values.view(np.int64), lengths_to_offsets(self.sizes()))


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Count the hashed shingles of each text. An empty or too-short text yields one shingle."""
    words = split_and_hash_words(texts)
    n_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, shingle_words))
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    n_shingles = np.diff(padded_offsets) - shingle_words + 1
    shingles = mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)] + GOLDEN_GAMMA
    )
    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(bags: Bags, n_components: int) -> np.ndarray:
    """Return one signature row per bag, holding the minimum point time of each component."""
    signatures = np.full((len(bags.bounds) - 1, n_components), _MAX_TIME)
    active, n_drawn = _Processes.of(bags), 0
    while len(active.seed):
        n_points = max(1, min(_POINTS_PER_CHUNK // len(active.seed), n_drawn))
        active = active.advance(n_drawn, n_points, signatures)
        n_drawn += n_points
        active_indices = np.flatnonzero(
            active.time < signatures.max(axis=1)[active.bag]
        )
        active = _Processes(*(column[active_indices] for column in active))
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> pa.Array:
    """Return the LSH band keys of each signature, hashing each band's index and components."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for component in np.moveaxis(bands, 2, 0):
        keys = mix64(keys + component)
    return list_array(keys.view(np.int64).ravel(), n_bands * np.arange(len(keys) + 1))


class _Processes(NamedTuple):
    """One Poisson process for each element of each bag and each level that its count reaches."""

    bag: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    """The level's width on the weight axis, which is also the rate of the process."""
    owned: np.ndarray
    """Acceptance threshold: the element's count minus the level's lower bound."""
    time: np.ndarray

    @classmethod
    def of(cls, bags: Bags) -> "_Processes":
        n_levels = np.frexp(bags.counts - 1)[1] + 1
        level = concat_ranges(0, n_levels)
        lower_bound = (1 << level) >> 1
        return cls(
            np.repeat(list_parent_indices(bags.bounds), n_levels),
            mix64(np.repeat(bags.elements, n_levels) ^ mix64(level.view(np.uint64))),
            np.maximum(lower_bound, 1),
            np.repeat(bags.counts, n_levels) - lower_bound,
            np.zeros(len(level), np.int64),
        )

    def advance(
        self, n_drawn: int, n_points: int, signatures: np.ndarray
    ) -> "_Processes":
        """Draw each process's next points and update `signatures` in place with those accepted."""
        point_indices = np.arange(n_drawn + 1, n_drawn + n_points + 1, dtype=np.uint64)
        random_bits = mix64(self.seed + point_indices[:, None] * GOLDEN_GAMMA)
        uniform = ((random_bits >> 11).view(np.int64) + 1) * 2.0**-53
        interarrivals = (np.log(uniform) * (-_TIME_SCALE / self.width)).astype(np.int64)
        times = self.time + (
            interarrivals.cumsum(axis=0) if n_points > 1 else interarrivals
        )
        random_bits = mix64(random_bits)
        n_components = signatures.shape[1]
        flat_indices = self.bag * n_components + (
            (random_bits >> 32) * n_components >> 32
        ).view(np.int64)
        # The low log2(width) random bits select the point's unit weight interval within the level.
        is_accepted = random_bits.view(np.int64) & (self.width - 1) < self.owned
        np.minimum.at(
            signatures.ravel(),
            flat_indices.ravel(),
            np.where(is_accepted, times, _MAX_TIME).ravel(),
        )
        return self._replace(time=times[-1])
