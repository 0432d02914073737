"""Order-independent, incrementally updatable fingerprints of a text's paragraphs.

Each paragraph hashes to a vector of 64 lanes, and a fingerprint is the sum of these vectors modulo
2^32 (Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). Inserting or
deleting a paragraph adds or subtracts its vector, without reading the rest of the text.

Every paragraph sets all 16 dense lanes, which makes accidental collisions negligible. It sets only
one of the 48 sparse lanes, so these can be used to estimate the similarity of two texts. The
fingerprint is not wide enough to resist deliberate collision attacks.

All functions use row-level built-in expressions, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

DENSE_LANES = 16
SPARSE_LANES = 48
_LANES = DENSE_LANES + SPARSE_LANES
_LANE_DIGITS = 8
_LANE_MASK = (1 << 32) - 1


def add_fingerprints(docs_df: DataFrame) -> DataFrame:
    """Add `fingerprint` as a hex string, which is all zeros for null or empty text."""
    return docs_df.withColumn("fingerprint", to_hex(fingerprint(col("text"))))


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint lanes. Paragraphs are non-empty lines, including duplicates."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: sha2(paragraph, 512))
    return aggregate(
        transform(digests, lambda digest: _parse_lanes(digest, DENSE_LANES)),
        _zeros(lit(_LANES)),
        lambda acc, dense_lanes: zip_with(
            acc, _paragraph_vector(dense_lanes), lambda a, b: a + b
        ),
        lambda acc: transform(acc, lambda lane: lane.bitwiseAND(_LANE_MASK)),
    )


def insert_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after adding the paragraphs of a text."""
    return zip_with(
        lanes, fingerprint(paragraphs), lambda a, b: (a + b).bitwiseAND(_LANE_MASK)
    )


def delete_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of a text."""
    return zip_with(
        lanes, fingerprint(paragraphs), lambda a, b: (a - b).bitwiseAND(_LANE_MASK)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching sparse lanes among those non-zero in either fingerprint.

    This is 1 for equal fingerprints and 0 for texts without a common paragraph. In between it
    estimates the Jaccard similarity of the paragraphs, and underestimates it once there are enough
    paragraphs to cause lane collisions.
    """
    sparse_lanes = [
        F.slice(lanes, DENSE_LANES + 1, SPARSE_LANES) for lanes in (left, right)
    ]
    matches = array_compact(
        zip_with(*sparse_lanes, lambda a, b: when(a + b > 0, a == b))
    )
    match_ratio = try_divide(size(array_remove(matches, False)), size(matches))
    return coalesce(match_ratio, lit(1.0))


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as 512 lowercase hex digits."""
    hex_lanes = transform(lanes, lambda lane: lpad(F.hex(lane), _LANE_DIGITS, "0"))
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    """Parse a hex string into fingerprint lanes; the inverse of `to_hex`."""
    return _parse_lanes(hex_string, _LANES)


def _parse_lanes(hex_string: Column, n_lanes: int) -> Column:
    starts = sequence(lit(1), lit(n_lanes * _LANE_DIGITS), lit(_LANE_DIGITS))
    return transform(
        starts,
        lambda start: conv(substring(hex_string, start, _LANE_DIGITS), 16, 10).cast(
            "long"
        ),
    )


def _paragraph_vector(dense_lanes: Column) -> Column:
    sparse_index = (dense_lanes[0] % SPARSE_LANES).cast("int")
    # Use an odd value so that no feasible number of duplicates wraps around to zero.
    sparse_value = array(dense_lanes[1].bitwiseOR(1))
    return concat(
        dense_lanes,
        _zeros(sparse_index),
        sparse_value,
        _zeros(SPARSE_LANES - 1 - sparse_index),
    )


def _zeros(count: Column) -> Column:
    return array_repeat(lit(0).cast("long"), count)
