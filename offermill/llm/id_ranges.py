"""Partition a corpus into `doc_id` ranges with roughly equal row counts.

Spark's range partitioning resamples every time a plan runs. These boundaries are fixed values, so
every pass over the corpus, and every retried task, sees the same ranges.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)

_MAX_ID = (1 << 63) - 1


def doc_id_nulls_last() -> Column:
    """Return `doc_id` with nulls replaced by the largest possible id."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def constant_array(values: Iterable[int | float], element_type: str = "long") -> Column:
    """Build an array literal that is a single plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def compute_id_boundaries(docs: DataFrame, n_ranges: int) -> list[int]:
    """Return sorted inclusive upper bounds for at most `n_ranges` ranges. All are ids in `docs`."""
    quantiles = constant_array((n / n_ranges for n in range(1, n_ranges + 1)), "double")
    accuracy = max(10_000, 4 * n_ranges)
    boundaries = docs.select(
        percentile_approx(doc_id_nulls_last(), quantiles, accuracy)
    ).first()[0]
    return sorted(set(boundaries or []))


def range_partition_id(boundaries: Sequence[int]) -> Column:
    """Return a row's zero-based range index: the count of boundaries below its id (binary search)."""
    boundary_array = constant_array(boundaries)
    strides = constant_array(
        (1 << n for n in reversed(range(len(boundaries).bit_length()))), "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        exceeds_boundary = get(boundary_array, index + stride - 1) < doc_id_nulls_last()
        return when(exceeds_boundary, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance)
