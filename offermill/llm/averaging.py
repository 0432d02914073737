"""Distributed gradient descent using parameter averaging across partitions.

See McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron" (2010).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Weights are shuffled as rows of this many columns, so Spark can use map-side partial aggregation.
_WEIGHTS_PER_ROW = 16


def train_and_average(
    df: DataFrame,
    weights: np.ndarray,
    train_fn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], int],
) -> np.ndarray:
    """Run one round: train a copy of `weights` on each partition of `df` and average the copies.

    `train_fn` updates a flat vector in place and returns its example count, which weights that
    copy in the average. Only one vector is collected, regardless of the number of partitions.
    """
    n_rows = -(-len(weights) // _WEIGHTS_PER_ROW)
    value_columns = [f"w{i}" for i in range(_WEIGHTS_PER_ROW)]

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = weights.copy()
        if n_examples := train_fn(local_weights, batches):
            delta = np.zeros((_WEIGHTS_PER_ROW, n_rows))
            delta.ravel()[: len(weights)] = local_weights - weights
            columns = [
                np.arange(n_rows),
                np.full(n_rows, n_examples),
                *(delta * n_examples),
            ]
            yield pa.record_batch(columns, ["row", "n", *value_columns])

    schema = ", ".join(
        ["row BIGINT", "n BIGINT", *(f"{name} DOUBLE" for name in value_columns)]
    )
    sums = (
        df.mapInArrow(compute_deltas, schema)
        .groupBy("row")
        .sum("n", *value_columns)
        .toArrow()
    )
    row_indices, n_examples, *delta_sums = (
        column.to_numpy() for column in sums.columns
    )
    delta = np.zeros((_WEIGHTS_PER_ROW, n_rows), weights.dtype)
    delta[:, row_indices] = delta_sums / n_examples
    return weights + delta.ravel()[: len(weights)]
