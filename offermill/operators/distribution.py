"""Joins, row numbering and fan-out that stay parallel under data skew."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import AtomicType, BinaryType, StringType

from offermill.session import get_task_count
from offermill.workspace import checkpointed

BROADCAST_LIMIT_SETTING = "spark.offermill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
RECURRING_BROADCAST_LIMIT = 1 << 20
TILE_ROWS = 1024
_REPEATS_PER_ARRAY = 4096


def with_column_no_pushdown(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column and block predicate pushdown for filters that reference it.

    Spark pushes a filter below a projection by inlining the projection's expressions, which
    would re-parse each message for every predicate. Generator expressions are never inlined.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with fewer partitions than cores. For streams, pass `like` as a proxy."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(n_cores) if n_partitions < n_cores else df


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Rebalance a filtered scan, whose rows may be concentrated in a few of its partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(1, round(df.rdd.getNumPartitions() / n_cores))
    return df.repartition(tasks_per_core * n_cores)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys in `left`.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Joining per-key aggregates back to their rows breaks
    the first condition, and grouping by the key afterwards breaks the second. Adding a hash of the
    keys as an extra join key restores both. The keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _route"
    joined = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


class AdaptiveLookup:
    """A typically small lookup table, materialized once and measured to choose a join strategy.

    Within the broadcast limit, the table is broadcast to avoid shuffling the other side.
    Larger tables fall back to `skew_join`. `keep` is the function that materializes the table.
    """

    def __init__(
        self, table: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpointed
    ):
        self.table = keep(table)
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.n_rows, self.n_bytes = self.table.selectExpr(
            "count(*)", f"coalesce(sum({_row_size_expr(table)}), 0)"
        ).first()
        self.is_small = self.n_bytes <= int(limit)

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join with `df` on the left and this table on the right."""
        if self.is_small:
            return df.join(broadcast(self.table), list(keys), how)
        return skew_join(df, self.table, keys, how)


class StreamingLookup(AdaptiveLookup):
    """An `AdaptiveLookup` that is rebuilt for each micro-batch and grows with the batch size.

    All broadcasts go through the driver, so over a backlog their total size would scale with the
    whole feed. Only small micro-batch lookups are broadcast, regardless of Spark's own threshold.
    """

    def __init__(self, table: DataFrame):
        super().__init__(table)
        self.is_small = self.is_small and self.n_bytes <= RECURRING_BROADCAST_LIMIT

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self.is_small:
            return super().join_to(df, keys, how)
        return skew_join(df, self.table.hint("merge"), keys, how)


def _row_size_expr(df: DataFrame) -> str:
    size_exprs = [f"{16 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
    return " + ".join(size_exprs)


def with_row_number(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort `df` and add a consecutive `row_no` starting at 1.

    Rows are numbered within each range partition, and only the partition counts are collected.
    Ties in `order` land in the same partition, so end it with a nearly unique column to avoid skew.
    """
    sorted_df = checkpointed(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS _place",
        )
    )
    counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.selectExpr(f"{offset_expr} + _place AS row_no", *df.columns)


def repeat_rows(df: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row `count_expr` times (at least once) without building a large array."""
    chunk_size = _REPEATS_PER_ARRAY
    return (
        df.selectExpr(
            "*", f"explode(sequence(bigint({count_expr}), 1L, -{chunk_size}L)) AS _left"
        )
        .selectExpr(
            "*", f"explode(array_repeat(0, int(least(_left, {chunk_size})))) AS _copy"
        )
        .drop("_left", "_copy")
    )


def tiled_pair_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_size: str,
    right_size: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join `left` and `right` on `key`, prefixing their value columns with `a_` and `b_`.

    Intended for many-to-many joins that must output every pair. Each side of a key group is split
    into blocks of about `tile_rows` rows, and each block pair gets its own join key, spreading large
    groups across all tasks. Every row must hold its group's sizes in `left_size` and `right_size`.
    """
    tile_keys = [key, "_a_block", "_b_block"]
    n_blocks = {
        "a": f"ceil({left_size} / {tile_rows})",
        "b": f"ceil({right_size} / {tile_rows})",
    }
    # Fix the partition count, or AQE would coalesce the small input into a few tasks.
    n_tasks = get_task_count(left.sparkSession)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (key, left_size, right_size)
        ]
        return df.selectExpr(
            key,
            f"pmod(xxhash64({', '.join(value_columns)}), {n_blocks[side]}) AS _{side}_block",
            f"explode(sequence(0L, {n_blocks[other_side]} - 1)) AS _{other_side}_block",
            *[f"{name} AS {side}_{name}" for name in value_columns],
        ).repartition(n_tasks, *tile_keys)

    pairs = assign_tiles(left, "a", "b").join(
        assign_tiles(right, "b", "a").hint("merge"), tile_keys
    )
    return pairs.drop("_a_block", "_b_block")
