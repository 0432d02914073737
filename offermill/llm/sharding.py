"""Split a corpus into contiguous shards of nearly equal byte size.

A global cumulative sum would run in a single task. Instead, each id range computes its own
cumulative sum, offset by the total of the preceding ranges.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from offermill.llm.frames import unique_column_name, text_or_empty
from offermill.llm.id_ranges import (
    constant_array,
    compute_id_boundaries,
    doc_id_nulls_last,
    range_partition_id,
    get_shuffle_partitions,
)
from offermill.workspace import checkpointed

# Bytes stored per record in addition to its text: an id and a length.
ROW_OVERHEAD = 16


def assign_shards(
    docs: DataFrame, n_shards: int, row_overhead: int = ROW_OVERHEAD
) -> DataFrame:
    """Add `size` in bytes, a zero-based `shard`, and `slot`, the row's gapless index in its shard.

    Documents are ordered by `doc_id` and their total size is split into `n_shards` equal byte
    ranges. Each document goes to the shard containing its midpoint, so no shard deviates from its
    target size by more than the longest document. A document longer than the target can leave an
    adjacent shard empty.

    Null ids sort last. Rows with the same id are ordered by size and text hash, and each gets its
    own slot. A null or empty text has size `row_overhead`.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError("n_shards and row_overhead must be positive")
    docs = docs.withColumn(
        "size", octet_length(text_or_empty()).cast("long") + row_overhead
    )
    sizes = checkpointed(docs.select("doc_id", "size"))
    boundaries = compute_id_boundaries(sizes, get_shuffle_partitions(docs.sparkSession))
    range_totals = sorted(
        sizes.groupBy(range_partition_id(boundaries))
        .agg(F.sum("size"), count("*"))
        .collect()
    )
    byte_offsets = list(
        accumulate((n_bytes for _, n_bytes, _ in range_totals), initial=0)
    )
    row_offsets = list(accumulate((n_rows for _, _, n_rows in range_totals), initial=0))
    range_col = unique_column_name(docs, "_range")

    def with_shard_columns(df: DataFrame, *tie_breakers) -> DataFrame:
        """Add `shard`, and `slot` set to the row's global index in the corpus."""
        running_window = (
            Window.partitionBy(range_col)
            .orderBy(doc_id_nulls_last(), "size", *tie_breakers)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        end_offset = constant_array(byte_offsets)[col(range_col)] + F.sum("size").over(
            running_window
        )
        shard = floor(
            (end_offset - col("size") / 2) * n_shards / max(byte_offsets[-1], 1)
        )
        global_index = (
            constant_array(row_offsets)[col(range_col)]
            + row_number().over(running_window)
            - 1
        )
        columns = {
            "shard": least(shard, lit(n_shards - 1)).cast("int"),
            "slot": global_index,
        }
        return (
            df.withColumn(range_col, range_partition_id(boundaries))
            .withColumns(columns)
            .drop(range_col)
        )

    start_by_shard = dict(
        with_shard_columns(sizes).groupBy("shard").agg(F.min("slot")).collect()
    )
    shard_offsets = constant_array(
        start_by_shard.get(shard, 0) for shard in range(n_shards)
    )
    sharded = with_shard_columns(docs, xxhash64("text"))
    return sharded.withColumn("slot", col("slot") - shard_offsets[col("shard")])


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write Parquet sorted by slot to `<output_dir>/shard=<n>`. `output_dir` must not exist."""
    sharded = assign_shards(docs, n_shards).repartitionById(n_shards, "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
