"""Consumer offset tracking for the message feed."""

from pyspark.sql import DataFrame, SparkSession

from offermill.operators import offsets
from offermill.operators.batch_log import merge_batch_metadata
from offermill.sources.snapshot import Snapshot
from offermill.sources.warehouse import OFFSETS, Warehouse


def commit_feed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the next offset per batch and partition, and flag those a restart resumes from."""
    warehouse = Warehouse.fresh(spark)
    next_offsets_df = offsets.next_offsets(
        Snapshot(spark, data_dir).table("offer_feed")
    )
    warehouse.overwrite(OFFSETS, next_offsets_df)
    return offsets.mark_final_offsets(
        warehouse.read(OFFSETS).selectExpr(*next_offsets_df.columns)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's consumer lag from its committed offset."""
    snapshot = Snapshot(spark, data_dir)
    return offsets.compute_partition_lag(
        snapshot.table("offer_feed"), snapshot.table("offset_commits")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from all batches, which indicate message loss."""
    return offsets.find_missing_offsets(Snapshot(spark, data_dir).table("offer_feed"))


def split_backlog_into_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign messages to polls so that committing offsets after any poll skips no messages."""
    return offsets.assign_polls(Snapshot(spark, data_dir).table("offer_feed"))


def merge_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-chunk suppliers, counters and next offsets into one record per run."""
    return merge_batch_metadata(Snapshot(spark, data_dir).table("run_chunks"))
