"""Kafka and file-based sources for the offer feed. Both produce rows following `schemas.FEED`."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offermill.functions.clock import to_utc, utc_time
from offermill.functions.sql import to_columns
from offermill.operators.distribution import AdaptiveLookup
from offermill.policy import POLL_SIZE
from offermill.schemas import FEED, PARTITION_KEY
from offermill.session import create_empty_df
from offermill.workspace import resolve_hadoop_path, rename


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic. Requires Spark's Kafka connector, which gets `options`."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read_stream(self, max_messages: int = POLL_SIZE) -> DataFrame:
        """Stream up to `max_messages` per trigger, without `batch_id`: each trigger is a batch."""
        reader = self.spark.readStream.format(self.connector).options(
            **{
                "kafka.bootstrap.servers": self.servers,
                "subscribe": self.topic,
                "startingOffsets": "earliest",
                "maxOffsetsPerTrigger": max_messages,
                **self.options,
            }
        )
        return from_kafka_records(reader.load())

    def publish(self, payloads_df: DataFrame) -> None:
        """Send each `payload` as an unkeyed message."""
        payloads_df.selectExpr("payload AS value").write.format(self.connector).options(
            **{
                "kafka.bootstrap.servers": self.servers,
                "topic": self.topic,
                **self.options,
            }
        ).save(mode="append")


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the feed's columns."""
    return records_df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        f"{to_utc('timestamp')} AS sent_at",
        "value AS payload",
    )


@dataclass(frozen=True)
class FolderFeed:
    """A file-based feed. Each delivery is a subfolder of Parquet files containing whole batches.

    A delivery is staged and then renamed into place, so a stream never sees a partial batch.
    This requires atomic renames, which most object stores do not support.
    """

    spark: SparkSession
    folder: str
    topic: str = "offers"
    schema: str = FEED

    def read_stream(self) -> DataFrame:
        """Stream the feed with no rate limit. `StreamJob.drain` limits the micro-batch size."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.folder}/delivery-*"
        )

    def read(self) -> DataFrame:
        """Read all rows delivered so far."""
        if not self._has_deliveries():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def deliver(self, df: DataFrame) -> None:
        """Append rows that already match the feed schema."""
        delivery_name = f"delivery-{uuid.uuid4().hex}"
        staging_dir = f"{self.folder}/_{delivery_name}"
        target_dir = f"{self.folder}/{delivery_name}"
        df.write.parquet(staging_dir)
        rename(self.spark, staging_dir, target_dir)

    def publish(self, payloads_df: DataFrame, now: datetime | None = None) -> None:
        """Publish each `payload` as a message in one new batch. Unsafe for concurrent publishers.

        Each task writes one partition and continues from its last offset, avoiding a shuffle.
        """
        aggregations = to_columns(
            "max(offset_no) + 1 AS base", "max(batch_id) AS last_batch_id"
        )
        end_offsets = AdaptiveLookup(
            self.read().groupBy(*PARTITION_KEY).agg(*aggregations)
        )
        batch_id = end_offsets.table.selectExpr(
            "coalesce(max(last_batch_id), 0) + 1"
        ).first()[0]
        indexed_df = payloads_df.withColumn("topic", lit(self.topic)).selectExpr(
            "*",
            "spark_partition_id() AS partition_no",
            "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS place",
        )
        self.deliver(
            end_offsets.join_to(indexed_df, PARTITION_KEY, "left").selectExpr(
                f"{batch_id}L AS batch_id",
                *PARTITION_KEY,
                "coalesce(base, 0) + place AS offset_no",
                f"{utc_time(now)} AS sent_at",
                "payload",
            )
        )

    def _has_deliveries(self) -> bool:
        filesystem, pattern = resolve_hadoop_path(
            self.spark, f"{self.folder}/delivery-*"
        )
        return bool(filesystem.globStatus(pattern))
