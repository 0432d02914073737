"""Streaming monitors, each run until it has processed all available snapshot data."""

from pyspark.sql import DataFrame, SparkSession

from offermill.sources.snapshot import Snapshot
from offermill.sources.warehouse import Warehouse
from offermill.streaming.activity import IdleAlerts, UploadSessions, VerdictWindows
from offermill.streaming.archive import MessageArchive
from offermill.streaming.picture_watch import ConflictAlerts, PictureRefcounts
from offermill.streaming.price_changes import PriceChanges


def stream_verdict_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per two-minute tumbling window and validation verdict."""
    feed_df = Snapshot(spark, data_dir).messages(streaming=True)
    return VerdictWindows(Warehouse.fresh(spark)).catch_up(feed_df)


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each supplier's uploads by inactivity gap, as price lists have no end marker."""
    feed_df = Snapshot(spark, data_dir).messages(streaming=True)
    return UploadSessions(Warehouse.fresh(spark)).catch_up(feed_df)


def stream_idle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on idle periods over seven days, including those that end between weekly reports."""
    feed_df = Snapshot(spark, data_dir).messages(streaming=True)
    return IdleAlerts(Warehouse.fresh(spark)).catch_up(feed_df)


def stream_unique_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages, deduplicating redeliveries, and return them with payload checksums."""
    feed_df = Snapshot(spark, data_dir).stream("offer_feed")
    archive_df = MessageArchive(Warehouse.fresh(spark)).catch_up(feed_df)
    return archive_df.selectExpr("* EXCEPT (payload)", "md5(payload) AS payload_md5")


def stream_picture_conflict_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a supplier sends an image that another supplier references in the mart."""
    snapshot = Snapshot(spark, data_dir)
    job = ConflictAlerts(Warehouse.fresh(spark), snapshot.table("price_mart"))
    return job.catch_up(snapshot.messages(streaming=True))


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a batch changes an item's last known price."""
    snapshot = Snapshot(spark, data_dir)
    job = PriceChanges(Warehouse.fresh(spark), snapshot.table("price_mart"))
    return job.catch_up(snapshot.stream("batch_rows"))


def stream_picture_refcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a reference-counted image index as price lists are replaced."""
    snapshot = Snapshot(spark, data_dir)
    job = PictureRefcounts(Warehouse.fresh(spark), snapshot.table("price_mart"))
    return job.catch_up(snapshot.stream("batch_rows"))
