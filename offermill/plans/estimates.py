"""Low-cost approximations for planning and for checks that do not need exact results."""

from pyspark.sql import DataFrame, SparkSession

from offermill.operators import sketches
from offermill.operators.messages import extract_feed_images
from offermill.sources.snapshot import Snapshot
from offermill.sources.warehouse import Table, Warehouse

PICTURE_SKETCHES = Table(
    "picture_sketches",
    "batch_id BIGINT, n_references BIGINT, sketch BINARY",
    "batch_id",
)


def approx_distinct_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct live image counts per category and overall to sanity-check the index."""
    return sketches.estimate_distinct_pictures(
        Snapshot(spark, data_dir).table("price_mart")
    )


def approx_picture_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per batch and estimate distinct image growth from the sketches alone."""
    warehouse = Warehouse.fresh(spark)
    rows = Snapshot(spark, data_dir).table("batch_rows")
    warehouse.overwrite(PICTURE_SKETCHES, sketches.build_batch_picture_sketches(rows))
    return sketches.estimate_picture_growth(warehouse.read(PICTURE_SKETCHES))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles and the upper-tail delivery time for each category."""
    return sketches.estimate_price_quantiles(
        Snapshot(spark, data_dir).table("price_mart")
    )


def frequent_feed_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently resent images (heavy hitters) that inflate the feed."""
    return sketches.find_frequent_images(
        extract_feed_images(Snapshot(spark, data_dir).messages())
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files that no offer references. May miss a few, but never flags a live image."""
    snapshot = Snapshot(spark, data_dir)
    files = snapshot.table("image_store").selectExpr(
        "image_name", "bigint(length(content)) AS n_bytes", "modified_at"
    )
    return sketches.find_approx_orphans(files, snapshot.table("price_mart"))
