"""Weekly maintenance plans. Cleanups run on a folder that they first populate from the snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offermill.jobs import maintenance
from offermill.jobs.bootstrap import import_images
from offermill.operators import suppliers
from offermill.plans import SNAPSHOT_TIME
from offermill.sources.snapshot import Snapshot
from offermill.workspace import new_folder_path

_FILE_OUTCOME_COLUMNS = ("image_name", "n_bytes", "outcome")


def weekly_maintenance(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Delete unindexed images, report idle suppliers, and return summary counts for both."""
    snapshot = Snapshot(spark, data_dir)
    return maintenance.run_weekly(
        import_images(snapshot),
        snapshot.table("image_index"),
        snapshot.table("price_mart"),
        new_folder_path(spark, "weekly-report"),
        now,
    ).drop("n_left", "bytes_left")


def delete_orphan_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete files that are not in the image index and return the outcome for every file."""
    snapshot = Snapshot(spark, data_dir)
    outcomes = maintenance.clean_up_images(
        import_images(snapshot), snapshot.table("image_index")
    )
    return outcomes.selectExpr(*_FILE_OUTCOME_COLUMNS)


def guarded_picture_cleanup(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Delete images the mart does not reference, except recent uploads, ignoring the index."""
    snapshot = Snapshot(spark, data_dir)
    image_folder = import_images(snapshot)
    mart = snapshot.table("price_mart")
    upload_times = None if image_folder.can_backdate else snapshot.table("image_store")
    outcomes = maintenance.clean_up_images_guarded(
        image_folder, mart, now, upload_times=upload_times
    )
    return outcomes.selectExpr(*_FILE_OUTCOME_COLUMNS)


def idle_suppliers(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return suppliers whose last load is more than seven days old, longest idle first."""
    return suppliers.idle_suppliers(Snapshot(spark, data_dir).table("price_mart"), now)


def idle_supplier_digest(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write and return an HTML report that lists the idle suppliers or states there are none."""
    mart = Snapshot(spark, data_dir).table("price_mart")
    return maintenance.write_idle_report(
        mart, new_folder_path(spark, "idle-report"), now
    )


def idle_supplier_impact(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute how many offers and image bytes retiring the idle suppliers would remove."""
    snapshot = Snapshot(spark, data_dir)
    mart = snapshot.table("price_mart")
    files = snapshot.table("image_store")
    return suppliers.compute_retirement_impact(mart, files, now)
