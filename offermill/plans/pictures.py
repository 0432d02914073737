"""Populate the image store and its index, and reconcile them with the mart."""

from pyspark.sql import DataFrame, SparkSession

from offermill.jobs.load import refresh_image_index
from offermill.jobs.maintenance import restore_images
from offermill.operators import picture_audit, pictures
from offermill.operators.messages import filter_accepted_messages
from offermill.operators.price_lists import (
    FILE_ORDER,
    get_latest_price_lists,
    replace_supplier_offers,
)
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.snapshot import Snapshot
from offermill.sources.warehouse import PICTURE_INDEX, Warehouse


def store_new_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unindexed images from accepted messages and return their file sizes and checksums."""
    snapshot = Snapshot(spark, data_dir)
    folder = PictureFolder.create(spark)
    accepted_df = filter_accepted_messages(snapshot.messages())
    new_images_df = pictures.new_images(accepted_df, snapshot.table("image_index"))
    return folder.add_checksums(folder.write_images(new_images_df)).selectExpr(
        "image_name", "n_bytes", "content_md5", "first_batch_id"
    )


def refresh_picture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stale image index from the mart and flag previously indexed names."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    old_index_df = snapshot.table("image_index")
    warehouse.overwrite(PICTURE_INDEX, old_index_df)
    refresh_image_index(warehouse, snapshot.table("price_mart"))
    return pictures.flag_matching_images(
        warehouse.read(PICTURE_INDEX), old_index_df, "was_indexed"
    )


def picture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references, distinct images and index entries to measure reuse and index staleness."""
    snapshot = Snapshot(spark, data_dir)
    return pictures.count_images(
        snapshot.table("price_mart"), snapshot.table("image_index")
    )


def offer_picture_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per offer-to-image reference."""
    return pictures.picture_links(Snapshot(spark, data_dir).table("price_mart"))


def list_orphan_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored files that no offer references, with their sizes. Nothing is deleted."""
    snapshot = Snapshot(spark, data_dir)
    files_df = pictures.get_file_sizes(snapshot.table("image_store"))
    return pictures.find_orphan_images(
        files_df, pictures.get_live_images(snapshot.table("price_mart"))
    )


def picture_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find image names present in only one or two of the mart, index and store."""
    tables = map(
        Snapshot(spark, data_dir).table, ("price_mart", "image_index", "image_store")
    )
    return picture_audit.reconcile_images(*tables)


def pictures_released_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images that will be unreferenced once the pending batches are loaded."""
    snapshot = Snapshot(spark, data_dir)
    mart_df = snapshot.table("price_mart")
    incoming_df = snapshot.table("batch_rows")
    price_lists_df = get_latest_price_lists(incoming_df, None, FILE_ORDER)
    updated_df = replace_supplier_offers(mart_df, price_lists_df)
    return picture_audit.find_dereferenced_images(
        mart_df, incoming_df, updated_df, snapshot.table("image_store")
    )


def offers_with_missing_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that reference images missing from the store, so the images can be resent."""
    snapshot = Snapshot(spark, data_dir)
    mart_df = snapshot.table("price_mart")
    files_df = snapshot.table("image_store")
    return picture_audit.find_items_missing_images(mart_df, files_df)


def verify_picture_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each stored file's checksum against the content hash in its name."""
    return picture_audit.verify_files(Snapshot(spark, data_dir).table("image_store"))


def restore_pictures_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing or corrupt referenced images from messages still retained in the feed."""
    snapshot = Snapshot(spark, data_dir)
    mart_df = snapshot.table("price_mart")
    files_df = snapshot.table("image_store")
    broken_images_df = picture_audit.find_broken_live_images(mart_df, files_df)
    return restore_images(
        PictureFolder.create(spark), broken_images_df, snapshot.messages()
    )


def duplicate_picture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical files with different names, which content addressing fails to deduplicate."""
    return picture_audit.summarise_duplicate_files(
        Snapshot(spark, data_dir).table("image_store")
    )


def supplier_picture_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's image storage usage with and without deduplication."""
    snapshot = Snapshot(spark, data_dir)
    mart_df = snapshot.table("price_mart")
    files_df = snapshot.table("image_store")
    return picture_audit.compute_supplier_storage(mart_df, files_df)
