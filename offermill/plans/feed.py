"""Plans for the raw feed: message validation, quarantine of rejects, and ingest metrics."""

from pyspark.sql import DataFrame, SparkSession

from offermill.functions.numbers import to_days, to_price
from offermill.functions.pictures import join_names
from offermill.jobs.bootstrap import get_registered_suppliers
from offermill.jobs.consume import consume_to_batch_files, quarantine
from offermill.operators import batch_log, feed_quality
from offermill.operators.messages import (
    IMAGES_FIELD,
    filter_accepted_messages,
    validate_payloads,
    encode_messages,
    extract_feed_images,
    screen_messages,
)
from offermill.operators.pictures import find_new_image_names
from offermill.schemas import DELIVERY_KEY, OFFER_FIELDS
from offermill.sources.feed import FolderFeed
from offermill.sources.snapshot import Snapshot
from offermill.sources.warehouse import BATCH_LOG, QUARANTINE, Warehouse
from offermill.workspace import checkpointed, new_folder_path


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's payload validation (gate 1) verdict and supplier ID, if available."""
    validated = validate_payloads(Snapshot(spark, data_dir).messages())
    return validated.selectExpr(*DELIVERY_KEY, "verdict", "supplier_id")


def decode_feed_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image embedded in the feed and return its content-addressed name and size."""
    images = extract_feed_images(Snapshot(spark, data_dir).messages())
    return images.selectExpr("* EXCEPT (content)", "bigint(length(content)) AS n_bytes")


def consume_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted offers as CSV batch files, quarantine the rest and return the offers."""
    offers = consume_to_batch_files(
        Warehouse.fresh(spark),
        Snapshot(spark, data_dir).messages(),
        new_folder_path(spark, "batches"),
    )
    return offers.selectExpr(
        *DELIVERY_KEY,
        "supplier_id",
        "supplier_name",
        "item_uid",
        "title",
        f"{to_price('price')} AS price",
        "category_id",
        f"{to_days('delivery_days')} AS delivery_days",
        "description",
        f"{join_names('image_paths')} AS pictures",
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw payloads rejected by either gate and return the rejects with checksums."""
    warehouse = Warehouse.fresh(spark)
    quarantine(warehouse, Snapshot(spark, data_dir).messages())
    return warehouse.read(QUARANTINE).selectExpr(
        *DELIVERY_KEY,
        "gate",
        "reject_reason",
        "supplier_id",
        "md5(payload) AS payload_md5",
    )


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the batch log: each run's counts and whether it had data to load."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    validated = validate_payloads(snapshot.messages())
    validated = checkpointed(
        validated.selectExpr("batch_id", "verdict", "supplier_id", "image_paths")
    )
    metrics = batch_log.compute_batch_metrics(
        validated,
        find_new_image_names(validated, snapshot.table("image_index")),
        get_registered_suppliers(snapshot),
        snapshot.table("ingest_runs"),
    )
    warehouse.overwrite(BATCH_LOG, metrics)
    return warehouse.read(BATCH_LOG).selectExpr(*metrics.columns)


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per batch, the messages that pass each ingest step and those still current."""
    return feed_quality.compute_validation_funnel(
        screen_messages(Snapshot(spark, data_dir).messages())
    )


def supplier_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's reject counts and most common reject reason."""
    return feed_quality.build_supplier_scorecard(
        screen_messages(Snapshot(spark, data_dir).messages())
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in supplier payloads to detect schema drift."""
    return feed_quality.profile_fields(Snapshot(spark, data_dir).messages())


def split_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price lists split across batches, where the second part overwrites the first."""
    return feed_quality.find_split_uploads(
        filter_accepted_messages(Snapshot(spark, data_dir).messages())
    )


def publish_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart as messages with embedded images, then read them back."""
    snapshot = Snapshot(spark, data_dir)
    feed = FolderFeed(spark, new_folder_path(spark, "feed"))
    mart = snapshot.table("price_mart")
    feed.publish(encode_messages(mart, snapshot.table("image_store")))
    schema = (
        f"{mart.selectExpr(*OFFER_FIELDS).schema.toDDL()}, {IMAGES_FIELD} ARRAY<STRING>"
    )
    return (
        feed.read()
        .selectExpr(f"inline(array(from_json(string(payload), '{schema}')))")
        .selectExpr(*OFFER_FIELDS, f"array_join({IMAGES_FIELD}, ' ') AS image_uris")
    )
