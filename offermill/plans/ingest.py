"""End-to-end ingest plans: a normal run, crash recovery, and a run with concurrent cleanup."""

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from offermill.jobs.bootstrap import import_catalog, import_images
from offermill.jobs.consume import consume_for_load
from offermill.jobs.load import load_batch_folder
from offermill.jobs.maintenance import clean_up_during_ingest
from offermill.operators.catalog import flatten_offers
from offermill.operators.conflicts import shared_image_conflicts
from offermill.operators.messages import screen_messages
from offermill.operators.pictures import (
    known_image_names,
    get_live_images,
    flag_matching_images,
)
from offermill.operators.price_lists import FEED_ORDER, get_latest_price_lists
from offermill.plans import SNAPSHOT_TIME
from offermill.policy import POLL_SIZE, READ_SIZE
from offermill.schemas import DELIVERY_KEY, MART_COLUMNS, OFFER_KEY
from offermill.session import run_concurrently
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.snapshot import Snapshot
from offermill.sources.warehouse import MART, Warehouse
from offermill.streaming.ingest import AuditedIngest, Ingest
from offermill.workspace import checkpointed, new_folder_path


class _InterruptedIngest(Ingest):
    """Ingest job that fails after writing images and offers but before committing offsets."""

    has_stopped = False

    def commit(self, offsets: DataFrame) -> None:
        self.has_stopped = True
        raise InterruptedError("stopped on purpose between load and commit")


def _build_ingest_job(
    snapshot: Snapshot,
    image_folder: PictureFolder | None = None,
    job: type[Ingest] = Ingest,
    **options
) -> Ingest:
    warehouse = Warehouse.fresh(snapshot.spark)
    import_catalog(warehouse, snapshot)
    image_folder = image_folder or PictureFolder.create(snapshot.spark)
    return job(warehouse, image_folder, snapshot.table("ingest_runs"), **options)


def _drain_feed(
    job: Ingest, snapshot: Snapshot, read_size: int = READ_SIZE
) -> DataFrame:
    return job.drain(lambda: snapshot.table("offer_feed"), read_size)


def catalog_ingest(
    spark: SparkSession, data_dir: str, read_size: int = READ_SIZE
) -> DataFrame:
    """Stream the entire feed into the snapshot's mart and return the resulting offers."""
    snapshot = Snapshot(spark, data_dir)
    job = _build_ingest_job(snapshot)
    _drain_feed(job, snapshot, read_size)
    return flatten_offers(job.warehouse.scan(MART, MART_COLUMNS))


def drain_feed_backlog(
    spark: SparkSession, data_dir: str, read_size: int = POLL_SIZE
) -> DataFrame:
    """Ingest and commit the feed in small reads, reporting mart and index changes per read."""
    snapshot = Snapshot(spark, data_dir)
    return _drain_feed(
        _build_ingest_job(snapshot, job=AuditedIngest), snapshot, read_size
    )


def catalog_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from the committed offsets, fail once between load and commit, then restart.

    This simulates a worst-case crash. It returns the same offers as an uninterrupted run.
    """
    snapshot = Snapshot(spark, data_dir)
    failing_job = _build_ingest_job(
        snapshot, job=_InterruptedIngest, commits=snapshot.table("offset_commits")
    )
    try:
        _drain_feed(failing_job, snapshot)
    except StreamingQueryException:
        if not failing_job.has_stopped:
            raise
    restarted_job = Ingest(
        failing_job.warehouse,
        failing_job.pictures,
        failing_job.runs,
        commits=failing_job.commits,
    )
    _drain_feed(restarted_job, snapshot)
    return flatten_offers(restarted_job.warehouse.scan(MART, MART_COLUMNS))


def ingest_with_concurrent_cleanup(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    read_size: int = READ_SIZE,
) -> DataFrame:
    """Run ingest and cleanup concurrently, then reconcile the live images against storage.

    Returns one row per image referenced by the final mart. Each was stored before the run
    (`was_stored`), is new to both mart and index (`is_new`), or was already missing. `is_lost`
    flags either of the first two if not stored afterwards, which no interleaving can cause.
    """
    snapshot = Snapshot(spark, data_dir)
    job = _build_ingest_job(snapshot, import_images(snapshot))
    run_concurrently(
        spark,
        lambda: _drain_feed(job, snapshot, read_size),
        lambda: clean_up_during_ingest(job.pictures, job.warehouse, now),
    )
    mart = job.warehouse.scan(MART, ["image_paths"])
    known_images = known_image_names(snapshot.table("image_index")).union(
        get_live_images(snapshot.table("price_mart"))
    )
    live_images = flag_matching_images(
        get_live_images(mart), snapshot.table("image_store"), "was_stored"
    )
    live_images = flag_matching_images(live_images, known_images, "is_familiar")
    return flag_matching_images(
        live_images, job.pictures.list_images(), "is_stored"
    ).selectExpr(
        "image_name",
        "was_stored",
        "NOT is_familiar AS is_new",
        "is_stored",
        "(was_stored OR NOT is_familiar) AND NOT is_stored AS is_lost",
    )


def ingest_via_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feed into CSV files and images, then load the files and commit the offsets.

    Use this when consuming and loading run as separate tasks. The mart, images, index,
    quarantine, batch log and offsets end up in the same state as after `catalog_ingest`.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    batch_dir = new_folder_path(spark, "batches")
    runs = snapshot.table("ingest_runs")
    import_catalog(warehouse, snapshot)
    consume_for_load(
        warehouse, PictureFolder.create(spark), snapshot.messages(), batch_dir, runs
    )
    load_batch_folder(warehouse, batch_dir, runs)
    return flatten_offers(warehouse.read(MART))


def feed_to_picture_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the current offers from raw messages and return the pairs that share an image."""
    accepted = screen_messages(Snapshot(spark, data_dir).messages()).filter(
        "verdict = 'accepted'"
    )
    offers = accepted.selectExpr(
        *DELIVERY_KEY, *OFFER_KEY, "title", "image_paths", "rule_verdict"
    )
    return shared_image_conflicts(
        get_latest_price_lists(checkpointed(offers), None, FEED_ORDER).offers
    )
