"""Pre-load writes shared by all ingest paths: rejected messages, images and the batch log."""

from pyspark.sql import DataFrame

from offermill.jobs.load import read_stored_offers
from offermill.jobs.picture_index import ReferenceCounts
from offermill.operators.batch_log import compute_batch_metrics
from offermill.operators.distribution import AdaptiveLookup, StreamingLookup
from offermill.operators.messages import split_rejects
from offermill.operators.picture_history import (
    compute_reference_deltas,
    find_image_uploads,
    with_reference_counts,
)
from offermill.operators.pictures import (
    dedupe_batch_images,
    get_live_images,
    filter_unindexed_images,
)
from offermill.operators.price_lists import FEED_ORDER, get_latest_price_lists
from offermill.session import run_concurrently
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.warehouse import (
    BATCH_LOG,
    MART,
    PICTURE_INDEX,
    QUARANTINE,
    Warehouse,
)
from offermill.workspace import checkpointed


class IngestPlan:
    """Changes to the current mart, computed from any number of batches of validated messages.

    Equivalent to processing the batches sequentially. Pass `ref_counts` to avoid a full mart scan.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        validated: DataFrame,
        runs: DataFrame | None,
        ref_counts: ReferenceCounts | None = None,
    ):
        self._warehouse = warehouse
        self._screened = validated
        self._runs = runs
        self._accepted, self._rejected = split_rejects(validated)
        deltas, self.counts = run_concurrently(
            warehouse.spark,
            self._compare_lists,
            lambda: ref_counts or ReferenceCounts(warehouse),
        )
        self.history = checkpointed(
            with_reference_counts(deltas.table, self.counts.among(deltas))
        )

    def store(self, image_store: PictureFolder) -> None:
        """Quarantine rejected messages, upload new images and log the batches. Idempotent."""
        warehouse = self._warehouse
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(
                QUARANTINE, self._rejected, self._screened
            ),
            lambda: self._upload_and_log(image_store),
        )

    def _compare_lists(self) -> AdaptiveLookup:
        self.lists = get_latest_price_lists(self._accepted, self._runs, FEED_ORDER)
        columns = ("supplier_id", "image_paths")
        existing_offers = read_stored_offers(
            self._warehouse, self.lists.senders, columns
        )
        return StreamingLookup(
            compute_reference_deltas(self._accepted, existing_offers, FEED_ORDER)
        )

    def _upload_and_log(self, image_store: PictureFolder) -> None:
        warehouse = self._warehouse
        index = self._warehouse.read(PICTURE_INDEX)
        logged_ids = warehouse.partition_values(BATCH_LOG)
        batch_ids = self._screened.select("batch_id").distinct()
        if (
            not logged_ids.isEmpty()
            and batch_ids.join(logged_ids, "batch_id", "left_anti").isEmpty()
        ):
            # On retry, keep the earlier attempt's metrics: after its load, nothing would count as
            # new. Re-upload unindexed images in case a cleanup has deleted them since.
            live_images = StreamingLookup(get_live_images(self.lists.offers))
            self._upload(image_store, filter_unindexed_images(live_images, index))
            return
        uploads = checkpointed(find_image_uploads(self.history, self._accepted, index))
        runs = self._runs
        if runs is not None:
            up_to_latest_batch = (
                runs.batch_id <= batch_ids.selectExpr("max(batch_id)").scalar()
            )
            runs = runs.filter(up_to_latest_batch).join(
                logged_ids, "batch_id", "left_anti"
            )
        new_images = uploads.withColumnRenamed("batch_id", "first_batch_id")
        metrics = compute_batch_metrics(
            self._screened, new_images, warehouse.partition_values(MART), runs
        )
        metrics, _ = run_concurrently(
            warehouse.spark,
            lambda: checkpointed(metrics),
            lambda: self._upload(image_store, uploads),
        )
        warehouse.overwrite(BATCH_LOG, metrics)

    def _upload(self, image_store: PictureFolder, uploads: DataFrame) -> None:
        image_names = StreamingLookup(uploads.select("image_name"))
        if image_names.n_rows:
            image_store.write_images(
                dedupe_batch_images(self._accepted, only=image_names)
            )
