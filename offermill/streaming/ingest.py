"""Streaming ingest that parses raw offer messages, stores pictures and replaces price lists."""

from pyspark.sql import DataFrame

from offermill.jobs.intake import IngestPlan
from offermill.jobs.load import replace_lists, validate_batch_order, read_stored_offers
from offermill.jobs.picture_index import IndexDiff, ReferenceCounts
from offermill.operators.messages import drop_valid_payloads, screen_messages
from offermill.operators.offsets import next_offsets, filter_pending_messages
from offermill.operators.picture_history import get_changed_counts
from offermill.operators.price_lists import PriceLists
from offermill.policy import MAX_PICTURES_PER_OFFER
from offermill.session import run_concurrently
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.warehouse import MART, OFFSETS, PICTURE_INDEX, Table, Warehouse
from offermill.streaming.job import StreamJob, with_batch_id
from offermill.workspace import checkpointed, scratch_table

READ_LOG = Table(
    "read_log",
    """first_batch_id BIGINT, last_batch_id BIGINT, n_messages BIGINT, n_offers BIGINT,
    n_indexed BIGINT, n_added BIGINT, n_removed BIGINT, index_written BOOLEAN, read_no BIGINT""",
    "read_no",
)


class Ingest(StreamJob):
    """Keeps the mart, picture folder and picture index in sync with the feed.

    Feed batches must arrive complete and in order. A micro-batch containing several is applied in
    one pass, with the same result as applying them sequentially. Messages without a `batch_id`
    (e.g. from Kafka) form one feed batch per micro-batch. `runs` provides each batch's start time;
    if omitted, loads are stamped with the processing time. `commits` is a previous consumer's
    commit log, used to skip messages it already processed.

    Only the first micro-batch after startup scans the full mart. Later ones read only the price
    lists of the suppliers they contain.
    """

    name = "ingest"

    def __init__(
        self,
        warehouse: Warehouse,
        pictures: PictureFolder,
        runs: DataFrame | None = None,
        max_pictures: int = MAX_PICTURES_PER_OFFER,
        commits: DataFrame | None = None,
    ):
        super().__init__(warehouse)
        self.pictures = pictures
        self.runs = runs
        self.max_pictures = max_pictures
        self.commits = commits
        self._counts: ReferenceCounts | None = None

    def on_start(self) -> None:
        """Invalidate cached counts; another job may have changed the mart since the last run."""
        self._counts = None

    def store(self, batch_df: DataFrame, read_no: int) -> None:
        """Process raw messages, parsing each once. Also works on a static DataFrame."""
        if self.commits is not None:
            batch_df = filter_pending_messages(batch_df, self.commits)
        validated_df = screen_messages(
            with_batch_id(batch_df, read_no), self.max_pictures
        )
        with scratch_table(drop_valid_payloads(validated_df)) as messages:
            offsets = checkpointed(next_offsets(messages))
            if not offsets.isEmpty():
                with self.warehouse.lease():
                    validate_batch_order(self.warehouse, offsets)
                    self._apply(messages, offsets, read_no)
                    self.commit(offsets)

    def load(self, price_lists: PriceLists) -> None:
        """Load a micro-batch's price lists into the mart."""
        replace_lists(self.warehouse, price_lists)

    def on_loaded(
        self, offsets: DataFrame, index_diff: IndexDiff | None, read_no: int
    ) -> None:
        """Hook called after offers are stored and before `index_diff`, if any, is applied."""

    def commit(self, offsets: DataFrame) -> None:
        """Commit each source partition's next offset for the loaded batches."""
        self.warehouse.overwrite(OFFSETS, offsets)

    def result(self) -> DataFrame:
        """Return the current contents of the mart."""
        return self.warehouse.read(MART)

    def _apply(self, validated_df: DataFrame, offsets: DataFrame, read_no: int) -> None:
        """Write pictures, batch log, mart and index, in that order so any failure is safe."""
        # Clear the cached counts up front so that a retry after a failure recomputes them.
        ref_counts, self._counts = self._counts, None
        plan = IngestPlan(self.warehouse, validated_df, self.runs, ref_counts)
        if plan.lists.senders.n_rows:
            index_diff, _ = run_concurrently(
                self.spark,
                lambda: plan.counts.update(get_changed_counts(plan.history)),
                lambda: plan.store(self.pictures),
            )
            self.load(plan.lists)
            self.on_loaded(offsets, index_diff, read_no)
            plan.counts.write_index(index_diff)
        else:
            plan.store(self.pictures)
            self.on_loaded(offsets, None, read_no)
        self._counts = plan.counts


class AuditedIngest(Ingest):
    """`Ingest` that also logs each micro-batch's batch range and resulting mart and index sizes.

    Both sizes are counted from the stored files. The mart is counted in full once, then
    incrementally from the price lists of the affected suppliers.
    """

    _n_offers: int | None = None

    def on_start(self) -> None:
        super().on_start()
        self._n_offers = None

    def load(self, price_lists: PriceLists) -> None:
        def count_affected_offers() -> int:
            return read_stored_offers(
                self.warehouse, price_lists.senders, ["supplier_id"]
            ).count()

        # Clear the cached total up front so that a retry after a failure recomputes it.
        n_offers, self._n_offers = self._n_offers, None
        n_unaffected = None if n_offers is None else n_offers - count_affected_offers()
        super().load(price_lists)
        if n_unaffected is not None:
            self._n_offers = n_unaffected + count_affected_offers()

    def on_loaded(
        self, offsets: DataFrame, index_diff: IndexDiff | None, read_no: int
    ) -> None:
        # Keep the audit row from an earlier attempt, since a retry may see the updated index.
        if (
            not self.warehouse.partition_values(READ_LOG)
            .filter(f"read_no = {read_no:d}")
            .isEmpty()
        ):
            return
        n_added, n_removed = (
            (index_diff.n_added, index_diff.n_removed) if index_diff else (0, 0)
        )
        if self._n_offers is None:
            self._n_offers = self.warehouse.scan(MART, ["supplier_id"]).count()
        n_indexed = self.warehouse.read(PICTURE_INDEX).dropna().count()
        audit_df = offsets.selectExpr(
            "min(batch_id) AS first_batch_id",
            "max(batch_id) AS last_batch_id",
            "sum(n_messages) AS n_messages",
            f"{self._n_offers}L AS n_offers",
            f"{n_indexed + n_added - n_removed}L AS n_indexed",
            f"{n_added}L AS n_added",
            f"{n_removed}L AS n_removed",
            f"{n_added + n_removed} > 0 AS index_written",
        )
        self.append(READ_LOG, audit_df, read_no)

    def result(self) -> DataFrame:
        """Return the audit log, with micro-batches numbered from 1."""
        audit_log = self.warehouse.read(READ_LOG)
        return audit_log.selectExpr("read_no + 1 AS read_no", "* EXCEPT (read_no)")
