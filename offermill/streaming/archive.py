"""Exactly-once archiving of messages from an at-least-once feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns
from offermill.schemas import MESSAGE_KEY, PARTITION_KEY
from offermill.sources.warehouse import Table
from offermill.streaming.job import StreamJob, with_batch_id
from offermill.workspace import checkpointed

ARCHIVE = Table(
    "message_archive",
    """topic STRING, partition_no INT, offset_no BIGINT, first_batch_id BIGINT,
    sent_at TIMESTAMP_NTZ, payload BINARY, read_no BIGINT""",
    "read_no",
)
ARCHIVE_RANGES = Table(
    "message_archive_ranges",
    "topic STRING, partition_no INT, low BIGINT, high BIGINT, read_no BIGINT",
    "read_no",
)


class MessageArchive(StreamJob):
    """Archives each message's first delivery and drops duplicates, however late they arrive.

    Keeping every key in the state store would cause unbounded growth, so messages are deduplicated
    against the archive itself. Each micro-batch records its offset ranges, which limits the lookup
    to the span of earlier micro-batches with overlapping ranges.
    """

    name = "message_archive"

    def store(self, batch_df: DataFrame, read_no: int) -> None:
        batch_df = with_batch_id(batch_df, read_no)
        range_aggs = to_columns("min(offset_no) AS low", "max(offset_no) AS high")
        offset_ranges = checkpointed(batch_df.groupBy(*PARTITION_KEY).agg(*range_aggs))
        delivery_struct = "struct(batch_id AS first_batch_id, sent_at, payload)"
        first_delivery = expr(f"min_by({delivery_struct}, batch_id) AS delivery")
        messages = (
            batch_df.groupBy(*MESSAGE_KEY)
            .agg(first_delivery)
            .selectExpr(*MESSAGE_KEY, "delivery.*")
        )
        overlap = (
            self.warehouse.read(ARCHIVE_RANGES)
            .join(
                offset_ranges.toDF(*PARTITION_KEY, "new_low", "new_high"),
                list(PARTITION_KEY),
            )
            .filter(f"read_no < {read_no:d} AND low <= new_high AND new_low <= high")
            .selectExpr("min(read_no) AS since", "max(read_no) AS until")
            .first()
        )
        if overlap.since is not None:
            partition_filter = f"read_no BETWEEN {overlap.since} AND {overlap.until}"
            archived = self.warehouse.read(ARCHIVE).filter(partition_filter)
            messages = messages.join(archived, list(MESSAGE_KEY), "left_anti")
        self.append(ARCHIVE, messages, read_no)
        self.append(ARCHIVE_RANGES, offset_ranges, read_no)

    def result(self) -> DataFrame:
        """Return the archived messages with their raw, unmodified payloads."""
        return self.warehouse.read(ARCHIVE).drop("read_no")
