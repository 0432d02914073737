"""Base class for streaming jobs, with checkpoints in the warehouse and idempotent writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from offermill.operators.distribution import repartition_evenly
from offermill.policy import READ_SIZE
from offermill.sources.backlog import Backlog
from offermill.sources.warehouse import Table, Warehouse

# PySpark starts its callback server on the first `foreachBatch` call, which is not thread-safe.
_START_LOCK = threading.Lock()
_PLANNING_SECONDS = 30


def with_batch_id(messages: DataFrame, batch_id: int | None) -> DataFrame:
    """Add a `batch_id` column if it is missing, e.g. for messages read from Kafka."""
    if "batch_id" in messages.columns:
        return messages
    return messages.withColumn("batch_id", lit(batch_id).cast("bigint"))


class StreamJob(ABC):
    """A streaming job that keeps warehouse tables up to date.

    `read_no` identifies a micro-batch, which may contain several feed batches. Spark commits a
    micro-batch only after `store` returns, and otherwise replays the same rows with the same
    `read_no`, so `store` must be idempotent.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def on_start(self) -> None:
        """Hook called before each start or restart of the query."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Stateful operators belong here."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, read_no: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data stored so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`, or `availableNow` if omitted."""
        return self._start(self.prepare(stream), self.store, self.name, every)

    def drain(
        self,
        read_table: Callable[[], DataFrame],
        max_rows: int = READ_SIZE,
        every: str | None = None,
    ) -> DataFrame:
        """Process a table of feed batches in bounded micro-batches, committing each in turn.

        See `Backlog` for the arguments. If `every` is set, keep polling the table; otherwise return
        the `result`. This skips `prepare` and is intended for jobs that keep their state in tables.
        """
        query_name = f"{self.name}_backlog"
        backlog = Backlog(
            self.spark,
            read_table,
            f"{self.warehouse.location}/_reads/{query_name}",
            max_rows,
        )
        backlog.plan()
        query = self._start(
            backlog.stream(),
            lambda _, read_no: self.store(
                repartition_evenly(backlog.rows(read_no)), read_no
            ),
            query_name,
            every,
        )
        try:
            while not query.awaitTermination(_PLANNING_SECONDS):
                if every:
                    backlog.plan()
        finally:
            query.stop()
        return self.result()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def append(self, table: Table, df: DataFrame, read_no: int) -> None:
        """Write `df` to the table's `read_no` partition, overwriting any earlier attempt."""
        self.warehouse.overwrite(table, df.selectExpr("*", f"{read_no:d}L AS read_no"))

    def _start(
        self,
        stream: DataFrame,
        process_batch: Callable,
        query_name: str,
        every: str | None,
    ) -> StreamingQuery:
        self.on_start()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream.writeStream.queryName(f"{self.warehouse.database}.{query_name}")
            .outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.warehouse.location}/_checkpoints/{query_name}",
            )
            .trigger(**trigger)
        )
        with _START_LOCK:
            return writer.foreachBatch(process_batch).start()
