"""A lease-based distributed lock for jobs that coordinate only through shared storage."""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from offermill.workspace import resolve_hadoop_path

LEASE_TTL = timedelta(minutes=10)
_RETRY_INTERVAL_SECONDS = 0.2


@contextmanager
def lease(
    spark: SparkSession, folder: str, lapse_after: timedelta = LEASE_TTL
) -> Iterator[None]:
    """Block until the lease in `folder` is acquired, and hold it until the context exits.

    A job creates a marker file, then checks for other jobs' markers and removes its own if it finds
    one. Of two competing jobs, at least one sees the other, so no atomic operation is needed.
    Waiting jobs proceed in FIFO order. A crashed job's markers expire after `lapse_after`.
    """
    with _Notice(spark, folder, "waiting", lapse_after) as queue_marker:
        while True:
            if all(queue_marker.name < other for other in queue_marker.others()):
                with _Notice(spark, folder, "holding", lapse_after) as lock_marker:
                    if not lock_marker.others():
                        yield
                        return
            time.sleep(random.uniform(0, 2 * _RETRY_INTERVAL_SECONDS))


class _Notice:
    """An empty marker file, renewed by a heartbeat thread and deleted by the job that owns it."""

    def __init__(
        self, spark: SparkSession, folder: str, kind: str, lapse_after: timedelta
    ):
        self.name = f"{kind}-{time.time_ns()}-{uuid.uuid4().hex}"
        self._kind = kind
        self._seconds = lapse_after.total_seconds()
        self._filesystem, self._path = resolve_hadoop_path(
            spark, f"{folder}/{self.name}"
        )
        self._is_over = threading.Event()
        self._renewal = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> "_Notice":
        self._renew()
        self._renewal.start()
        return self

    def __exit__(self, *_) -> None:
        self._is_over.set()
        self._renewal.join()
        self._filesystem.delete(self._path, False)

    def others(self) -> list[str]:
        """List the other unexpired markers of this kind, using the storage system's clock."""
        statuses = self._filesystem.listStatus(self._path.getParent())
        mtimes = {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }
        cutoff = mtimes.pop(self.name) - 1000 * self._seconds
        return [
            name
            for name, mtime in mtimes.items()
            if name.startswith(self._kind) and mtime > cutoff
        ]

    def _renew(self) -> None:
        self._filesystem.create(self._path, True).close()

    def _keep_renewing(self) -> None:
        while not self._is_over.wait(self._seconds / 10):
            self._renew()
