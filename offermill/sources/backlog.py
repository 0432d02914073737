"""Stream a table of batches as size-limited micro-batches.

Spark's file source can limit a micro-batch by files or bytes, but that would split batches.
Instead, batches are grouped into micro-batches up front, each with a small manifest file, and Spark
streams the manifests.
"""

import json
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_set, count

from offermill.workspace import resolve_hadoop_path, read_text, write_text


class Backlog:
    """Plans micro-batches over `load_table`, which returns the current Parquet rows.

    The rows may be filtered. Each micro-batch takes the next whole batches in `batch_id` order: as
    many as fit in `max_rows` rows, but at least one. A batch must be complete when it becomes
    visible, and its ID must be higher than all earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[], DataFrame],
        folder: str,
        max_rows: int,
    ):
        self._spark = spark
        self._table = load_table
        self._folder = folder
        self._max_rows = max_rows
        filesystem, path = resolve_hadoop_path(spark, folder)
        filesystem.mkdirs(path)
        self._n_reads = len(
            filesystem.globStatus(resolve_hadoop_path(spark, f"{folder}/read-*")[1])
        )
        self._arrived: DataFrame | None = None
        self._files: set[str] = set()

    def plan(self) -> None:
        """Write manifests for the batches that have none yet."""
        self._arrived = pending_df = self._table()
        seen_files, self._files, n_planned = (
            self._files,
            set(pending_df.inputFiles()),
            0,
        )
        if self._files <= seen_files:
            return
        if self._n_reads:
            last_manifest = self._manifest(self._n_reads - 1)
            is_planned = col("batch_id") <= last_manifest["last_batch_id"]
            n_planned = last_manifest["rows_so_far"]
            if pending_df.filter(is_planned).count() > n_planned:
                raise ValueError(
                    f"earlier rows came after batch {last_manifest['last_batch_id']}"
                )
            pending_df = pending_df.filter(~is_planned)
        sizes_df = pending_df.groupBy("batch_id").agg(
            count("*").alias("n_rows"),
            collect_set("_metadata.file_path").alias("files"),
        )
        for batches in _group_batches(
            sizes_df.orderBy("batch_id").toLocalIterator(), self._max_rows
        ):
            n_planned += sum(batch.n_rows for batch in batches)
            manifest = {
                "first_batch_id": batches[0].batch_id,
                "last_batch_id": batches[-1].batch_id,
                "rows_so_far": n_planned,
                "files": sorted({file for batch in batches for file in batch.files}),
            }
            write_text(self._spark, self._location(self._n_reads), json.dumps(manifest))
            self._n_reads += 1

    def stream(self) -> DataFrame:
        """Return a stream with one micro-batch per manifest."""
        return self._spark.readStream.option("maxFilesPerTrigger", 1).text(self._folder)

    def rows(self, micro_batch_id: int) -> DataFrame:
        """Return a planned micro-batch's rows by ID, as Spark orders files only by timestamp."""
        manifest = self._manifest(micro_batch_id)
        first_id = manifest["first_batch_id"]
        last_id = manifest["last_batch_id"]
        in_manifest = col("_metadata.file_path").isin(manifest["files"])
        return self._arrived.filter(
            in_manifest & col("batch_id").between(first_id, last_id)
        )

    def _manifest(self, micro_batch_id: int) -> dict:
        return json.loads(read_text(self._spark, self._location(micro_batch_id)))

    def _location(self, micro_batch_id: int) -> str:
        return f"{self._folder}/read-{micro_batch_id:012d}.json"


def _group_batches(batches: Iterable[Row], max_rows: int) -> Iterator[list[Row]]:
    group, n_rows = [], 0
    for batch in batches:
        if group and n_rows + batch.n_rows > max_rows:
            yield group
            group, n_rows = [], 0
        group.append(batch)
        n_rows += batch.n_rows
    if group:
        yield group
