"""An LSM-style store of all line hashes seen so far, organised as levels of sorted runs.

A run is a Parquet table, bucketed and sorted by hash. Each batch adds one run to level 0, and a
full level is compacted into one run at the next level. The number of runs to check is therefore
logarithmic in the number of earlier batches, and they are merge-joined bucket by bucket without
being shuffled.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.llm.id_ranges import get_shuffle_partitions
from offermill.workspace import resolve_hadoop_path

_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-[0-9a-f]+")


class Run(NamedTuple):
    """Metadata for a committed run."""

    level: int
    first_batch: int
    last_batch: int
    n_buckets: int
    location: str


class LineRunStore:
    """A store of sorted runs in `folder`, which may be new or populated by earlier jobs.

    The store is append-only. Each run has its own folder and becomes visible only once committed,
    so an interrupted job needs no recovery. Only one job may write to a store at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs_per_level: int = 3,
        n_buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        self._runs = self._stored_runs()
        stored_buckets = self._runs[0].n_buckets if self._runs else None
        self._n_buckets = stored_buckets or n_buckets or get_shuffle_partitions(spark)

    def live_runs(self) -> list[Run]:
        """Return runs not superseded by compaction, oldest first. Others are only for replays."""
        live: list[Run] = []
        for run in sorted(self._runs, key=lambda run: (run.first_batch, -run.level)):
            if not live or run.first_batch > live[-1].last_batch:
                live.append(run)
        return live

    def admit(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Store and return a batch's new `line_hash` values, each with its smallest `doc_id`.

        Batch ids must increase. Replaying a batch id returns its original result.
        """
        for run in self._runs:
            if (run.level, run.first_batch) == (0, batch_id):
                return self._read(run)
        if batch_id <= max((run.last_batch for run in self._runs), default=-1):
            raise ValueError(f"batch {batch_id} is out of order")
        self._compact()
        return self._read(self._write(self.unseen(lines), 0, batch_id, batch_id))

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows that `admit` would store for these lines, without writing them."""
        new_hashes = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        new_hashes = new_hashes.repartition(self._n_buckets, "line_hash")
        for run in self.live_runs():
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return new_hashes

    def _compact(self) -> None:
        while live := self.live_runs():
            level_runs = [run for run in live if run.level == live[-1].level]
            if len(level_runs) < self._runs_per_level:
                return
            merged = reduce(DataFrame.union, map(self._read, level_runs))
            self._write(
                merged.repartition(self._n_buckets, "line_hash"),
                level_runs[0].level + 1,
                level_runs[0].first_batch,
                level_runs[-1].last_batch,
            )

    def _write(
        self, hashes: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> Run:
        name = (
            f"level{level}-batches{first_batch}to{last_batch}-buckets{self._n_buckets}"
        )
        location = f"{self._folder}/{name}-{uuid.uuid4().hex}"
        with self._table_name() as table:
            writer = hashes.write.bucketBy(self._n_buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=location)
        self._runs.append(
            Run(level, first_batch, last_batch, self._n_buckets, location)
        )
        return self._runs[-1]

    def _read(self, run: Run) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (line_hash BINARY, doc_id BIGINT) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.n_buckets} BUCKETS "
                "LOCATION {location}",
                location=run.location,
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Bucketing requires a catalog entry. The table is external, so dropping it keeps the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _stored_runs(self) -> list[Run]:
        filesystem, pattern = resolve_hadoop_path(
            self._spark, f"{self._folder}/level*/_SUCCESS"
        )
        folders = [
            status.getPath().getParent()
            for status in filesystem.globStatus(pattern) or []
        ]
        return [
            Run(*map(int, name_match.groups()), folder.toString())
            for folder in folders
            if (name_match := _RUN_NAME_PATTERN.fullmatch(folder.getName()))
        ]
