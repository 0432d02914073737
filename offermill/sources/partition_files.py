"""Parquet I/O for many small partitions on a mounted file system, for use inside tasks.

Spark's reader collects the status of all files in one process, and without Hadoop's native library
its writer spawns a `chmod` process for every file and folder. With one partition per supplier,
that overhead far exceeds the cost of processing the rows.
"""

import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq

from offermill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ROWS_PER_BATCH = 4096


class PartitionFiles:
    """Reads and writes `<folder>/<column>=<value>/`. Instances are serialized to executors."""

    def __init__(self, folder: str, column: str):
        self._folder, self._column = folder, column
        # The file name is unique to this instance, so `write` only overwrites its own output.
        self._own_name = f"part-{uuid.uuid4().hex}.snappy.parquet"

    def make_folders(self, values: Iterable[int]) -> None:
        """Create the folder for each partition value if it does not exist."""
        for value in values:
            os.makedirs(self._partition(value), exist_ok=True)

    def names(self, value: int | None) -> list[str]:
        """List a partition's file names, skipping hidden files as Spark does."""
        try:
            names = os.listdir(self._partition(value))
        except FileNotFoundError:
            return []
        return [name for name in names if not name.startswith(("_", "."))]

    def is_own(self, value: int | None) -> bool:
        """Return whether a partition has no data files other than the one `write` overwrites."""
        return set(self.names(value)) <= {self._own_name}

    def write(self, table: pa.Table) -> pa.Table:
        """Atomically overwrite a partition, which must satisfy `is_own`, and return `n_rows`."""
        folder = self._partition(table[self._column][0].as_py())
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        data_table = table.drop_columns(self._column)
        with pa.OSFile(temp_path, "wb") as file:
            pq.write_table(
                data_table, file, store_schema=False, write_page_checksum=True
            )
        os.replace(temp_path, f"{folder}/{self._own_name}")
        return pa.table({"n_rows": [len(table)]})

    def read(
        self, files: Iterable[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Read files by partition value and name. `schema` must start with the partition column."""
        for batch in files:
            for value, name in zip(*batch.to_pydict().values(), strict=True):
                yield from self._read_file(value, name, schema)

    def _read_file(
        self, value: int | None, name: str, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        data_columns = schema.names[1:]
        with pa.OSFile(f"{self._partition(value)}/{name}") as source:
            file = pq.ParquetFile(source, page_checksum_verification=True)
            for batch in file.iter_batches(
                _ROWS_PER_BATCH, columns=data_columns, use_threads=False
            ):
                values = pa.repeat(pa.scalar(value, pa.int64()), batch.num_rows)
                yield pa.record_batch(
                    [values, *map(batch.column, data_columns)], schema=schema
                )

    def _partition(self, value: int | None) -> str:
        return f"{self._folder}/{self._column}={_NULL_PARTITION_VALUE if value is None else value}"
