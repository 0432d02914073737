"""The picture store: one file per picture, written, listed and deleted by executors.

All operations are idempotent, so task retries are safe.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from offermill.functions.clock import from_micros, to_micros
from offermill.session import get_task_count
from offermill.sources.filesystem import (
    FileEntry,
    MountedFileStore,
    FileStore,
    is_mounted,
    resolve,
)
from offermill.workspace import (
    checkpointed,
    resolve_hadoop_path,
    new_folder_path,
    qualify_path,
)

SHARD_DIGITS = 2
_MAX_SHARD_DIGITS = 6
_FILES_PER_BATCH = 10_000
_FILE_ENTRY_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "time": pa.int64()}
)


class PictureFolder:
    """A folder of picture files.

    Listing a single folder is sequential, so stores created by this library shard files by name
    hash into 16 ** `shard_digits` subfolders, which tasks list in parallel. A marker file records
    the layout for later jobs. A non-empty folder without a marker is treated as unsharded.

    Files are only ever deleted from a folder that `create` made in this process.
    """

    def __init__(
        self, spark: SparkSession, location: str, shard_digits: int | None = None
    ):
        self.spark = spark
        self._uri = qualify_path(spark, location)
        self.can_backdate = is_mounted(self._uri)
        self.location = resolve(self._uri)[1] if self.can_backdate else self._uri
        store_cls = MountedFileStore if self.can_backdate else FileStore
        self._files = store_cls(self._uri, self._layout(shard_digits))

    @classmethod
    def create(
        cls, spark: SparkSession, shard_digits: int = SHARD_DIGITS
    ) -> "PictureFolder":
        """Create an empty store in the session's shared folder."""
        folder = cls(spark, new_folder_path(spark, "pictures"), shard_digits)
        folder._files.make_folder()
        return folder

    @property
    def may_delete(self) -> bool:
        """Whether `delete_images` is allowed for this folder."""
        return self._files.is_own

    def write_images(
        self, images_df: DataFrame, modified_at: str = "NULL"
    ) -> DataFrame:
        """Write each row's `content` to the file `image_name`, overwriting any existing file.

        Returns the remaining columns plus `n_bytes`. If `can_backdate` is true, each file's
        modification time is set from the `modified_at` column (UTC).
        """
        self._record_layout()
        mtime_sql = to_micros(f"CAST({modified_at} AS TIMESTAMP_NTZ)")
        df = images_df.selectExpr("*", f"{mtime_sql} AS modified")
        size_field = StructField("n_bytes", LongType())
        return checkpointed(
            self._for_each(df, self._files.write, size_field, ["content", "modified"])
        )

    def list_images(self) -> DataFrame:
        """Return the current `image_name`, `n_bytes` and `modified_at` (UTC) of each file.

        Includes hidden and empty files, which Spark's file sources skip. Excludes folders.
        """
        store, (filesystem, root) = self._files, resolve_hadoop_path(
            self.spark, self._uri
        )
        if not filesystem.exists(root):
            raise FileNotFoundError(self.location)

        def to_record_batch(entries: Iterable[FileEntry]) -> pa.RecordBatch:
            return pa.record_batch(
                list(zip(*entries, strict=True)), schema=_FILE_ENTRY_SCHEMA
            )

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = (shard for batch in batches for shard in batch["id"].to_pylist())
            entries = (entry for shard in shards for entry in store.scan(shard))
            return map(to_record_batch, batched(entries, _FILES_PER_BATCH))

        def fill_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield to_record_batch(map(store.complete, *batch.to_pydict().values()))

        n_shards = 16**store.shard_digits
        n_tasks = get_task_count(self.spark)
        schema = from_arrow_schema(_FILE_ENTRY_SCHEMA)
        return checkpointed(
            self.spark.range(n_shards, numPartitions=min(n_shards, n_tasks))
            .mapInArrow(scan_shards, schema)
            .repartition(n_tasks, "name")
            .mapInArrow(fill_metadata, schema)
            .where("size IS NOT NULL")
            .selectExpr("name", "size", from_micros("time"))
            .toDF("image_name", "n_bytes", "modified_at")
        )

    def add_checksums(self, files_df: DataFrame) -> DataFrame:
        """Read the files named by `image_name` and add `content_md5`; null for missing files."""
        return self._for_each(
            files_df, self._files.checksum, StructField("content_md5", StringType())
        )

    def delete_images(self, files_df: DataFrame) -> DataFrame:
        """Permanently delete each `image_name` file and add `outcome`: `deleted` or `failed`."""
        self._files.require_own()
        results_df = self._for_each(
            files_df, self._files.remove, StructField("is_gone", BooleanType())
        )
        outcome_sql = "IF(is_gone, 'deleted', 'failed') AS outcome"
        return checkpointed(results_df.selectExpr(*files_df.columns, outcome_sql))

    def paths(self, files_df: DataFrame) -> DataFrame:
        """Return the full `path` of each `image_name`, for tools that access files directly."""
        shard = expr(f"nullif(right(md5(image_name), {self._files.shard_digits}), '')")
        path = concat_ws("/", lit(self.location), shard, "image_name")
        return files_df.select(path.alias("path"))

    def _layout(self, requested_digits: int | None) -> int:
        filesystem, root = resolve_hadoop_path(self.spark, self._uri)
        if not filesystem.exists(root):
            return SHARD_DIGITS if requested_digits is None else requested_digits
        for digits in range(1, _MAX_SHARD_DIGITS + 1):
            if filesystem.exists(self._marker(digits)):
                if requested_digits not in (None, digits):
                    raise ValueError(
                        f"{self.location} was filled with shard_digits={digits}"
                    )
                return digits
        if requested_digits is not None:
            return requested_digits
        return 0 if filesystem.listStatusIterator(root).hasNext() else SHARD_DIGITS

    def _record_layout(self) -> None:
        if self._files.shard_digits:
            filesystem, _ = resolve_hadoop_path(self.spark, self._uri)
            filesystem.createNewFile(self._marker(self._files.shard_digits))

    def _marker(self, digits: int) -> JavaObject:
        if not 0 < digits <= _MAX_SHARD_DIGITS:
            raise ValueError(f"shard_digits must be from 0 to {_MAX_SHARD_DIGITS}")
        return resolve_hadoop_path(self.spark, f"{self._uri}/_shard_digits_{digits}")[1]

    def _for_each(
        self,
        df: DataFrame,
        func: Callable,
        result_field: StructField,
        arg_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Replace `arg_columns` with `result_field`, set to `func(image_name, *arg_columns)`."""
        store = self._files
        passthrough_schema = df.drop(*arg_columns).schema

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arguments = [
                    batch[name].to_pylist() for name in ("image_name", *arg_columns)
                ]
                results = pa.array(
                    store.each(func, *arguments), to_arrow_type(result_field.dataType)
                )
                yield batch.select(passthrough_schema.names).append_column(
                    result_field.name, results
                )

        repartitioned_df = df.repartition(get_task_count(self.spark), "image_name")
        return repartitioned_df.mapInArrow(
            process_batches,
            StructType([*passthrough_schema.toNullable(), result_field]),
        )
