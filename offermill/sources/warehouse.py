"""Warehouse of Parquet tables in a single Spark catalog database.

Jobs overwrite whole tables or partitions, so retries after a failure are idempotent.
"""

import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from itertools import batched
from os.path import abspath
from urllib.parse import unquote, urlsplit

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, udf
from pyspark.sql.pandas.types import to_arrow_schema

from offermill import schemas
from offermill.functions.clock import format_seconds, idle_cutoff
from offermill.operators.distribution import AdaptiveLookup
from offermill.session import create_empty_df, get_task_count
from offermill.sources.filesystem import is_mounted, resolve
from offermill.sources.lease import lease
from offermill.sources.partition_files import PartitionFiles
from offermill.workspace import checkpointed, resolve_hadoop_path, new_folder_path

DEFAULT_DATABASE = "offermill"
_PARTITIONS_PER_STATEMENT = 1000
# Maximum rows in a partition that a task buffers in memory and writes as a single file.
_SMALL_PARTITION_ROWS = 10_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Must be set as a table option because `insertInto` ignores it as a writer option.
_TABLE_OPTIONS = {"partitionOverwriteMode": "dynamic"}
# On a mounted file system Hadoop writes a checksum file per data file, doubling the files created
# by a write to many partitions. Rely on Parquet page checksums instead.
_MOUNTED_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.verify-checksum.enabled": "true",
}


@dataclass(frozen=True)
class Table:
    """Table definition: name, schema and optional BIGINT partition column."""

    name: str
    schema: str
    partitioned_by: str | None = None


STAGE = Table("stage", schemas.STAGE)
STAGED_BATCHES = Table("staged_batches", schemas.STAGED_BATCHES)
MART = Table("mart", schemas.MART, "supplier_id")
PICTURE_INDEX = Table("picture_index", schemas.PICTURE_INDEX)
QUARANTINE = Table("quarantine", schemas.QUARANTINE, "batch_id")
LOAD_ERRORS = Table("load_errors", schemas.LOAD_ERRORS, "batch_id")
BATCH_LOG = Table("batch_log", schemas.BATCH_LOG, "batch_id")
OFFSETS = Table("offsets", schemas.OFFSETS, "batch_id")
IDLE_VIEW = "idle_view"


class Warehouse:
    """Manages the tables of `database` under `location`, creating each on first use.

    If a table's files exist but are not registered in the catalog (e.g. after a restart without
    a metastore), it is attached as an external table, so dropping it leaves the files on disk.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str = DEFAULT_DATABASE
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.location = (
            location.rstrip("/") if urlsplit(location).scheme else abspath(location)
        )
        self.database = database
        self._ready: set[Table] = set()
        self._files: dict[Table, PartitionFiles] = {}
        self._set_up = threading.RLock()
        # By default Spark lists a partitioned table with one task per partition.
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            spark.conf.set(_LISTING_PARALLELISM_KEY, get_task_count(spark))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(self.location)}"
        )
        database_uri = unquote(spark.catalog.getDatabase(database).locationUri)
        if urlsplit(database_uri).path != urlsplit(self.location).path:
            raise ValueError(
                f"the database {database} already exists at {database_uri}"
            )
        self._mounted_at = (
            resolve(database_uri)[1] if is_mounted(database_uri) else None
        )
        self._options = _TABLE_OPTIONS | (_MOUNTED_OPTIONS if self._mounted_at else {})

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse in the session's shared directory."""
        location = new_folder_path(spark, "warehouse")
        return cls(spark, location, f"warehouse_{location.rsplit('-', 1)[1]}")

    def create_tables(self, now: datetime | None = None) -> None:
        """Drop and recreate the staging table, mart, picture index and idle view.

        The view measures idleness against `now`, or the query time if omitted. If a table has
        files that this catalog does not manage, raise `FileExistsError` before changing anything.
        """
        tables = (STAGE, MART, PICTURE_INDEX)
        with self._set_up:
            if unmanaged := [
                table.name for table in tables if self._has_foreign_files(table)
            ]:
                raise FileExistsError(
                    f"{self.location} holds {', '.join(unmanaged)} from an earlier run. The jobs use "
                    "these as they are; to start empty, remove them or choose another folder."
                )
            self.spark.sql(f"DROP VIEW IF EXISTS {self.database}.{IDLE_VIEW}")
            for table in tables:
                self._ready.discard(table)
                self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{table.name}")
                self._create(table)
        self._create_idle_view(now)

    def lease(self) -> AbstractContextManager:
        """Return the cross-process lock that guards the mart, index and pictures.

        Hold it to modify them or to read them in a consistent state.
        """
        return lease(self.spark, f"{self.location}/_lease")

    def read(self, table: Table) -> DataFrame:
        """Refresh and read the table, picking up writes from other sessions and streams."""
        table_name = self._name(table)
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def is_open_to_tasks(self, table: Table) -> bool:
        """Return whether tasks can access the table's partition files directly.

        This requires a mounted file system and a table created or attached by this instance.
        A table that was already in the catalog may have custom partition locations.
        """
        self._name(table)
        return table in self._files

    def scan(
        self, table: Table, columns: Sequence[str], partitions: DataFrame | None = None
    ) -> DataFrame:
        """Read `columns` from the given `partitions`, or from all partitions by default.

        If the table `is_open_to_tasks`, the file listing is never collected to the driver.
        """
        partition_col = table.partitioned_by
        if not self.is_open_to_tasks(table):
            df = self.read(table)
            df = (
                df
                if partitions is None
                else df.join(partitions, partition_col, "left_semi")
            )
            return df.select(*columns)
        files = self._files[table]
        n_tasks = get_task_count(self.spark)
        partitions = (
            self._listed(table)
            if partitions is None
            else partitions.select(partition_col).distinct()
        )
        files_rdd = partitions.rdd.flatMap(
            lambda row: [(row[0], name) for name in files.names(row[0])]
        )
        data_cols = [name for name in columns if name != partition_col]
        schema = (
            self.spark.table(self._name(table)).select(partition_col, *data_cols).schema
        )
        arrow_schema = to_arrow_schema(schema)
        # Spark has no size estimate for an RDD, so it won't auto-broadcast the result.
        return (
            self.spark.createDataFrame(files_rdd, "value BIGINT, name STRING")
            .repartition(n_tasks, "value", "name")
            .mapInArrow(lambda batches: files.read(batches, arrow_schema), schema)
            .select(*columns)
        )

    def idle_view(self) -> DataFrame:
        """Return the SQL view of idle suppliers over the refreshed mart, creating it if needed."""
        self._create_idle_view(now=None)
        self.spark.catalog.refreshTable(self._name(MART))
        return self.spark.table(f"{self.database}.{IDLE_VIEW}")

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned."""
        self._insert(table, df, overwrite=True)

    def overwrite_small_partitions(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite partitions that tasks can replace as one file and return the remaining rows.

        Pass the result to `overwrite`; it covers large partitions and those with files from another
        writer. `df` is evaluated more than once and must not depend on the target table.
        """
        if not self.is_open_to_tasks(table):
            return df
        table_name = self._name(table)
        partition_col = table.partitioned_by
        files = self._files[table]
        is_replaceable = udf(lambda value: files.is_own(value), "boolean")(
            partition_col
        )
        is_small = col(partition_col).isNotNull() & (
            col("count") <= _SMALL_PARTITION_ROWS
        )
        row_counts = df.groupBy(partition_col).count()
        write_plan = checkpointed(
            row_counts.select(
                partition_col, (~(is_small & is_replaceable)).alias("_is_left")
            )
        )
        # Register partitions first so a failure cannot leave files unknown to the catalog.
        self.add_partitions(table, write_plan.dropna())
        deferred = AdaptiveLookup(write_plan.where("_is_left"), keep=lambda x: x)
        remaining_df = df.limit(0)
        if deferred.n_rows:
            flagged_df = deferred.join_to(df, [partition_col], "left")
            is_deferred = col("_is_left").isNotNull() | col(partition_col).isNull()
            df, remaining_df = flagged_df.where(~is_deferred), flagged_df.where(
                is_deferred
            ).select(*df.columns)
        write_counts = (
            df.to(self.spark.table(table_name).schema)
            .repartition(get_task_count(self.spark), partition_col)
            .groupBy(partition_col)
            .applyInArrow(lambda partition: files.write(partition), "n_rows BIGINT")
        )
        write_counts.write.format("noop").mode("append").save()
        self.spark.catalog.refreshTable(table_name)
        return remaining_df

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. For idempotent retries, the caller must exclude rows already stored."""
        self._insert(table, df, overwrite=False)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: DataFrame
    ) -> None:
        """Replace the entire contents of `partitions` with `df`.

        Existing partitions are truncated first, so `df` is evaluated once and may omit some.
        """
        partition_col = table.partitioned_by
        existing = self.partition_values(table)
        if not existing.isEmpty():
            self.clear_partitions(
                table,
                partitions.select(partition_col)
                .distinct()
                .join(existing, partition_col),
            )
        self.overwrite(table, df.hint("rebalance", partition_col))

    def clear(self, table: Table) -> None:
        """Truncate an unpartitioned table."""
        self.overwrite(table, create_empty_df(self.spark, table.schema))

    def partition_values(self, table: Table) -> DataFrame:
        """Return the non-null partition values in the catalog, including empty partitions."""
        return self._listed(table).dropna()

    def add_partitions(self, table: Table, partitions: DataFrame) -> None:
        """Register an empty partition for each value missing from the catalog."""
        missing = partitions.join(
            self.partition_values(table), table.partitioned_by, "left_anti"
        )
        for chunk in _chunk_partition_values(table, missing):
            self._add(table, chunk)

    def drop_partitions(self, table: Table, partitions: DataFrame) -> None:
        """Drop the given partitions and delete their data."""
        self._blank_if_attached(table, partitions)
        for chunk in _chunk_partition_values(table, partitions):
            self._drop(table, chunk)

    def clear_partitions(self, table: Table, partitions: DataFrame) -> None:
        """Truncate the given partitions, leaving each one registered and empty.

        This complements dynamic overwrite, which only affects partitions that receive rows.
        """
        self._blank_if_attached(table, partitions)
        for chunk in _chunk_partition_values(table, partitions):
            self._drop(table, chunk)
            self._add(table, chunk)

    def row_placement(self, table: Table) -> DataFrame:
        """Return the rows of a partitioned table with their `partition_value` and `file_path`."""
        partition_pattern = f"/{table.partitioned_by}=([^/]*)/[^/]*$"
        return self.read(table).selectExpr(
            "*",
            f"regexp_extract(_metadata.file_path, '{partition_pattern}') AS partition_value",
            "_metadata.file_path AS file_path",
        )

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        table_name = self._name(table)
        # `insertInto` resolves columns by position, and the catalog puts the partition column last.
        df.selectExpr(*self.spark.table(table_name).columns).write.insertInto(
            table_name, overwrite
        )

    def _listed(self, table: Table) -> DataFrame:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}")
        value_expr = "try_cast(substring_index(partition, '=', -1) AS BIGINT)"
        return partitions.selectExpr(f"{value_expr} AS {table.partitioned_by}")

    def _add(self, table: Table, values: Sequence[int]) -> None:
        if self.is_open_to_tasks(table):
            # Create the directories up front; the catalog would spawn a process for each one.
            self._files[table].make_folders(values)
        specs = " ".join(_build_partition_specs(table, values))
        self.spark.sql(f"ALTER TABLE {self._name(table)} ADD IF NOT EXISTS {specs}")

    def _drop(self, table: Table, values: Sequence[int]) -> None:
        specs = ", ".join(_build_partition_specs(table, values))
        self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {specs}")

    def _blank_if_attached(self, table: Table, partitions: DataFrame) -> None:
        """Delete the data in `partitions` if the table is external.

        Dropping an external partition keeps its files, so reattaching would restore the rows.
        A single write overwrites each partition with a hidden marker file that readers ignore.
        """
        table_name = self._name(table)
        partition_col = table.partitioned_by
        if self._is_managed(table_name):
            return
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}")
        location = metadata.where("col_name = 'Location'").first().data_type
        existing = self.partition_values(table).join(
            partitions, partition_col, "left_semi"
        )
        markers = existing.selectExpr(partition_col, "'' AS value").repartition(
            get_task_count(self.spark)
        )
        options = self._options | {"mapreduce.output.basename": "_emptied"}
        markers.write.options(**options).partitionBy(partition_col).mode(
            "overwrite"
        ).text(location)

    def _is_managed(self, table_name: str) -> bool:
        catalog = self.spark.catalog
        return (
            catalog.tableExists(table_name)
            and catalog.getTable(table_name).tableType == "MANAGED"
        )

    def _has_foreign_files(self, table: Table) -> bool:
        filesystem, path = resolve_hadoop_path(
            self.spark, f"{self.location}/{table.name}"
        )
        has_files = (
            filesystem.exists(path) and filesystem.listStatusIterator(path).hasNext()
        )
        return has_files and not self._is_managed(f"{self.database}.{table.name}")

    def _name(self, table: Table) -> str:
        """Return the qualified table name, initializing or validating the table on first use."""
        table_name = f"{self.database}.{table.name}"
        with self._set_up:
            if table not in self._ready:
                if not self.spark.catalog.tableExists(table_name):
                    self._create_or_attach(table)
                elif table.partitioned_by:
                    self._require_partition_overwrite(table_name)
                self._ready.add(table)
        return table_name

    def _create_or_attach(self, table: Table) -> None:
        try:
            self._create(table)
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            self._create(table, attach=True)

    def _require_partition_overwrite(self, table_name: str) -> None:
        """Validate that an existing table uses dynamic partition overwrite.

        Without it, overwriting one partition would delete all the others.
        """
        ddl = self.spark.sql(f"SHOW CREATE TABLE {table_name}").first()[0]
        if not re.search(r"partitionOverwriteMode\W+dynamic", ddl, re.IGNORECASE):
            raise ValueError(
                f"{table_name} needs the table option partitionOverwriteMode 'dynamic'"
            )

    def _create_idle_view(self, now: datetime | None) -> None:
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.database}.{IDLE_VIEW} AS
            SELECT supplier_id, supplier_name, {format_seconds("max(load_timestamp)")} AS ts
            FROM {self._name(MART)}
            GROUP BY supplier_id, supplier_name
            HAVING max(load_timestamp) < {idle_cutoff(now)}
            ORDER BY ts""")

    def _create(self, table: Table, attach: bool = False) -> None:
        table_name = f"{self.database}.{table.name}"
        options = ", ".join(
            f"'{key}' '{value}'" for key, value in self._options.items()
        )
        ddl = f"CREATE TABLE IF NOT EXISTS {table_name} ({table.schema})"
        ddl += f" USING parquet OPTIONS ({options})"
        if table.partitioned_by:
            ddl += f" PARTITIONED BY ({table.partitioned_by})"
        if attach:
            ddl += f" LOCATION {_quote_sql_string(f'{self.location}/{table.name}')}"
        self.spark.sql(ddl)
        if attach and table.partitioned_by:
            self.spark.catalog.recoverPartitions(table_name)
        if self._mounted_at and table.partitioned_by:
            table_dir = f"{self._mounted_at}/{table.name}"
            self._files[table] = PartitionFiles(table_dir, table.partitioned_by)
        self._ready.add(table)


def _chunk_partition_values(
    table: Table, partitions: DataFrame
) -> Iterator[tuple[int, ...]]:
    """Fetch distinct partition values in chunks, since DDL statements need them as literals."""
    rows = partitions.select(table.partitioned_by).distinct().toLocalIterator()
    return batched((value for (value,) in rows), _PARTITIONS_PER_STATEMENT)


def _build_partition_specs(table: Table, values: Sequence[int]) -> list[str]:
    return [f"PARTITION ({table.partitioned_by} = {value:d})" for value in values]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
