"""Persist intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from offermill.session import is_local

_SET_UP = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The session's folder under `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder, which goes when the process
    ends. A cluster must name one, as no other folder is known to be visible to all executors.
    """
    context = spark.sparkContext
    with _SET_UP:
        if context.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None:
                if not is_local(spark):
                    raise ValueError(
                        "set spark.checkpoint.dir to a folder all executors share"
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="offermill-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve a location to a Hadoop `FileSystem` and `Path` the same way Spark does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, with the scheme and authority Spark would use.

    On a cluster, a shared mount must be given as an explicit `file:` URI. Any other path that
    resolves to local disk is rejected, because each executor would see a different directory.
    """
    filesystem, path = resolve_hadoop_path(spark, location)
    uri = filesystem.makeQualified(path).toString()
    if (
        uri.startswith("file:")
        and not location.startswith("file:")
        and not is_local(spark)
    ):
        raise ValueError(
            f"{location} is on a local disk; write {uri} if all machines mount it"
        )
    return uri


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    filesystem, path = resolve_hadoop_path(spark, source)
    if not filesystem.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    filesystem, path = resolve_hadoop_path(spark, temp_location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_location, location)


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    filesystem, path = resolve_hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory and return the result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which is smaller than a checkpoint and allows column pruning."""
    output_dir = new_folder_path(rows.sparkSession, "table")
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as Parquet in the shared directory and delete it when the block exits.

    Unlike a checkpoint, this lets each reader prune the columns it does not need.
    """
    spark = rows.sparkSession
    scratch_dir = new_folder_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        filesystem, path = resolve_hadoop_path(spark, scratch_dir)
        filesystem.delete(path, True)
