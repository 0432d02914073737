"""Read snapshots: folders holding the catalog state and its pending input as Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offermill import schemas
from offermill.operators.distribution import repartition_if_small

TABLES = {
    "offer_feed": schemas.FEED,
    "ingest_runs": schemas.RUNS,
    "offset_commits": schemas.COMMITS,
    "run_chunks": schemas.RUN_CHUNKS,
    "batch_lines": schemas.BATCH_LINES,
    "batch_rows": schemas.BATCH_ROWS,
    "price_mart": schemas.MART,
    "mart_partitions": schemas.PARTITION_CATALOG,
    "image_index": schemas.PICTURE_INDEX,
    "image_store": schemas.PICTURE_FILES,
    "item_reviews": schemas.ITEM_REVIEWS,
}


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to `<folder>/<table>.parquet`, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read one of `TABLES` with its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, including files added later."""
        # The braces make this a glob pattern. A plain path would have to be a folder.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return self.spark.readStream.schema(TABLES[name]).parquet(pattern)

    def messages(self, streaming: bool = False) -> DataFrame:
        """Read the feed for parsing, repartitioning it if there are fewer splits than cores."""
        feed_df = self.table("offer_feed")
        return (
            repartition_if_small(self.stream("offer_feed"), like=feed_df)
            if streaming
            else repartition_if_small(feed_df)
        )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add `file_position` to Parquet rows: a deterministic hash that distinguishes duplicates."""
    position_sql = "xxhash64(_metadata.file_path, _metadata.row_index)"
    return df.selectExpr("*", f"{position_sql} AS file_position")
