"""Streaming upserts on plain Parquet, which does not support in-place updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod

from offermill.functions.sql import struct_of
from offermill.operators.distribution import AdaptiveLookup
from offermill.sources.warehouse import Table, Warehouse

READS_PER_COMPACTION = 100
N_BUCKETS = 32


class Changelog:
    """Merge-on-read table that stores each micro-batch's changes and reads the latest row per key.

    Micro-batch n writes version 2n, so a retry overwrites its own rows. Earlier versions are
    periodically compacted into version 2n - 1. A row that fails the `is_live` predicate is a
    tombstone. Each version is hash-partitioned into buckets by the first key column, so a lookup
    scans only the buckets containing its keys.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        key: Sequence[str],
        is_live: str = "true",
    ):
        self.warehouse = warehouse
        self.table = Table(name, f"{schema}, segment BIGINT", "segment")
        self.key = key
        self.is_live = is_live
        self._bucket = f"pmod(xxhash64({key[0]}), {N_BUCKETS})"

    def open_with(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table has already been written."""
        if self.warehouse.partition_values(self.table).isEmpty():
            self._write(df, -1)

    def update(self, df: DataFrame, read_no: int) -> None:
        """Upsert a micro-batch's new and changed rows. `df` must have at most one row per key."""
        if read_no > 0 and read_no % READS_PER_COMPACTION == 0:
            self._compact(2 * read_no - 1)
        self._write(df, 2 * read_no)

    def current(self) -> DataFrame:
        """Return the latest row per key, excluding deleted keys."""
        return (
            self._latest(self.warehouse.read(self.table))
            .filter(self.is_live)
            .drop("n_versions")
        )

    def before(
        self, read_no: int, among: AdaptiveLookup, on: Sequence[str]
    ) -> DataFrame:
        """Return the live rows that match `among`, as of the start of micro-batch `read_no`.

        The join columns `on` must start with the first key column. A failed attempt at that
        micro-batch does not affect the result.
        """
        buckets = [
            row[0] for row in among.table.selectExpr(self._bucket).distinct().collect()
        ]
        history = self._older_than(2 * read_no).filter(
            pmod("segment", N_BUCKETS).isin(buckets)
        )
        latest = self._latest(among.join_to(history, on, "left_semi"))
        return latest.filter(self.is_live).drop("n_versions")

    def _older_than(self, version: int) -> DataFrame:
        return self.warehouse.read(self.table).filter(
            f"segment < {version * N_BUCKETS:d}"
        )

    def _compact(self, version: int) -> None:
        segments = self.warehouse.partition_values(self.table)
        base_segment = version * N_BUCKETS
        # Skip buckets compacted by an earlier attempt; their source segments may be partly dropped.
        compacted = segments.filter(
            f"segment BETWEEN {base_segment} AND {base_segment + N_BUCKETS - 1}"
        ).collect()
        is_compacted = pmod("segment", N_BUCKETS).isin(
            [row.segment - base_segment for row in compacted]
        )
        latest = self._latest(self._older_than(version).filter(~is_compacted))
        # Keep tombstones that mask an older row, in case the drop below is interrupted.
        self._write(latest.filter(f"({self.is_live}) OR n_versions > 1"), version)
        self.warehouse.drop_partitions(
            self.table, segments.filter(f"segment < {base_segment}")
        )

    def _latest(self, history: DataFrame) -> DataFrame:
        value_struct = struct_of(history.drop(*self.key, "segment").columns)
        return (
            history.groupBy(*self.key)
            .agg(
                expr(f"max_by({value_struct}, segment) AS latest"),
                expr("count(*) AS n_versions"),
            )
            .selectExpr(*self.key, "latest.*", "n_versions")
        )

    def _write(self, df: DataFrame, version: int) -> None:
        segmented_df = df.selectExpr(
            "*", f"{version * N_BUCKETS:d}L + {self._bucket} AS segment"
        )
        self.warehouse.overwrite(self.table, segmented_df.hint("rebalance", "segment"))
