"""Incrementally keep the picture index in sync with the mart as senders' lists are replaced.

The mart is fully scanned only once, to compute a reference count for each image. After that the
counts are updated from the senders' old and new lists alone.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.operators.distribution import AdaptiveLookup, StreamingLookup
from offermill.operators.pictures import explode_images
from offermill.sources.warehouse import MART, PICTURE_INDEX, Warehouse
from offermill.workspace import checkpointed

_IMAGE_KEY = ["image_name"]


@dataclass(frozen=True)
class IndexDiff:
    """Pending inserts and deletes for the stored index: `image_name` with an `is_added` flag."""

    names: DataFrame
    n_added: int
    n_removed: int


class ReferenceCounts:
    """Tracks `n_references` for each image in the stored mart, assuming a single writer."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        images_df = explode_images(warehouse.scan(MART, ["image_paths"]))
        self._base = checkpointed(
            images_df.groupBy(*_IMAGE_KEY).agg(expr("count(*) AS n_references"))
        )
        self._newer: AdaptiveLookup | None = None
        self._is_index_exact = False

    def among(self, image_names: AdaptiveLookup) -> DataFrame:
        """Return the counts for the `image_names` that the mart references."""
        return image_names.join_to(self._current(), _IMAGE_KEY, "left_semi")

    def update(self, counts_df: DataFrame) -> IndexDiff:
        """Upsert counts that changed from `n_before` to `n_references` and return the index diff.

        The first diff is computed against the full stored index, which may be stale.
        """
        updates_df = counts_df.select(*self._base.columns)
        if self._newer is not None:
            updates_df = updates_df.union(
                self._newer.table.join(
                    updates_df.hint("merge"), _IMAGE_KEY, "left_anti"
                )
            )
        self._newer = StreamingLookup(updates_df)
        if not self._newer.is_small:
            self._base, self._newer = checkpointed(self._current()), None
        if self._is_index_exact:
            membership_df = counts_df.selectExpr(
                *_IMAGE_KEY, "n_before > 0 AS was", "n_references > 0 AS is_added"
            )
        else:
            index_df = self._warehouse.read(PICTURE_INDEX).dropna()
            membership_df = (
                index_df.selectExpr(*_IMAGE_KEY, "true AS was", "false AS is_added")
                .union(self._current().selectExpr(*_IMAGE_KEY, "false", "true"))
                .groupBy(*_IMAGE_KEY)
                .agg(expr("max(was) AS was"), expr("max(is_added) AS is_added"))
            )
        diff_df = checkpointed(membership_df.filter("was != is_added").drop("was"))
        totals = diff_df.selectExpr(
            "count_if(is_added)", "count_if(NOT is_added)"
        ).first()
        return IndexDiff(diff_df, *totals)

    def write_index(self, diff: IndexDiff) -> None:
        """Apply `diff` to the stored index, overwriting it only if there are deletes."""
        if diff.n_removed:
            self._warehouse.overwrite(PICTURE_INDEX, self._current())
        elif diff.n_added:
            self._warehouse.append(PICTURE_INDEX, diff.names)
        self._is_index_exact = True

    def _current(self) -> DataFrame:
        if self._newer is None:
            return self._base
        unchanged_df = self._newer.join_to(self._base, _IMAGE_KEY, "left_anti")
        return unchanged_df.union(self._newer.table.filter("n_references > 0"))
