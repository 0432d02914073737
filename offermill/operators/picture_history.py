"""Compute per-picture changes across multiple batches without applying them sequentially."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from offermill.functions.sql import to_columns
from offermill.operators.distribution import StreamingLookup, skew_join
from offermill.operators.pictures import filter_unindexed_images, explode_images
from offermill.operators.price_lists import (
    SUPPLIER_BATCH_WINDOW,
    batch_suppliers,
    dedupe_offers,
)
from offermill.schemas import OFFER_KEY

_MIN_SORT_KEY = -(1 << 63)


def compute_reference_deltas(
    batch_rows: DataFrame, existing_offers: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Compute the reference count delta (`change`) per picture and batch.

    `is_sent` indicates whether the batch contains the picture. `existing_offers` holds the stored
    offers of the suppliers in `batch_rows` before the first batch is applied.
    """
    offers = batch_rows.select(
        "batch_id", *OFFER_KEY, *order_cols, "rule_verdict", "image_paths"
    )
    added_refs = explode_images(
        dedupe_offers(offers, order_cols), "supplier_id", "batch_id"
    )
    existing_refs = explode_images(
        existing_offers, "supplier_id", f"{_MIN_SORT_KEY}L AS batch_id"
    )
    batch_transitions = batch_suppliers(batch_rows).selectExpr(
        "supplier_id",
        f"lag(batch_id, 1, {_MIN_SORT_KEY}L) OVER {SUPPLIER_BATCH_WINDOW} AS since",
        "batch_id",
    )
    all_refs = added_refs.union(existing_refs).withColumnRenamed("batch_id", "since")
    removed_refs = skew_join(all_refs, batch_transitions, ["supplier_id", "since"])
    return (
        added_refs.selectExpr(
            "batch_id", "image_name", "1 AS change", "false AS is_sent"
        )
        .union(removed_refs.selectExpr("batch_id", "image_name", "-1", "false"))
        .union(explode_images(batch_rows, "batch_id").selectExpr("*", "0", "true"))
        .groupBy("image_name", "batch_id")
        .agg(*to_columns("sum(change) AS change", "bool_or(is_sent) AS is_sent"))
    )


def with_reference_counts(deltas: DataFrame, initial_counts: DataFrame) -> DataFrame:
    """Add `n_before` and `n_references`, the reference counts before and after each batch.

    `initial_counts` holds the starting `n_references`. Expects at most one row per picture and batch.
    """
    running_total = "sum(change) OVER (PARTITION BY image_name ORDER BY batch_id)"
    return (
        deltas.join(initial_counts.hint("merge"), "image_name", "left")
        .withColumn(
            "n_references", expr(f"coalesce(n_references, 0) + {running_total}")
        )
        .withColumn("n_before", expr("n_references - change"))
    )


def find_image_uploads(
    history: DataFrame, batch_rows: DataFrame, index: DataFrame
) -> DataFrame:
    """Return `image_name` and `batch_id` for pictures that are not indexed when their batch arrives.

    The first batch is checked against `index`, even if it is stale. Later batches are checked
    against the exact set of pictures in the mart at that point.
    """
    first_batch_id = batch_rows.selectExpr("min(batch_id)").first()[0]
    is_first_batch = col("batch_id") == lit(first_batch_id)
    incoming = history.filter("is_sent")
    first_batch_images = StreamingLookup(
        incoming.filter(is_first_batch).select("image_name", "batch_id")
    )
    later_uploads = incoming.filter(~is_first_batch & expr("n_before = 0")).select(
        "image_name", "batch_id"
    )
    return filter_unindexed_images(first_batch_images, index).union(later_uploads)


def get_changed_counts(history: DataFrame) -> DataFrame:
    """Return pictures whose final `n_references` differs from their initial `n_before`."""
    agg_cols = to_columns(
        "min_by(n_before, batch_id) AS n_before",
        "max_by(n_references, batch_id) AS n_references",
    )
    return (
        history.groupBy("image_name").agg(*agg_cols).filter("n_before != n_references")
    )
