"""Identify live, new and orphaned pictures."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.clock import interval_literal, utc_time
from offermill.functions.sql import to_columns
from offermill.operators.distribution import AdaptiveLookup
from offermill.policy import UPLOAD_GRACE_PERIOD
from offermill.workspace import checkpointed


def explode_images(offers: DataFrame, *columns: str) -> DataFrame:
    """Return one row of `columns` and `image_name` per non-null entry of `image_paths`."""
    exploded = offers.selectExpr(*columns, "explode(image_paths) AS image_name")
    return exploded.filter("image_name IS NOT NULL")


def picture_links(mart: DataFrame) -> DataFrame:
    """Return every offer-to-picture reference with its 1-based position in `image_paths`."""
    offer_cols = ("supplier_id", "item_uid", "title", "price", "category_id")
    return (
        mart.selectExpr(*offer_cols, "posexplode(image_paths) AS (place, image_name)")
        .filter("image_name IS NOT NULL")
        .selectExpr(*offer_cols, "image_name", "place + 1 AS entry_no")
    )


def get_live_images(mart: DataFrame) -> DataFrame:
    """Return the distinct image names referenced by offers, i.e. the expected index contents."""
    return explode_images(mart).distinct()


def get_supplier_images(mart: DataFrame) -> DataFrame:
    """Count references (`n_references`) per supplier and picture."""
    return (
        explode_images(mart, "supplier_id")
        .groupBy("supplier_id", "image_name")
        .agg(expr("count(*) AS n_references"))
    )


def get_file_sizes(files: DataFrame) -> DataFrame:
    """Project stored files to `image_name` and `n_bytes` to keep their content out of joins."""
    return files.selectExpr("image_name", "bigint(length(content)) AS n_bytes")


def count_images(mart: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row with counts of picture references, distinct pictures and index entries."""
    mart_counts = explode_images(mart).selectExpr(
        "count(*) AS n_references", "count(DISTINCT image_name) AS n_pictures"
    )
    return mart_counts.withColumn("n_indexed", index.selectExpr("count(*)").scalar())


def known_image_names(index: DataFrame) -> DataFrame:
    """Return the names that ingest treats as stored: index entries without their folder prefix."""
    names = index.selectExpr("substring_index(image_name, '/', -1) AS image_name")
    return names.filter("image_name != ''")


def filter_unindexed_images(names: AdaptiveLookup, index: DataFrame) -> DataFrame:
    """Return the rows of `names` whose `image_name` is not in the index.

    The index is usually much larger than a batch, so it is first filtered with a semi join on the
    batch's names to avoid shuffling the full index.
    """
    indexed_names = names.join_to(known_image_names(index), ["image_name"], "left_semi")
    return names.table.join(indexed_names.hint("merge"), "image_name", "left_anti")


def find_new_image_names(offers: DataFrame, index: DataFrame) -> DataFrame:
    """Return `image_name` and `first_batch_id` for offer pictures missing from the index."""
    first_batch = expr("min(batch_id) AS first_batch_id")
    incoming = AdaptiveLookup(
        explode_images(offers, "batch_id").groupBy("image_name").agg(first_batch)
    )
    return filter_unindexed_images(incoming, index)


def dedupe_batch_images(
    accepted: DataFrame, only: AdaptiveLookup | None = None
) -> DataFrame:
    """Deduplicate the pictures in accepted messages by name.

    Returns `image_name`, `content` and `first_batch_id`. If `only` is given, pictures not in it
    are dropped before their content is shuffled.
    """
    pictures = accepted.selectExpr("batch_id", "inline(pictures)")
    if only is not None:
        pictures = only.join_to(pictures, ["image_name"], "left_semi")
    return pictures.groupBy("image_name").agg(
        *to_columns("any_value(content) AS content", "min(batch_id) AS first_batch_id")
    )


def new_images(accepted: DataFrame, index: DataFrame) -> DataFrame:
    """Return the rows of `dedupe_batch_images` that are not in the index.

    New names are resolved first, so the content of indexed pictures is never shuffled.
    """
    accepted = checkpointed(accepted.select("batch_id", "image_paths", "pictures"))
    return dedupe_batch_images(
        accepted, only=AdaptiveLookup(find_new_image_names(accepted, index))
    )


def flag_matching_images(
    files: DataFrame, names: DataFrame, flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, true if `image_name` has an exact match in `names`."""
    flagged_names = (
        names.select("image_name")
        .distinct()
        .selectExpr("image_name", f"true AS {flag_col}")
    )
    # Both sides scale with the store, so use a sort-merge join rather than a broadcast.
    return files.join(flagged_names.hint("merge"), "image_name", "left").fillna(
        {flag_col: False}
    )


def find_orphan_images(files: DataFrame, names: DataFrame) -> DataFrame:
    """Return the files whose `image_name` is not in `names`."""
    return files.join(names, "image_name", "left_anti")


def plan_cleanup(files: DataFrame, index: DataFrame) -> DataFrame:
    """Add `outcome`: `kept` if the file is in the index, otherwise `deletable`."""
    return flag_matching_images(files, index, "is_listed").selectExpr(
        *files.columns, "IF(is_listed, 'kept', 'deletable') AS outcome"
    )


def plan_guarded_cleanup(
    files: DataFrame,
    live_images: DataFrame,
    now: datetime | None = None,
    grace_period: timedelta = UPLOAD_GRACE_PERIOD,
) -> DataFrame:
    """Add `outcome`: `live` if referenced, `deletable` if older than `grace_period`, else `spared`.

    A recent file may belong to a load that is still in progress. An empty `live_images` is far
    more likely to mean a broken mart than a catalog without pictures, so all files are then `spared`.
    """
    is_expired = (
        "false"
        if live_images.isEmpty()
        else f"modified_at < {utc_time(now)} - {interval_literal(grace_period)}"
    )
    outcome = f"CASE WHEN is_live THEN 'live' WHEN {is_expired} THEN 'deletable' ELSE 'spared' END"
    return flag_matching_images(files, live_images, "is_live").selectExpr(
        *files.columns, f"{outcome} AS outcome"
    )


def protect_indexed_images(plan: DataFrame, index: DataFrame) -> DataFrame:
    """Mark indexed `deletable` files as `spared`, since ingest would not upload them again."""
    flagged = flag_matching_images(plan, known_image_names(index), "is_known")
    outcome = expr("IF(outcome = 'deletable' AND is_known, 'spared', outcome)")
    return flagged.withColumn("outcome", outcome).drop("is_known")


def summarize_cleanup(outcomes: DataFrame) -> DataFrame:
    """Return one row of cleanup metrics: files scanned, deleted, failed and pending deletion."""
    is_pending = "outcome IN ('deletable', 'failed')"
    return outcomes.selectExpr(
        "count(*) AS n_files",
        "count_if(outcome = 'deleted') AS n_deleted",
        "coalesce(sum(n_bytes) FILTER (WHERE outcome = 'deleted'), 0) AS bytes_freed",
        "count_if(outcome = 'failed') AS n_failed",
        f"count_if({is_pending}) AS n_left",
        f"coalesce(sum(n_bytes) FILTER (WHERE {is_pending}), 0) AS bytes_left",
    )
