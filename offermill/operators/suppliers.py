"""Supplier mart partitions, name conflicts and idle supplier detection."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from offermill.functions.clock import format_seconds, idle_cutoff
from offermill.functions.sql import to_columns, sorted_string_agg, regex_full_match
from offermill.functions.text import escape_html
from offermill.operators.distribution import AdaptiveLookup, skew_join
from offermill.operators.pictures import get_file_sizes, explode_images
from offermill.policy import IDLE_THRESHOLD

PARTITION_NAME_EXPR = "concat('p_supplier_', supplier_id)"
NO_IDLE_SUPPLIERS_MESSAGE = "No idle suppliers"


def get_supplier_partitions(catalog: DataFrame, table_name: str) -> DataFrame:
    """Return `partition_name` and `supplier_id` for the table's partitions with numeric values."""
    partition_value = "btrim(list_value, chr(39))"
    return (
        catalog.filter(col("table_name") == table_name)
        .filter(regex_full_match(partition_value, "[0-9]++"))
        .selectExpr(
            "partition_name", f"try_cast({partition_value} AS BIGINT) AS supplier_id"
        )
        .filter("supplier_id IS NOT NULL")
    )


def count_offers_by_supplier(mart: DataFrame) -> DataFrame:
    """Return `n_offers` for each supplier with at least one offer."""
    return mart.groupBy("supplier_id").agg(expr("count(*) AS n_offers"))


def with_offer_counts(partitions: DataFrame, mart: DataFrame) -> DataFrame:
    """Add `n_offers` to supplier partitions, using 0 for empty partitions."""
    return partitions.join(
        count_offers_by_supplier(mart), "supplier_id", "left"
    ).selectExpr(*partitions.columns, "coalesce(n_offers, 0) AS n_offers")


def flag_new_suppliers(supplier_batches: DataFrame, partitions: DataFrame) -> DataFrame:
    """Add `is_new`, true for the first batch of each supplier that has no partition yet."""
    registered = partitions.selectExpr("supplier_id", "true AS is_known").distinct()
    return supplier_batches.join(registered, "supplier_id", "left").selectExpr(
        *supplier_batches.columns,
        "is_known IS NULL AND batch_id = min(batch_id) OVER (PARTITION BY supplier_id) AS is_new",
    )


def name_clashes(mart: DataFrame) -> DataFrame:
    """Find supplier (id, name) pairs where the id has multiple names or the name has multiple ids."""
    pairs = mart.groupBy("supplier_id", "supplier_name").agg(
        *to_columns("count(*) AS n_offers", "max(load_timestamp) AS last_load")
    )
    pairs_with_counts = pairs
    for key, count_col in (("supplier_id", "n_names"), ("supplier_name", "n_ids")):
        counts = pairs.groupBy(key).agg(expr(f"count(*) AS {count_col}"))
        pairs_with_counts = skew_join(pairs_with_counts, counts, [key])
    return pairs_with_counts.filter("n_names > 1 OR n_ids > 1").selectExpr(
        "supplier_id", "supplier_name", "n_names", "n_ids", "n_offers", "last_load"
    )


def idle_suppliers(
    mart: DataFrame, now: datetime | None = None, idle_after: timedelta = IDLE_THRESHOLD
) -> DataFrame:
    """Return supplier (id, name) pairs last loaded more than `idle_after` ago, oldest first."""
    return (
        mart.groupBy("supplier_id", "supplier_name")
        .agg(expr("max(load_timestamp) AS last_load"))
        .filter(f"last_load < {idle_cutoff(now, idle_after)}")
        .selectExpr(
            "supplier_id", "supplier_name", f"{format_seconds('last_load')} AS ts"
        )
        .orderBy("ts", "supplier_id", "supplier_name")
    )


def build_idle_digest(idle: DataFrame) -> DataFrame:
    """Summarize the output of `idle_suppliers` as one row with `n_idle` and `html`.

    `html` has one line per supplier, or `NO_IDLE_SUPPLIERS_MESSAGE` if there are none.
    """
    line = (
        f"concat('ID: ', it.supplier_id, ' (', {escape_html('it.supplier_name')},"
        " '). Last load: ', it.ts)"
    )
    lines = sorted_string_agg("struct(ts, supplier_id, supplier_name)", line, "<br>")
    html = f"IF(count(*) > 0, {lines}, '{NO_IDLE_SUPPLIERS_MESSAGE}')"
    return idle.selectExpr("count(*) AS n_idle", f"{html} AS html")


def compute_retirement_impact(
    mart: DataFrame,
    files: DataFrame,
    now: datetime | None = None,
    idle_after: timedelta = IDLE_THRESHOLD,
) -> DataFrame:
    """For each idle supplier id, count its offers and the pictures only idle suppliers reference."""
    idle_lookup = AdaptiveLookup(
        mart.groupBy("supplier_id")
        .agg(*to_columns("max(load_timestamp) AS last_load", "count(*) AS n_offers"))
        .filter(f"last_load < {idle_cutoff(now, idle_after)}")
    )
    # Collapse active suppliers to a null id, since it only matters whether a picture has any.
    image_refs = (
        idle_lookup.join_to(
            explode_images(mart, "supplier_id"), ["supplier_id"], "left"
        )
        .selectExpr(
            "image_name", "IF(last_load IS NULL, NULL, supplier_id) AS supplier_id"
        )
        .distinct()
    )
    reclaimable_images = (
        image_refs.groupBy("image_name")
        .agg(expr("bool_and(supplier_id IS NOT NULL) AS is_released"))
        .filter("is_released")
        .join(get_file_sizes(files), "image_name", "left")
    )
    image_stats = (
        skew_join(
            image_refs.filter("supplier_id IS NOT NULL"),
            reclaimable_images,
            ["image_name"],
            "left",
        )
        .groupBy("supplier_id")
        .agg(
            *to_columns(
                "count(*) AS n_pictures",
                "count(is_released) AS n_released",
                "sum(n_bytes) AS released_bytes",
            )
        )
    )
    return idle_lookup.table.join(image_stats, "supplier_id", "left").fillna(0)
