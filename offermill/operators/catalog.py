"""Catalog-wide listings and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from offermill.functions.pictures import has_image, join_names
from offermill.functions.sql import to_columns
from offermill.operators.distribution import with_row_number
from offermill.schemas import ITEM_KEY, MART_COLUMNS


def flatten_offers(offers: DataFrame, *leading_cols: str) -> DataFrame:
    """Select `leading_cols` and the mart columns, with the images as comma-separated `pictures`."""
    images_expr = f"{join_names('image_paths')} AS pictures"
    return offers.selectExpr(*leading_cols, *MART_COLUMNS[:-1], images_expr)


def filter_by_supplier(offers: DataFrame, supplier_id: int) -> DataFrame:
    """Filter to one supplier. On the stored mart, partition pruning skips all other suppliers."""
    return offers.filter(f"supplier_id = {supplier_id:d}L")


def sort_by_supplier(df: DataFrame, then_by: Sequence[str]) -> DataFrame:
    """Sort by `supplier_id`, nulls last, and add `row_no`.

    `then_by` gives the secondary sort keys, which also let a large supplier span multiple tasks.
    """
    return with_row_number(df, [asc_nulls_last("supplier_id"), *then_by])


def summarise_catalog(mart: DataFrame) -> DataFrame:
    """Aggregate counts, prices, delivery and image coverage by supplier, category, both and overall.

    Rows are pre-aggregated per item and category, and per item. Counting those rows avoids
    distinct counts, each of which would multiply the rows to shuffle.
    """
    item_keys = [*ITEM_KEY, "category_id"]
    item_stats = mart.groupingSets([item_keys, item_keys[:-1]], *item_keys).agg(
        *to_columns(
            "grouping(category_id) = 0 AS by_category",
            "count(*) AS n_offers",
            f"count_if(NOT {has_image('image_paths')}) AS n_without_picture",
            "min(price) AS min_price",
            "max(price) AS max_price",
            "sum(delivery_days) AS delivery_days",
        )
    )
    group_keys = ["by_category", "category_id", "supplier_id"]
    summary = item_stats.groupingSets([group_keys, group_keys[:-1]], *group_keys).agg(
        *to_columns(
            "grouping(supplier_id) = 0 AS by_supplier",
            "sum(n_offers) AS n_offers",
            "count(*) AS n_items",
            "sum(n_without_picture) AS n_without_picture",
            "min(min_price) AS min_price",
            "max(max_price) AS max_price",
            "sum(delivery_days) / sum(n_offers) AS mean_delivery_days",
        )
    )
    return summary.selectExpr(
        "IF(by_supplier, IF(by_category, 'both', 'supplier'), IF(by_category, 'category', 'all'))"
        " AS level",
        "supplier_id",
        "category_id",
        "* EXCEPT (by_supplier, by_category, supplier_id, category_id)",
    )
