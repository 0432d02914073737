"""Price change tracking and anomaly detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns, struct_of
from offermill.operators.distribution import AdaptiveLookup, skew_join
from offermill.operators.price_lists import (
    SUPPLIER_BATCH_WINDOW,
    PriceLists,
    batch_suppliers,
)
from offermill.operators.rules import apply_business_rules, to_mart_types
from offermill.operators.suppliers import count_offers_by_supplier
from offermill.schemas import ITEM_KEY, OFFER_KEY


def get_min_batch_prices(text_offers: DataFrame) -> DataFrame:
    """Return the minimum valid `price` per item and batch."""
    return (
        apply_business_rules(text_offers)
        .groupBy(*ITEM_KEY, "batch_id")
        .agg(expr("min(price) AS price"))
    )


def diff_price_lists(mart: DataFrame, price_lists: PriceLists) -> DataFrame:
    """Return the items that `price_lists` would add, remove or reprice, comparing minimum prices."""
    existing_offers = price_lists.senders.join_to(mart, ["supplier_id"], "left_semi")
    return (
        existing_offers.selectExpr(*ITEM_KEY, "price AS old_price", "NULL AS new_price")
        .union(price_lists.offers.selectExpr(*ITEM_KEY, "NULL", "price"))
        .groupBy(*ITEM_KEY)
        .agg(*to_columns("min(old_price) AS old_price", "min(new_price) AS new_price"))
        .filter("old_price IS DISTINCT FROM new_price")
        .selectExpr(
            *ITEM_KEY,
            """CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed'
                ELSE 'repriced' END AS change""",
            "old_price",
            "new_price",
        )
    )


def find_shrunken_lists(mart: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Find loads that reduce a supplier's offer count by more than half."""
    valid_offer_key = f"IF(rule_verdict = 'ok', {struct_of(OFFER_KEY)}, NULL)"
    return (
        batch_rows.filter("supplier_id IS NOT NULL")
        .groupBy("supplier_id", "batch_id")
        .agg(expr(f"count(DISTINCT {valid_offer_key}) AS n_after"))
        .join(count_offers_by_supplier(mart), "supplier_id", "left")
        .selectExpr(
            "supplier_id",
            "batch_id",
            f"coalesce(lag(n_after) OVER {SUPPLIER_BATCH_WINDOW}, n_offers, 0) AS n_before",
            "n_after",
            "n_after = 0 AS is_emptied",
        )
        .filter("2 * n_after < n_before")
    )


def build_price_history(text_offers: DataFrame) -> DataFrame:
    """Build validity periods from consecutive supplier batches that list an item at the same price.

    `to_batch_id` is the supplier's first batch after the period, or null if the period is open.
    """
    supplier_batches = AdaptiveLookup(
        batch_suppliers(to_mart_types(text_offers)).selectExpr(
            "supplier_id",
            "batch_id",
            f"row_number() OVER {SUPPLIER_BATCH_WINDOW} AS list_no",
            f"lead(batch_id) OVER {SUPPLIER_BATCH_WINDOW} AS next_batch_id",
        )
    )
    # Gaps and islands: `list_no` minus the row number at this price is constant within a period.
    price_row_number = "row_number() OVER (PARTITION BY supplier_id, item_uid, price ORDER BY batch_id)"
    return (
        supplier_batches.join_to(
            get_min_batch_prices(text_offers), ["supplier_id", "batch_id"]
        )
        .selectExpr("*", f"list_no - {price_row_number} AS run")
        .groupBy(*ITEM_KEY, "price", "run")
        .agg(
            *to_columns(
                "min(batch_id) AS from_batch_id",
                "max_by(next_batch_id, batch_id) AS to_batch_id",
                "count(*) AS n_batches",
            )
        )
        .selectExpr(*ITEM_KEY, "from_batch_id", "to_batch_id", "price", "n_batches")
    )


def find_duplicate_items(mart: DataFrame) -> DataFrame:
    """Find items that a supplier lists more than once, with price and category statistics."""
    return (
        mart.groupBy(*ITEM_KEY)
        .agg(
            *to_columns(
                "count(*) AS n_rows",
                "count(DISTINCT price) AS n_prices",
                "count(DISTINCT category_id) AS n_categories",
                "min(price) AS min_price",
                "max(price) AS max_price",
            )
        )
        .filter("n_rows > 1")
    )


def compute_category_medians(mart: DataFrame) -> DataFrame:
    """Compute the exact lower median (`median_price`) per category.

    Prices are counted in buckets whose width grows with the square root of the price. The median's
    bucket is located first, then the price within it, so no task sorts a whole category.
    """
    price_counts = (
        mart.groupBy("category_id", "price")
        .agg(expr("count(*) AS n"))
        .selectExpr("*", "floor(signum(price) * sqrt(abs(price) * 100)) AS band")
    )
    median_buckets = (
        price_counts.groupBy("category_id", "band")
        .agg(expr("sum(n) AS n_in_band"))
        .selectExpr(
            "*",
            """(sum(n_in_band) OVER (PARTITION BY category_id) + 1) div 2 + n_in_band
                - sum(n_in_band) OVER (PARTITION BY category_id ORDER BY band) AS place_in_band""",
        )
        .filter("place_in_band BETWEEN 1 AND n_in_band")
    )
    return (
        skew_join(price_counts, median_buckets, ["category_id", "band"])
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY category_id ORDER BY price) AS n_so_far"
        )
        .filter("n_so_far >= place_in_band")
        .groupBy("category_id")
        .agg(expr("min(price) AS median_price"))
    )


def outliers(mart: DataFrame, factor: int = 20) -> DataFrame:
    """Find offers priced more than `factor` times above or below their category's median."""
    return (
        AdaptiveLookup(compute_category_medians(mart))
        .join_to(mart, ["category_id"])
        .selectExpr(
            *ITEM_KEY,
            "category_id",
            "price",
            "median_price",
            f"""CASE WHEN price > {factor:d} * median_price THEN 'high'
                WHEN {factor:d} * price < median_price THEN 'low' END AS direction""",
        )
        .filter("direction IS NOT NULL")
    )
