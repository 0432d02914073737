"""Build price lists from batches of offers.

A batch overwrites the full price list of every supplier in it, even if none of the supplier's
rows is valid. `batch_rows` always refers to typed rows with `batch_id` and `rule_verdict`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.clock import utc_time, to_warehouse_time
from offermill.functions.numbers import to_id
from offermill.functions.sql import struct_of
from offermill.operators.distribution import AdaptiveLookup, skew_join
from offermill.operators.rules import with_rule_verdict
from offermill.schemas import ITEM_KEY, MART_COLUMNS, OFFER_KEY

# Deduplication keeps the row that sorts last by these columns.
FEED_ORDER = ("offset_no", "partition_no", "topic")
FILE_ORDER = ("line_id",)

# Use these windows on rows already aggregated to one per batch, so large suppliers cannot skew them.
SUPPLIER_BATCH_WINDOW = "(PARTITION BY supplier_id ORDER BY batch_id)"
ITEM_BATCH_WINDOW = "(PARTITION BY supplier_id, item_uid ORDER BY batch_id)"


@dataclass(frozen=True)
class PriceLists:
    """The net effect of any number of batches on a mart."""

    offers: DataFrame
    """The final offers of the suppliers in the batches, in the mart schema."""
    senders: AdaptiveLookup
    """The `supplier_id` and latest `batch_id` of each supplier in the batches."""

    def emptied(self) -> DataFrame:
        """Return the suppliers whose latest batch has no valid offers."""
        suppliers_with_offers = self.offers.select("supplier_id").distinct()
        return self.senders.table.join(
            suppliers_with_offers, "supplier_id", "left_anti"
        )


def batch_suppliers(batch_rows: DataFrame) -> DataFrame:
    """Count rows (`n_rows`) per `batch_id` and `supplier_id`, including invalid rows."""
    return (
        batch_rows.filter("supplier_id IS NOT NULL")
        .groupBy("batch_id", "supplier_id")
        .agg(expr("count(*) AS n_rows"))
    )


def dedupe_offers(batch_rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Keep the last valid row by `order_cols` per batch, supplier, item, price and category.

    Partial aggregation drops duplicates before the shuffle, however many there are.
    """
    value_cols = [
        name
        for name in MART_COLUMNS
        if name in batch_rows.columns and name not in OFFER_KEY
    ]
    latest_expr = f"max_by({struct_of([*order_cols, *value_cols])}, {struct_of(order_cols)}) AS winner"
    return (
        batch_rows.filter("rule_verdict = 'ok'")
        .groupBy("batch_id", *OFFER_KEY)
        .agg(expr(latest_expr))
        .selectExpr("batch_id", *OFFER_KEY, "winner.*")
    )


def get_load_timestamps(runs: DataFrame) -> DataFrame:
    """Return each run's `batch_id` and `load_timestamp`, its start in warehouse time."""
    return runs.selectExpr(
        "batch_id", f"{to_warehouse_time('started_at')} AS load_timestamp"
    )


def with_load_timestamp(df: DataFrame, runs: DataFrame | None) -> DataFrame:
    """Add `load_timestamp` from `runs` (null if unmatched), or the current time if `runs` is None."""
    if runs is None:
        return df.selectExpr("*", f"{to_warehouse_time(utc_time())} AS load_timestamp")
    return skew_join(df, get_load_timestamps(runs), ["batch_id"], "left")


def build_staged_offers(
    batch_rows: DataFrame, runs: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return the valid, deduplicated offers of every batch with their load timestamp."""
    return AdaptiveLookup(get_load_timestamps(runs)).join_to(
        dedupe_offers(batch_rows, order_cols), ["batch_id"], "left"
    )


def get_latest_price_lists(
    offers: DataFrame, runs: DataFrame | None, order_cols: Sequence[str]
) -> PriceLists:
    """Return each supplier's price list from its latest batch.

    Equivalent to applying the batches sequentially, but superseded rows are never shuffled.
    `offers` may be typed batch rows or text offers; text offers are cast only if not superseded.
    """
    offers = offers.withColumn("supplier_id", expr(to_id("string(supplier_id)")))
    latest_batches = (
        offers.groupBy("supplier_id").agg(expr("max(batch_id) AS batch_id")).dropna()
    )
    suppliers = AdaptiveLookup(with_load_timestamp(latest_batches, runs))
    batch_rows = suppliers.join_to(offers, ["supplier_id", "batch_id"])
    if "rule_verdict" not in batch_rows.columns:
        batch_rows = with_rule_verdict(batch_rows)
    return PriceLists(
        dedupe_offers(batch_rows, order_cols).drop("batch_id", *order_cols), suppliers
    )


def replace_supplier_offers(mart: DataFrame, price_lists: PriceLists) -> DataFrame:
    """Return the rows of `mart` after applying `price_lists`. Nothing is written."""
    return price_lists.senders.join_to(mart, ["supplier_id"], "left_anti").unionByName(
        price_lists.offers
    )


def upsert_items(mart: DataFrame, staged: DataFrame) -> DataFrame:
    """Return `mart` with each staged item's rows upserted from its latest batch.

    Unlike a full replacement this never deletes an item, so it suits partial price lists.
    """
    latest_batches = staged.groupBy(*ITEM_KEY).agg(
        expr("max(batch_id) AS last_batch_id")
    )
    versions = mart.unionByName(staged, allowMissingColumns=True)
    return (
        skew_join(versions, latest_batches, ITEM_KEY, "left")
        .filter("batch_id <=> last_batch_id")
        .selectExpr(*MART_COLUMNS)
    )
