"""Price reports for the mart and pending batches."""

from pyspark.sql import DataFrame, SparkSession

from offermill.operators import prices
from offermill.operators.price_lists import FILE_ORDER, get_latest_price_lists
from offermill.operators.rules import with_rule_verdict
from offermill.sources.snapshot import Snapshot


def price_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that loading the pending batches would add, remove or reprice."""
    snapshot = Snapshot(spark, data_dir)
    price_lists_df = get_latest_price_lists(
        snapshot.table("batch_rows"), None, FILE_ORDER
    )
    return prices.diff_price_lists(snapshot.table("price_mart"), price_lists_df)


def shrunken_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that would empty a supplier's price list or shrink it by more than half."""
    snapshot = Snapshot(spark, data_dir)
    validated_df = with_rule_verdict(snapshot.table("batch_rows"))
    return prices.find_shrunken_lists(snapshot.table("price_mart"), validated_df)


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-item price validity periods (SCD Type 2), as the mart retains no history."""
    return prices.build_price_history(Snapshot(spark, data_dir).table("batch_rows"))


def multi_price_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with multiple rows, which deduplication retains if price or category differs."""
    return prices.find_duplicate_items(Snapshot(spark, data_dir).table("price_mart"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far from their category median, such as those with a misplaced decimal point."""
    return prices.outliers(Snapshot(spark, data_dir).table("price_mart"))
