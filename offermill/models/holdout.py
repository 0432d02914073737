"""Deterministic train/holdout split of offers for model evaluation."""

from pyspark.sql import DataFrame


def split_by_title(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split offers about 13:3 into training and holdout sets. No title appears in both."""
    is_held_out = "left(md5(title), 1) IN ('0', '1', '2')"
    return offers.filter(f"NOT {is_held_out}"), offers.filter(is_held_out)
