"""Shared-image analysis across offers, products and suppliers."""

from pyspark.sql import DataFrame, SparkSession

from offermill.operators import conflicts, sharing
from offermill.operators.centrality import compute_centrality
from offermill.operators.networks import find_reseller_networks
from offermill.operators.product_groups import build_product_groups
from offermill.sources.snapshot import Snapshot


def _read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("price_mart")


def shared_picture_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of distinct offers that reference the same image, as both (a, b) and (b, a)."""
    return conflicts.shared_image_conflicts(_read_mart(spark, data_dir))


def conflict_counts_by_picture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting offer pairs per image to identify placeholders and stock photos."""
    return conflicts.conflict_counts(_read_mart(spark, data_dir))


def cheapest_offer_by_picture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest offer for each image referenced by multiple suppliers."""
    return conflicts.cheapest_offers(_read_mart(spark, data_dir))


def product_groups_by_picture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign items to product groups using connected components of the shared-image graph."""
    return build_product_groups(_read_mart(spark, data_dir))


def supplier_picture_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared image counts and catalog containment for overlapping supplier pairs."""
    return sharing.compute_picture_overlap(_read_mart(spark, data_dir))


def similar_supplier_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers with similar image sets, such as mirrors or one seller with two IDs."""
    return sharing.find_similar_catalogs(_read_mart(spark, data_dir))


def supplier_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reseller networks and each supplier's hop count from its network's largest member."""
    return find_reseller_networks(_read_mart(spark, data_dir))


def supplier_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier centrality in the shared-image graph to prioritize conflict review."""
    return compute_centrality(_read_mart(spark, data_dir))
