"""Price mart setup and catalog queries."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from offermill.jobs.bootstrap import import_offers, get_registered_suppliers
from offermill.jobs.load import refresh_image_index
from offermill.operators import catalog, suppliers
from offermill.plans import SNAPSHOT_TIME
from offermill.session import run_concurrently
from offermill.sources.snapshot import Snapshot, with_file_position
from offermill.sources.warehouse import IDLE_VIEW, MART, PICTURE_INDEX, STAGE, Warehouse


def create_catalog_tables(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Create the catalog tables and idle view, import offers, and return row and column counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.create_tables(now)
    run_concurrently(
        spark,
        lambda: import_offers(warehouse, snapshot),
        lambda: refresh_image_index(warehouse, snapshot.table("price_mart")),
    )
    dfs_by_name = {
        table.name: warehouse.read(table) for table in (STAGE, MART, PICTURE_INDEX)
    }
    dfs_by_name[IDLE_VIEW] = warehouse.idle_view()
    count_dfs = [
        df.selectExpr(
            f"'{name}' AS object_name",
            f"{len(df.columns)} AS n_columns",
            "count(*) AS n_rows",
        )
        for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def list_supplier_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mart's supplier partitions with their offer counts, including empty partitions."""
    snapshot = Snapshot(spark, data_dir)
    return suppliers.with_offer_counts(
        get_registered_suppliers(snapshot), snapshot.table("price_mart")
    )


def offer_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart and return the partition value and file path of each offer."""
    warehouse = Warehouse.fresh(spark)
    import_offers(warehouse, Snapshot(spark, data_dir))
    return warehouse.row_placement(MART).selectExpr(
        "supplier_id", "item_uid", "title", "partition_value", "file_path"
    )


def supplier_price_list(
    spark: SparkSession, data_dir: str, supplier_id: int | None = None
) -> DataFrame:
    """Write the mart and read one supplier's price list from its partition.

    Defaults to the supplier with the most offers.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    import_offers(warehouse, snapshot)
    if supplier_id is None:
        offer_counts_df = suppliers.count_offers_by_supplier(
            snapshot.table("price_mart")
        )
        top_supplier_expr = (
            "coalesce(min_by(supplier_id, struct(-n_offers, supplier_id)), 0)"
        )
        supplier_id = offer_counts_df.selectExpr(top_supplier_expr).first()[0]
    return catalog.flatten_offers(
        catalog.filter_by_supplier(warehouse.read(MART), supplier_id)
    )


def export_mart_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offers sorted by supplier, with row numbers for pagination."""
    offers_df = with_file_position(Snapshot(spark, data_dir).table("price_mart"))
    return catalog.flatten_offers(
        catalog.sort_by_supplier(offers_df, ["file_position"]), "row_no"
    )


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate assortment, price, delivery and image coverage over a supplier/category cube."""
    return catalog.summarise_catalog(Snapshot(spark, data_dir).table("price_mart"))


def supplier_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier IDs with multiple names and vice versa, which distort the idle report."""
    return suppliers.name_clashes(Snapshot(spark, data_dir).table("price_mart"))
