"""Bootstrap a new warehouse or image store from a snapshot."""

from pyspark.sql import DataFrame

from offermill.jobs.load import write_partitions
from offermill.operators.suppliers import get_supplier_partitions
from offermill.session import run_concurrently
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.snapshot import Snapshot, with_file_position
from offermill.sources.warehouse import MART, PICTURE_INDEX, Warehouse


def get_registered_suppliers(snapshot: Snapshot) -> DataFrame:
    """Return the mart's supplier partitions from the snapshot's partition catalog."""
    return get_supplier_partitions(snapshot.table("mart_partitions"), "price_mart")


def import_offers(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Write the snapshot's offers to the mart without deduplicating them."""
    offers = with_file_position(snapshot.table("price_mart"))
    write_partitions(warehouse, offers, spread_by=["file_position"])


def import_mart(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Import the snapshot's offers and register all of its partitions, including empty ones."""
    import_offers(warehouse, snapshot)
    warehouse.add_partitions(MART, get_registered_suppliers(snapshot))


def import_catalog(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Import the snapshot's mart and image index as is, even if they are stale."""
    run_concurrently(
        warehouse.spark,
        lambda: import_mart(warehouse, snapshot),
        lambda: warehouse.overwrite(PICTURE_INDEX, snapshot.table("image_index")),
    )


def import_images(snapshot: Snapshot) -> PictureFolder:
    """Create an image store from the snapshot's files, preserving their modification times."""
    image_store = PictureFolder.create(snapshot.spark)
    image_store.write_images(snapshot.table("image_store"), modified_at="modified_at")
    return image_store
