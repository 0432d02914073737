"""Idempotent jobs that load and update the mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from offermill.operators.distribution import AdaptiveLookup
from offermill.operators.pictures import get_live_images
from offermill.operators.price_lists import (
    FILE_ORDER,
    PriceLists,
    batch_suppliers,
    get_latest_price_lists,
    build_staged_offers,
    upsert_items,
)
from offermill.operators.rules import to_mart_types, with_rule_verdict
from offermill.operators.suppliers import flag_new_suppliers
from offermill.schemas import MART_COLUMNS, OFFER_KEY
from offermill.session import run_concurrently, get_task_count
from offermill.sources.batch_files import read_batch_csv, read_pending_offsets
from offermill.sources.warehouse import (
    LOAD_ERRORS,
    MART,
    OFFSETS,
    PICTURE_INDEX,
    STAGE,
    STAGED_BATCHES,
    Warehouse,
)
from offermill.workspace import checkpointed, stored

# Maximum number of supplier IDs to inline in an IN predicate, which enables partition pruning.
_MAX_NAMED_SUPPLIERS = 10_000


def write_partitions(
    warehouse: Warehouse, offers: DataFrame, spread_by: Sequence[str] = OFFER_KEY
) -> None:
    """Overwrite the mart partitions of the suppliers in `offers`.

    Small partitions are written as a single file; large ones are range-partitioned evenly across
    tasks. `spread_by` lists the columns that identify a row within a supplier. `offers` is
    evaluated more than once and must not depend on the stored mart.
    """
    remaining = warehouse.overwrite_small_partitions(MART, offers)
    # File counts vary widely between ranges, so run several tasks per core to reduce skew.
    n_tasks = 2 * get_task_count(warehouse.spark)
    warehouse.overwrite(
        MART, remaining.repartitionByRange(n_tasks, "supplier_id", F.hash(*spread_by))
    )


def replace_lists(warehouse: Warehouse, price_lists: PriceLists) -> None:
    """Replace each submitting supplier's offers with its new price list, which may be empty.

    Each gets a registered partition, even if it is new and has no rows. Others are unaffected.
    """
    price_lists = PriceLists(checkpointed(price_lists.offers), price_lists.senders)
    empty_partitions, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpointed(price_lists.emptied()),
        lambda: write_partitions(warehouse, price_lists.offers),
    )
    warehouse.clear_partitions(MART, empty_partitions)


def refresh_image_index(warehouse: Warehouse, mart: DataFrame | None = None) -> None:
    """Rebuild the image index from the images referenced by `mart` (default: the stored mart)."""
    if mart is None:
        mart = warehouse.scan(MART, ["image_paths"])
    warehouse.overwrite(PICTURE_INDEX, get_live_images(mart))


def read_stored_offers(
    warehouse: Warehouse,
    suppliers: AdaptiveLookup,
    columns: Sequence[str] = MART_COLUMNS,
) -> DataFrame:
    """Read `columns` from the mart for the given suppliers."""
    if warehouse.is_open_to_tasks(MART):
        return warehouse.scan(MART, columns, suppliers.table)
    mart = warehouse.read(MART)
    if suppliers.n_rows > _MAX_NAMED_SUPPLIERS:
        return suppliers.join_to(mart, ["supplier_id"], "left_semi").select(*columns)
    supplier_ids = ", ".join(f"{row.supplier_id}L" for row in suppliers.table.collect())
    return mart.filter(f"supplier_id IN ({supplier_ids or 'NULL'})").select(*columns)


def validate_batch_order(warehouse: Warehouse, offsets: DataFrame) -> None:
    """Reject late batches and additions to committed ones, which would overwrite newer offers."""
    last_commit = (
        warehouse.partition_values(OFFSETS).sort("batch_id", ascending=False).first()
    )
    if last_commit is None:
        return
    min_batch_id = offsets.selectExpr("min(batch_id)").first()[0]
    if min_batch_id is not None and min_batch_id <= last_commit.batch_id:
        # The only allowed overlap is an exact replay of the last read.
        committed = warehouse.read(OFFSETS).filter(f"batch_id >= {min_batch_id}")
        if not committed.selectExpr(*offsets.columns).subtract(offsets).isEmpty():
            raise ValueError(
                f"batch {min_batch_id} came after batch {last_commit.batch_id} was loaded"
            )


def register_suppliers(
    warehouse: Warehouse, offers: DataFrame, registered: DataFrame | None = None
) -> DataFrame:
    """Add a partition for each new supplier and return `batch_suppliers` with an `is_new` flag.

    `registered` lists suppliers that already have a partition (default: read from the warehouse).
    """
    if registered is None:
        registered = warehouse.partition_values(MART)
    suppliers = checkpointed(flag_new_suppliers(batch_suppliers(offers), registered))
    warehouse.add_partitions(MART, suppliers.filter("is_new"))
    return suppliers


def stage_batches(
    warehouse: Warehouse, records: DataFrame, runs: DataFrame
) -> DataFrame:
    """Overwrite the batch staging table with the valid offers in raw `records` and return it."""
    warehouse.overwrite(
        STAGED_BATCHES,
        build_staged_offers(with_rule_verdict(records), runs, FILE_ORDER),
    )
    return warehouse.read(STAGED_BATCHES)


def upsert_offers(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert staged offers into the mart, rewriting only the affected supplier partitions.

    Unlike a full replacement, an upsert cannot rebuild a partition from its input alone. If the
    application crashes during a partition swap, its unchanged rows must be restored from a backup.
    """
    suppliers = AdaptiveLookup(staged.select("supplier_id").distinct())
    if suppliers.n_rows == 0:
        return
    existing = read_stored_offers(warehouse, suppliers)
    # Unchanged rows exist only in the partitions being overwritten, so materialize the merge first.
    merged = upsert_items(existing, staged).selectExpr(
        "*", "monotonically_increasing_id() AS id"
    )
    write_partitions(warehouse, stored(merged), spread_by=["id"])


def log_malformed(warehouse: Warehouse, records: DataFrame) -> None:
    """Write the raw text of malformed batch records to the load errors table."""
    malformed = records.filter("status = 'malformed'")
    if "file_name" in records.columns:
        malformed = malformed.withColumnRenamed("line_no", "line_id")
    else:
        malformed = malformed.withColumn("file_name", lit(None))
    warehouse.replace_partitions(LOAD_ERRORS, malformed, records)


def recover_batch_folder(
    warehouse: Warehouse, batch_dir: str, line_sep: str = "\n"
) -> DataFrame:
    """Read a directory of corrupt CSV files, log the malformed lines and return all records."""
    records = checkpointed(read_batch_csv(warehouse.spark, batch_dir, line_sep))
    log_malformed(warehouse, records)
    return records


def load_batch_records(
    warehouse: Warehouse,
    records: DataFrame,
    runs: DataFrame | None = None,
    order: Sequence[str] = FILE_ORDER,
) -> None:
    """Load parsed batch records into the mart through the staging table.

    Malformed records are logged and skipped, with no error threshold. Afterwards, the image index
    is refreshed and the staging table is truncated.
    """
    raw_text = expr("IF(status = 'ok', NULL, csv_text)")
    records = checkpointed(
        records.withColumn("csv_text", raw_text).drop("image_literal")
    )
    price_lists = get_latest_price_lists(records, runs, order)
    run_concurrently(
        warehouse.spark,
        lambda: log_malformed(warehouse, records),
        lambda: warehouse.overwrite(STAGE, price_lists.offers),
    )
    if price_lists.senders.n_rows:
        replace_lists(
            warehouse,
            PriceLists(to_mart_types(warehouse.read(STAGE)), price_lists.senders),
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.clear(STAGE),
            lambda: refresh_image_index(warehouse),
        )


def load_batch_folder(
    warehouse: Warehouse, batch_dir: str, runs: DataFrame | None = None
) -> None:
    """Run `load_batch_records` on the CSV files in `<batch_dir>/batch_id=<n>/`.

    Any pending offsets written to the directory by `consume_for_load` are committed last.
    """
    offsets = read_pending_offsets(warehouse.spark, batch_dir)
    records = read_batch_csv(warehouse.spark, batch_dir)
    with warehouse.lease():
        validate_batch_order(warehouse, offsets)
        load_batch_records(warehouse, records, runs, order=("file_name", "line_no"))
        warehouse.overwrite(OFFSETS, offsets)
