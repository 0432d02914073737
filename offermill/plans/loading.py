"""Plans for parsing, staging and loading batch files into the mart."""

from pyspark.sql import DataFrame, SparkSession

from offermill.jobs import load
from offermill.jobs.bootstrap import (
    import_mart,
    import_offers,
    get_registered_suppliers,
)
from offermill.operators.catalog import flatten_offers, sort_by_supplier
from offermill.operators.price_lists import (
    FILE_ORDER,
    get_latest_price_lists,
    build_staged_offers,
)
from offermill.operators.rules import to_mart_types, with_rule_verdict
from offermill.operators.suppliers import PARTITION_NAME_EXPR
from offermill.schemas import MART_COLUMNS, OFFER_FIELDS, OFFER_KEY
from offermill.session import run_concurrently
from offermill.sources.batch_files import (
    parse_batch_lines,
    read_batch_csv,
    write_batch_csv,
)
from offermill.sources.snapshot import Snapshot
from offermill.sources.warehouse import MART, STAGE, Warehouse
from offermill.workspace import new_folder_path


def _stage_batches(warehouse: Warehouse, snapshot: Snapshot) -> DataFrame:
    rows = snapshot.table("batch_rows")
    runs = snapshot.table("ingest_runs")
    return load.stage_batches(warehouse, rows, runs)


def read_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV record into fields, flagging and logging malformed records."""
    records = parse_batch_lines(Snapshot(spark, data_dir).table("batch_lines"))
    load.log_malformed(Warehouse.fresh(spark), records)
    return records.selectExpr(
        "line_id",
        "batch_id",
        "status",
        *OFFER_FIELDS,
        "array_join(image_paths, ',') AS pictures",
        "array_size(image_paths) AS n_pictures",
    )


def write_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the batch rows as CSV, one directory per batch, then read the records back."""
    batch_dir = new_folder_path(spark, "batches")
    write_batch_csv(Snapshot(spark, data_dir).table("batch_rows"), batch_dir)
    return read_batch_csv(spark, batch_dir).selectExpr(
        "batch_id", *OFFER_FIELDS, "image_literal"
    )


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch row's business rule verdict and numeric fields cast to the mart's types."""
    return with_rule_verdict(Snapshot(spark, data_dir).table("batch_rows")).selectExpr(
        "line_id",
        "rule_verdict AS verdict",
        "supplier_id",
        "price",
        "delivery_days",
        "category_id",
    )


def list_batch_rows_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the raw batch rows, sorted lexicographically by supplier ID, then by file order."""
    output_columns = ("batch_id", "supplier_id", "item_uid", "title", "price")
    rows = (
        Snapshot(spark, data_dir)
        .table("batch_rows")
        .selectExpr("line_id", *output_columns)
    )
    return sort_by_supplier(rows, then_by=FILE_ORDER).selectExpr(
        "line_id", "row_no", *output_columns
    )


def stage_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with each batch's valid, deduplicated, timestamped offers."""
    staged = _stage_batches(Warehouse.fresh(spark), Snapshot(spark, data_dir))
    return flatten_offers(staged, "line_id", "batch_id")


def list_stage_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the string-typed staging table, sorted lexicographically by supplier ID."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    offers = with_rule_verdict(snapshot.table("batch_rows"))
    warehouse.overwrite(
        STAGE, build_staged_offers(offers, snapshot.table("ingest_runs"), FILE_ORDER)
    )
    return flatten_offers(warehouse.read(STAGE)).orderBy(*OFFER_KEY, "load_timestamp")


def register_batch_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suppliers per batch, registering a mart partition in each new supplier's first batch."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    offers = to_mart_types(snapshot.table("batch_rows"))
    batch_suppliers = load.register_suppliers(
        warehouse, offers, get_registered_suppliers(snapshot)
    )
    return batch_suppliers.selectExpr(
        "*", f"IF(is_new, {PARTITION_NAME_EXPR}, NULL) AS new_partition"
    )


def replace_supplier_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each batch supplier's offers with its latest list, even if empty; return the mart."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    rows = snapshot.table("batch_rows")
    price_lists, _ = run_concurrently(
        spark,
        lambda: get_latest_price_lists(rows, snapshot.table("ingest_runs"), FILE_ORDER),
        lambda: import_offers(warehouse, snapshot),
    )
    load.replace_lists(warehouse, price_lists)
    return flatten_offers(warehouse.read(MART))


def upsert_supplier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches by supplier and item, keeping unmatched items, and return the mart."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    staged, _ = run_concurrently(
        spark,
        lambda: _stage_batches(warehouse, snapshot),
        lambda: import_offers(warehouse, snapshot),
    )
    load.upsert_offers(warehouse, staged)
    return flatten_offers(warehouse.scan(MART, MART_COLUMNS))


def load_mart_from_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV records into the mart via the staging table and return the mart."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    import_mart(warehouse, snapshot)
    records = parse_batch_lines(snapshot.table("batch_lines"))
    load.load_batch_records(warehouse, records, snapshot.table("ingest_runs"))
    return flatten_offers(warehouse.scan(MART, MART_COLUMNS))
