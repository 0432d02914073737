"""Standalone consume phase of ingest: route messages to batch files or the quarantine table."""

from pyspark.sql import DataFrame

from offermill.functions.sql import struct_of
from offermill.jobs.intake import IngestPlan
from offermill.jobs.load import validate_batch_order
from offermill.operators.messages import (
    validate_payloads,
    drop_valid_payloads,
    screen_messages,
    split_rejects,
)
from offermill.operators.offsets import next_offsets
from offermill.operators.price_lists import FEED_ORDER
from offermill.operators.rules import with_rule_verdict
from offermill.schemas import OFFER_FIELDS
from offermill.session import run_concurrently
from offermill.sources.batch_files import write_pending_offsets, write_batch_csv
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.warehouse import QUARANTINE, Warehouse
from offermill.workspace import checkpointed, scratch_table


def quarantine(warehouse: Warehouse, messages: DataFrame) -> None:
    """Overwrite each batch's quarantine partition with its payload and business rule failures."""
    _, rejected = split_rejects(screen_messages(messages))
    warehouse.replace_partitions(QUARANTINE, rejected, messages)


def consume_to_batch_files(
    warehouse: Warehouse, messages: DataFrame, batch_dir: str
) -> DataFrame:
    """Write offers that pass payload validation as CSV under `batch_dir` and quarantine the rest.

    Returns the written offers with their fields as strings. Image names are computed but images
    are not uploaded, so use `consume_for_load` for files that will be loaded into this warehouse.
    """
    # Business rules are deferred to the load, so mark every accepted message as passing them.
    with_default_verdict = validate_payloads(messages).selectExpr(
        "* EXCEPT (pictures)", "IF(verdict = 'accepted', 'ok', NULL) AS rule_verdict"
    )
    validated = checkpointed(drop_valid_payloads(with_default_verdict))
    accepted, rejected = split_rejects(validated)
    run_concurrently(
        warehouse.spark,
        lambda: write_batch_csv(accepted, batch_dir),
        lambda: warehouse.replace_partitions(QUARANTINE, rejected, validated),
    )
    return accepted


def consume_for_load(
    warehouse: Warehouse,
    image_store: PictureFolder,
    messages: DataFrame,
    batch_dir: str,
    runs: DataFrame | None = None,
) -> None:
    """Run all pre-load ingest steps and write the offers as CSV under `batch_dir`.

    `load_batch_folder` completes the load and only then commits the pending offsets written here.
    It must run before further batches are consumed and within the cleanup grace period for uploads.
    """
    parsed = validate_payloads(messages).selectExpr(
        "*", f"{struct_of(OFFER_FIELDS)} AS as_sent"
    )
    with_verdicts = with_rule_verdict(parsed, "verdict = 'accepted'")
    with scratch_table(drop_valid_payloads(with_verdicts)) as validated:
        offsets = checkpointed(next_offsets(validated))
        with warehouse.lease():
            validate_batch_order(warehouse, offsets)
            IngestPlan(warehouse, validated, runs).store(image_store)
        # CSV records have no offset, so the load relies on row order to keep the latest duplicate.
        accepted = split_rejects(validated)[0].orderBy("batch_id", *FEED_ORDER)
        write_batch_csv(
            accepted.select("batch_id", "as_sent.*", "image_paths"), batch_dir
        )
        write_pending_offsets(offsets, batch_dir)
