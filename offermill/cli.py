"""The jobs as commands, for a scheduler to start."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offermill import plans
from offermill.jobs.bootstrap import import_catalog
from offermill.jobs.consume import consume_for_load
from offermill.jobs.load import load_batch_folder, refresh_image_index
from offermill.jobs.maintenance import run_weekly
from offermill.operators import catalog, conflicts, prices, suppliers
from offermill.operators.messages import encode_messages
from offermill.policy import MAX_PICTURES_PER_OFFER, POLL_INTERVAL, POLL_SIZE, READ_SIZE
from offermill.session import build_session
from offermill.sources.feed import FolderFeed, KafkaFeed
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.snapshot import Snapshot
from offermill.sources.warehouse import (
    DEFAULT_DATABASE,
    MART,
    OFFSETS,
    PICTURE_INDEX,
    Warehouse,
)
from offermill.streaming.activity import IdleAlerts, UploadSessions, VerdictWindows
from offermill.streaming.archive import MessageArchive
from offermill.streaming.ingest import Ingest
from offermill.streaming.picture_watch import ConflictAlerts
from offermill.workspace import checkpointed

FEED_MONITORS = {
    job.name: job
    for job in (
        VerdictWindows,
        UploadSessions,
        IdleAlerts,
        MessageArchive,
        ConflictAlerts,
    )
}
MART_REPORTS = {
    "conflicts": conflicts.shared_image_conflicts,
    "conflict_counts": conflicts.conflict_counts,
    "cheapest_offers": conflicts.cheapest_offers,
    "idle_suppliers": suppliers.idle_suppliers,
    "name_clashes": suppliers.name_clashes,
    "price_outliers": prices.outliers,
    "summary": catalog.summarise_catalog,
}
WEEKLY_COLUMNS = ("supplier_id", "supplier_name", "load_timestamp", "image_paths")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse the arguments and run the command that they name."""
    options = _build_parser().parse_args(arguments)
    options.command(spark or build_session(), options)


def available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of `offermill.plans` by name."""
    found = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module.name.endswith("_sql"):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module.name and not name.startswith("_"):
                    found[name] = function
    return found


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop and create the tables and the idle view, and import a snapshot if one is given."""
    warehouse = _warehouse(spark, options)
    warehouse.create_tables()
    if options.snapshot:
        import_catalog(warehouse, Snapshot(spark, options.snapshot))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take the feed into the mart and the picture folder, resuming where the last run stopped."""
    warehouse = _warehouse(spark, options)
    feed = _create_feed(spark, options)
    job = Ingest(
        warehouse,
        _create_image_store(spark, options),
        max_pictures=options.max_pictures,
    )
    if options.kafka:
        stream = feed.read_stream(options.read_size or POLL_SIZE)
        job.start(stream, options.every).awaitTermination()
    else:
        job.drain(feed.read, options.read_size or READ_SIZE, options.every)


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the pictures of the uncommitted batches, and write their offers as CSV for `load`."""
    warehouse = _warehouse(spark, options)
    messages = FolderFeed(spark, options.feed).read()
    committed = (
        warehouse.partition_values(OFFSETS).selectExpr("max(batch_id)").first()[0]
    )
    if committed is not None:
        messages = messages.filter(messages.batch_id > committed)
    consume_for_load(
        warehouse, _create_image_store(spark, options), messages, options.batch_files
    )


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow the feed with one of the monitors, resuming where its last run stopped."""
    job = FEED_MONITORS[options.monitor](_warehouse(spark, options))
    job.start(
        _create_feed(spark, options).read_stream(), options.every
    ).awaitTermination()
    _write_or_show(job.result(), options)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV batch files into the mart, and commit the offsets `consume` noted."""
    load_batch_folder(_warehouse(spark, options), options.batch_files)


def _reindex(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the picture index from the mart."""
    warehouse = _warehouse(spark, options)
    with warehouse.lease():
        refresh_image_index(warehouse)


def _weekly(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the pictures that can be deleted and write the idle suppliers' message."""
    warehouse = _warehouse(spark, options)
    with warehouse.lease():
        index = checkpointed(warehouse.read(PICTURE_INDEX))
        mart = checkpointed(warehouse.read(MART).select(*WEEKLY_COLUMNS))
    pictures = _create_image_store(spark, options)
    guarded = not options.trust_index
    summary = run_weekly(pictures, index, mart, options.reports, options.now, guarded)
    summary.show()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report on the warehouse's mart."""
    _write_or_show(
        MART_REPORTS[options.report](_warehouse(spark, options).read(MART)), options
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Send a snapshot's offers, with their pictures embedded, to the feed."""
    snapshot = Snapshot(spark, options.snapshot)
    payloads = encode_messages(
        snapshot.table("price_mart"), snapshot.table("image_store")
    )
    _create_feed(spark, options).publish(payloads)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the plans over a snapshot."""
    plan = available_plans()[options.plan]
    if options.now and "now" in inspect.signature(plan).parameters:
        plan = partial(plan, now=options.now)
    _write_or_show(plan(spark, options.snapshot), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _create_image_store(
    spark: SparkSession, options: argparse.Namespace
) -> PictureFolder:
    return PictureFolder(spark, options.pictures, options.shard_digits)


def _create_feed(
    spark: SparkSession, options: argparse.Namespace
) -> FolderFeed | KafkaFeed:
    if options.kafka:
        return KafkaFeed(spark, options.kafka, options.topic)
    return FolderFeed(spark, options.feed, options.topic)


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )
    warehouse.add_argument(
        "--database", default=DEFAULT_DATABASE, help="its name in the catalog"
    )

    pictures = argparse.ArgumentParser(add_help=False)
    pictures.add_argument(
        "--pictures", required=True, help="folder of the picture files"
    )
    pictures.add_argument(
        "--shard-digits", type=int, help="start a store with 16**N subfolders"
    )

    feed = argparse.ArgumentParser(add_help=False)
    transport = feed.add_mutually_exclusive_group(required=True)
    transport.add_argument("--feed", help="folder of feed deliveries")
    transport.add_argument("--kafka", help="Kafka bootstrap servers")
    feed.add_argument("--topic", default="offers")

    polling = argparse.ArgumentParser(add_help=False)
    polling.add_argument(
        "--every", nargs="?", const=POLL_INTERVAL, help="keep reading this often"
    )

    clock = argparse.ArgumentParser(add_help=False)
    clock.add_argument(
        "--now", type=datetime.fromisoformat, help="the clock; UTC without a zone"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="new folder for the whole result as Parquet")

    parser = argparse.ArgumentParser(prog="offermill", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        function: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        purpose = function.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=function)
        return added

    command(_init, warehouse).add_argument(
        "--snapshot", help="snapshot folder to import"
    )

    ingest = command(_ingest, warehouse, pictures, feed, polling)
    ingest.add_argument("--max-pictures", type=int, default=MAX_PICTURES_PER_OFFER)
    ingest.add_argument(
        "--read-size", type=int, help="most messages to take before each commit"
    )

    consume = command(_consume, warehouse, pictures)
    consume.add_argument("--feed", required=True, help="folder of feed deliveries")
    consume.add_argument(
        "batch_files", help="folder for this run's batch_id=N subfolders"
    )

    monitor = command(_monitor, warehouse, feed, polling, output)
    monitor.add_argument("monitor", choices=FEED_MONITORS)

    command(_load, warehouse).add_argument(
        "batch_files", help="folder of batch_id=N subfolders"
    )
    command(_reindex, warehouse)

    weekly = command(_weekly, warehouse, pictures, clock)
    weekly.add_argument(
        "--reports", required=True, help="new folder for this run's reports"
    )
    weekly.add_argument(
        "--trust-index", action="store_true", help="ignore the mart and file ages"
    )

    command(_report, warehouse, output).add_argument("report", choices=MART_REPORTS)
    command(_publish, feed).add_argument("--snapshot", required=True)

    run = command(_run, clock, output)
    run.add_argument(
        "plan", choices=sorted(available_plans()), metavar="PLAN", help="%(choices)s"
    )
    run.add_argument("--snapshot", required=True)
    return parser
