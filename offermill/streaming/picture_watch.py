"""Streaming picture monitors: cross-supplier conflict alerts and reference counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns
from offermill.operators.distribution import AdaptiveLookup, skew_join
from offermill.operators.messages import filter_accepted_messages
from offermill.operators.pictures import get_supplier_images, explode_images
from offermill.operators.price_lists import FILE_ORDER, get_latest_price_lists
from offermill.session import run_concurrently
from offermill.sources.warehouse import MART, Warehouse
from offermill.streaming.changelog import Changelog
from offermill.streaming.job import StreamJob, with_batch_id
from offermill.workspace import checkpointed

_LINK_KEY = ("supplier_id", "image_name")
_ALERT_SCHEMA = """supplier_id BIGINT, image_name STRING, first_batch_id BIGINT,
    n_other_suppliers BIGINT, other_supplier_id BIGINT"""
_LINK_COUNT_SCHEMA = "supplier_id BIGINT, image_name STRING, n_references BIGINT"
_REFCOUNT_SCHEMA = "image_name STRING, n_references BIGINT, n_suppliers BIGINT"


class ConflictAlerts(StreamJob):
    """Emits one alert per supplier and picture that another supplier already references in `mart`.

    If provided, `mart` is aggregated once. Otherwise each micro-batch reads the warehouse's current
    mart. Each alert is written once and updated only if a lower batch ID arrives later.
    """

    name = "conflict_alerts"

    def __init__(self, warehouse: Warehouse, mart: DataFrame | None = None):
        super().__init__(warehouse)
        self.alerts = Changelog(warehouse, self.name, _ALERT_SCHEMA, _LINK_KEY)
        self.shown = None
        if mart is not None:
            self.shown = Changelog(
                warehouse, "shown_pictures", _LINK_COUNT_SCHEMA, _LINK_KEY[::-1]
            )
            self.shown.open_with(get_supplier_images(mart))

    def store(self, batch_df: DataFrame, read_no: int) -> None:
        accepted = filter_accepted_messages(with_batch_id(batch_df, read_no))
        links = explode_images(accepted, "supplier_id", "batch_id")
        incoming_links = AdaptiveLookup(
            links.groupBy(*_LINK_KEY).agg(expr("min(batch_id) AS first_batch_id"))
        )
        alerts = _with_other_suppliers(
            incoming_links.table, checkpointed(self._showing(incoming_links))
        )
        existing_alerts = self.alerts.before(
            read_no, among=incoming_links, on=_LINK_KEY
        ).selectExpr(*_LINK_KEY, "first_batch_id AS raised_in")
        alert_updates = alerts.join(existing_alerts, list(_LINK_KEY), "left").filter(
            "raised_in IS NULL OR first_batch_id < raised_in"
        )
        self.alerts.update(alert_updates, read_no)

    def result(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.current()

    def _showing(self, incoming_links: AdaptiveLookup) -> DataFrame:
        """Return the mart's distinct supplier-picture links for the incoming pictures."""
        if self.shown is not None:
            return self.shown.before(0, among=incoming_links, on=["image_name"]).select(
                *_LINK_KEY
            )
        mart_links = explode_images(self.warehouse.read(MART), "supplier_id")
        return incoming_links.join_to(
            mart_links, ["image_name"], "left_semi"
        ).distinct()


def _with_other_suppliers(
    incoming_links: DataFrame, mart_links: DataFrame
) -> DataFrame:
    """Return incoming links to pictures used by other suppliers, with their count and lowest ID.

    Aggregating each picture to its supplier count and two lowest supplier IDs is enough for any
    incoming link, and avoids a many-to-many join on popular pictures.
    """
    min_supplier_ids = mart_links.groupBy("image_name").agg(
        expr("min(supplier_id) AS lowest")
    )
    picture_stats = (
        skew_join(mart_links, min_supplier_ids, ["image_name"])
        .groupBy("image_name", "lowest")
        .agg(
            *to_columns(
                "count(*) AS n_suppliers",
                "min(nullif(supplier_id, lowest)) AS second_lowest",
            )
        )
    )
    links = incoming_links.join(
        mart_links.selectExpr(*_LINK_KEY, "1 AS n_own"), list(_LINK_KEY), "left"
    )
    return (
        skew_join(links, picture_stats, ["image_name"])
        .selectExpr(
            *incoming_links.columns,
            "n_suppliers - coalesce(n_own, 0) AS n_other_suppliers",
            "IF(supplier_id = lowest, second_lowest, lowest) AS other_supplier_id",
        )
        .filter("n_other_suppliers > 0")
    )


class PictureRefcounts(StreamJob):
    """Maintains a reference-counted picture index from complete, ordered batches of text offers.

    The index is initialized from `mart`. Each micro-batch diffs its suppliers' links and upserts
    counts only for the affected pictures. Resending an unchanged price list writes nothing.
    """

    name = "picture_refcounts"

    def __init__(self, warehouse: Warehouse, mart: DataFrame):
        super().__init__(warehouse)
        is_live = "n_references > 0"
        self.links = Changelog(
            warehouse, "picture_links", _LINK_COUNT_SCHEMA, _LINK_KEY, is_live
        )
        self.index = Changelog(
            warehouse, self.name, _REFCOUNT_SCHEMA, ["image_name"], is_live
        )
        links = get_supplier_images(mart).selectExpr("*", "1L AS n_suppliers")
        run_concurrently(
            self.spark,
            lambda: self.links.open_with(links),
            lambda: self.index.open_with(_sum_refcounts(links)),
        )

    def store(self, batch_df: DataFrame, read_no: int) -> None:
        changed_links = AdaptiveLookup(self._changed_links(batch_df, read_no))
        deltas = changed_links.table.selectExpr(
            "image_name",
            "n_references - n_before AS n_references",
            "bigint(n_references > 0) - bigint(n_before > 0) AS n_suppliers",
        )
        previous_counts = self.index.before(
            read_no, among=changed_links, on=["image_name"]
        )
        run_concurrently(
            self.spark,
            lambda: self.links.update(changed_links.table, read_no),
            lambda: self.index.update(
                _sum_refcounts(previous_counts.unionByName(deltas)), read_no
            ),
        )

    def result(self) -> DataFrame:
        """Return each referenced picture with its `n_references` and `n_suppliers`."""
        return self.index.current()

    def _changed_links(self, batch_df: DataFrame, read_no: int) -> DataFrame:
        """Return the links whose reference count changed, with the previous count as `n_before`."""
        price_lists = get_latest_price_lists(batch_df, None, FILE_ORDER)
        previous_links = self.links.before(
            read_no, among=price_lists.senders, on=["supplier_id"]
        )
        return (
            previous_links.selectExpr(
                *_LINK_KEY, "n_references AS n_before", "0L AS n_after"
            )
            .union(
                explode_images(price_lists.offers, "supplier_id").selectExpr(
                    *_LINK_KEY, "0L", "1L"
                )
            )
            .groupBy(*_LINK_KEY)
            .agg(
                *to_columns("sum(n_before) AS n_before", "sum(n_after) AS n_references")
            )
            .filter("n_references != n_before")
        )


def _sum_refcounts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("image_name").agg(
        *to_columns(
            "sum(n_references) AS n_references", "sum(n_suppliers) AS n_suppliers"
        )
    )
