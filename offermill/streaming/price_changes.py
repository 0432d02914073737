"""Emit price change events for items whose price differs from the last known price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.operators.distribution import AdaptiveLookup
from offermill.operators.price_lists import ITEM_BATCH_WINDOW
from offermill.operators.prices import get_min_batch_prices
from offermill.schemas import ITEM_KEY
from offermill.session import run_concurrently
from offermill.sources.warehouse import Table, Warehouse
from offermill.streaming.changelog import Changelog
from offermill.streaming.job import StreamJob
from offermill.workspace import checkpointed

PRICE_EVENTS = Table(
    "price_events",
    """supplier_id BIGINT, item_uid STRING, batch_id BIGINT,
    old_price DECIMAL(15,2), new_price DECIMAL(15,2), read_no BIGINT""",
    "read_no",
)


class PriceChanges(StreamJob):
    """Detect price changes in complete, ordered batches of text offers, seeded from `mart`."""

    name = "price_changes"

    def __init__(self, warehouse: Warehouse, mart: DataFrame):
        super().__init__(warehouse)
        schema = "supplier_id BIGINT, item_uid STRING, price DECIMAL(15,2)"
        self.last_prices = Changelog(warehouse, "last_prices", schema, ITEM_KEY)
        self.last_prices.open_with(
            mart.groupBy(*ITEM_KEY).agg(expr("min(price) AS price"))
        )

    def store(self, rows: DataFrame, read_no: int) -> None:
        incoming_prices = AdaptiveLookup(get_min_batch_prices(rows))
        previous_prices = self.last_prices.before(
            read_no, among=incoming_prices, on=ITEM_KEY
        )
        # Previous prices have a null batch_id, so they sort before the item's incoming prices.
        price_changes = checkpointed(
            incoming_prices.table.unionByName(previous_prices, allowMissingColumns=True)
            .selectExpr(
                *ITEM_KEY,
                "batch_id",
                f"lag(price) OVER {ITEM_BATCH_WINDOW} AS old_price",
                "price AS new_price",
            )
            .filter("batch_id IS NOT NULL AND old_price IS DISTINCT FROM new_price")
        )
        latest = price_changes.groupBy(*ITEM_KEY).agg(
            expr("max_by(new_price, batch_id) AS price")
        )
        run_concurrently(
            self.spark,
            lambda: self.append(
                PRICE_EVENTS, price_changes.filter("old_price IS NOT NULL"), read_no
            ),
            lambda: self.last_prices.update(latest, read_no),
        )

    def result(self) -> DataFrame:
        """Return all events so far, with item key, batch id, old price and new price."""
        return self.warehouse.read(PRICE_EVENTS).drop("read_no")
