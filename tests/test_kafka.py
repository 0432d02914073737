"""Test Kafka ingestion with a fake connector that stores a single partition in a text file."""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from offermill.session import register_pickle_by_value
from offermill.sources.feed import KafkaFeed
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.warehouse import OFFSETS
from offermill.streaming.ingest import Ingest
from tests.builders import collect_sorted, payload

register_pickle_by_value(__name__)


class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.name = options["subscribe"]
        self.log = Path(options["kafka.bootstrap.servers"], self.name)
        self.poll_size = int(options["maxOffsetsPerTrigger"])

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        n_messages = len(self.log.read_bytes().splitlines())
        end = {"offset": min(start["offset"] + self.poll_size, n_messages)}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        values = self.log.read_bytes().splitlines()
        now = datetime.now(UTC)
        offsets = range(start["offset"], end["offset"])
        return iter([(values[offset], self.name, 0, offset, now) for offset in offsets])


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, options):
        self.log = Path(options["kafka.bootstrap.servers"], options["topic"])

    def write(self, records):
        with self.log.open("ab") as file:
            file.writelines(record.value + b"\n" for record in records)
        return WriterCommitMessage()


class FakeKafkaDataSource(DataSource):
    @classmethod
    def name(cls):
        return "kafka_stand_in"

    def schema(self):
        return "value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"

    def simpleStreamReader(self, schema):
        return FakeKafkaStreamReader(self.options)

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(self.options)


def test_each_kafka_poll_produces_one_batch(spark, warehouse, tmp_path):
    spark.dataSource.register(FakeKafkaDataSource)
    feed = KafkaFeed(
        spark, str(tmp_path), "offers", connector=FakeKafkaDataSource.name()
    )
    offer_keys = [(1, "a"), (2, "b"), (1, "c")]
    payload_rows = [
        (payload(supplier_id=supplier_id, item_uid=item_uid),)
        for supplier_id, item_uid in offer_keys
    ]
    feed.publish(spark.createDataFrame(payload_rows, "payload BINARY").coalesce(1))
    job = Ingest(warehouse, PictureFolder.create(spark))
    query = job.start(feed.read_stream(max_messages=2), every="50 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(warehouse.read(OFFSETS), "batch_id", "next_offset") == [
        (0, 2),
        (1, 3),
    ]
    assert collect_sorted(job.result(), "supplier_id", "item_uid") == [
        (1, "c"),
        (2, "b"),
    ]
