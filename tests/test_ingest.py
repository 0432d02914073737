"""Test the ingest job's outputs, failure recovery and concurrency with the cleanup job."""

import os
import threading
import time
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from offermill.jobs.consume import consume_for_load
from offermill.jobs.load import load_batch_folder, write_partitions
from offermill.jobs.maintenance import clean_up_during_ingest
from offermill.schemas import MART_COLUMNS, PICTURE_FILES, RUNS
from offermill.session import run_concurrently
from offermill.sources.feed import FolderFeed
from offermill.sources.lease import lease
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.warehouse import (
    BATCH_LOG,
    MART,
    OFFSETS,
    PICTURE_INDEX,
    QUARANTINE,
    Warehouse,
)
from offermill.streaming.ingest import AuditedIngest, Ingest
from tests.builders import (
    NOON,
    batch,
    make_feed_df,
    collect_sorted,
    make_mart_df,
    name_of,
    make_image_names_df,
    make_offer,
    payload,
    uri,
)


def build_payload_with_pictures(supplier_id, item_uid, *contents, **overrides):
    picture_uris = [uri(content) for content in contents]
    return payload(
        supplier_id=supplier_id,
        item_uid=item_uid,
        images_base64=picture_uris,
        **overrides,
    )


# The malformed payloads are synthetic.
BATCHES = [
    batch(
        1,
        build_payload_with_pictures(1, "a", b"a"),
        build_payload_with_pictures(1, "b", b"b"),
        build_payload_with_pictures(5, "e", b"stale", title="no"),
        b"\xff",
    ),
    batch(
        2,
        build_payload_with_pictures(1, "b", b"b", b"c"),
        build_payload_with_pictures(2, "x", title="no"),
        build_payload_with_pictures(3, "x", b"z", price="?"),
    ),
    batch(3, b"[]"),
]


def create_job(spark, job_class=Ingest):
    warehouse = Warehouse.fresh(spark)
    existing_offers = [
        make_offer(2, "old", [name_of(b"2")]),
        make_offer(3, "kept", [name_of(b"3")]),
    ]
    write_partitions(warehouse, make_mart_df(spark, existing_offers))
    warehouse.overwrite(
        PICTURE_INDEX, make_image_names_df(spark, [name_of(b"2"), name_of(b"stale")])
    )
    runs_df = spark.createDataFrame(
        [(n, NOON + timedelta(days=n)) for n in (1, 2, 3)], RUNS
    )
    return job_class(warehouse, PictureFolder.create(spark), runs_df)


def get_job_state(job):
    read = job.warehouse.read
    return {
        "mart": collect_sorted(read(MART), *MART_COLUMNS),
        "partitions": collect_sorted(job.warehouse.partition_values(MART)),
        "index": collect_sorted(read(PICTURE_INDEX)),
        "files": collect_sorted(job.pictures.list_images(), "image_name"),
        "rejects": collect_sorted(
            read(QUARANTINE), "offset_no", "gate", "reject_reason"
        ),
        "log": collect_sorted(
            read(BATCH_LOG).selectExpr("batch_id", "* EXCEPT (batch_id)")
        ),
        "offsets": collect_sorted(read(OFFSETS), "batch_id", "next_offset"),
    }


def get_picture_name_rows(*contents):
    return sorted((name_of(content),) for content in contents)


@pytest.fixture(scope="module")
def everything(spark):
    return make_feed_df(
        spark, [message for messages in BATCHES for message in messages]
    )


@pytest.fixture(scope="module")
def clean_run(spark, everything):
    job = create_job(spark)
    job.store(everything, 0)
    return get_job_state(job)


def test_ingest_produces_expected_state(clean_run):
    assert [(row[0], row[2], row[8]) for row in clean_run["mart"]] == [
        (1, "b", NOON + timedelta(days=2, hours=3)),
        (3, "kept", NOON),
    ]
    assert clean_run["partitions"] == [(1,), (2,), (3,), (5,)]
    assert clean_run["index"] == get_picture_name_rows(b"b", b"c", b"3")
    assert clean_run["files"] == get_picture_name_rows(b"a", b"b", b"c")
    assert clean_run["rejects"] == [
        (102, 2, "short_title"),
        (103, 1, "bad_json"),
        (201, 2, "short_title"),
        (202, 1, "bad_price"),
        (300, 1, "bad_json"),
    ]
    assert clean_run["log"] == [
        (1, 4, 3, 2, 2, 2, "load"),
        (2, 3, 2, 2, 0, 1, "load"),
        (3, 1, 0, 0, 0, 0, "commit_only"),
    ]
    assert clean_run["offsets"] == [(1, 104), (2, 203), (3, 301)]


def test_stream_recovers_from_failure_before_commit(
    spark, clean_run, tmp_path, monkeypatch
):
    job = create_job(spark)
    feed = FolderFeed(spark, str(tmp_path))
    read_numbers = []
    original_store = Ingest.store

    def store_and_fail_once(self, df, read_no):
        original_store(self, df, read_no)
        read_numbers.append(read_no)
        if read_numbers == [0, 1]:
            raise InterruptedError

    monkeypatch.setattr(Ingest, "store", store_and_fail_once)
    feed.deliver(make_feed_df(spark, BATCHES[0]))
    job.catch_up(feed.read_stream())
    feed.deliver(make_feed_df(spark, BATCHES[1]))
    with pytest.raises(StreamingQueryException):
        job.catch_up(feed.read_stream())
    feed.deliver(make_feed_df(spark, BATCHES[2]))
    # Use a different database name to simulate a new process with an empty catalog.
    reopened_warehouse = Warehouse(
        spark, job.warehouse.location, f"{job.warehouse.database}_again"
    )
    job = Ingest(
        reopened_warehouse, PictureFolder(spark, job.pictures.location), job.runs
    )
    for _ in range(2):
        job.catch_up(feed.read_stream())
    assert read_numbers == [0, 1, 1, 2]
    assert get_job_state(job) == clean_run


def test_rejects_late_and_split_batches(spark):
    job = create_job(spark)
    job.store(make_feed_df(spark, BATCHES[1][:2]), 0)
    state_before = get_job_state(job)
    for messages in (BATCHES[0], BATCHES[1][2:]):
        with pytest.raises(ValueError, match="came after batch 2"):
            job.store(make_feed_df(spark, messages), 1)
    assert get_job_state(job) == state_before


@pytest.mark.parametrize(
    "table", [QUARANTINE, BATCH_LOG, MART, PICTURE_INDEX], ids=lambda table: table.name
)
def test_retry_recovers_from_failure_after_any_write(
    spark, everything, clean_run, monkeypatch, table
):
    job = create_job(spark)
    original_overwrite = job.warehouse.overwrite

    def fail_after_write(target_table, df):
        original_overwrite(target_table, df)
        if target_table == table:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job.warehouse, "overwrite", fail_after_write)
        job.store(everything, 0)
    assert job.warehouse.read(OFFSETS).isEmpty()
    job.store(everything, 0)
    assert get_job_state(job) == clean_run


def test_retry_completes_partial_offset_commit(
    spark, everything, clean_run, monkeypatch
):
    job = create_job(spark)
    original_commit = job.commit
    with monkeypatch.context() as patch:
        patch.setattr(
            job,
            "commit",
            lambda offsets_df: original_commit(offsets_df.filter("batch_id = 2")),
        )
        job.store(everything, 0)
    job.store(everything, 0)
    assert get_job_state(job) == clean_run


def test_empty_and_malformed_batches_leave_mart_unchanged(spark):
    job = create_job(spark)
    state_before = get_job_state(job)
    job.store(make_feed_df(spark, []), 0)
    assert get_job_state(job) == state_before
    job.store(make_feed_df(spark, BATCHES[2]), 1)
    state_after = get_job_state(job)
    assert (state_after["mart"], state_after["index"]) == (
        state_before["mart"],
        state_before["index"],
    )
    assert state_after["offsets"] == [(3, 301)]


def test_messages_without_a_batch_id_form_one_batch(spark):
    job = create_job(spark)
    job.store(
        make_feed_df(
            spark, batch(7, build_payload_with_pictures(2, "new", b"n", b"stale"))
        ).drop("batch_id"),
        1,
    )
    state = get_job_state(job)
    assert state["index"] == get_picture_name_rows(b"3", b"stale", b"n")
    assert state["offsets"] == [(1, 701)]


def test_draining_backlog_in_micro_batches_matches_single_read(spark, tmp_path):
    # Picture "a" is removed and re-added, a stale indexed picture arrives late, and run 2 is empty.
    feed = FolderFeed(spark, str(tmp_path / "a feed"))
    oversized_batch = batch(3, *[build_payload_with_pictures(1, "b", b"b")] * 3)
    feed.deliver(
        make_feed_df(
            spark, batch(1, build_payload_with_pictures(1, "a", b"a")) + oversized_batch
        )
    )
    feed.deliver(
        make_feed_df(
            spark,
            batch(4, build_payload_with_pictures(1, "a", b"a", b"stale"))
            + batch(5, b""),
        )
    )
    single_read_job = create_job(spark)
    micro_batch_job = create_job(spark, AuditedIngest)
    single_read_job.drain(feed.read)
    assert collect_sorted(micro_batch_job.drain(feed.read, max_rows=2)) == [
        (1, 1, 1, 1, 3, 3, 2, 1, True),
        (2, 3, 3, 3, 3, 3, 1, 1, True),
        (3, 4, 5, 2, 3, 4, 2, 1, True),
    ]
    state = get_job_state(micro_batch_job)
    assert state == get_job_state(single_read_job)
    assert state["files"] == get_picture_name_rows(b"a", b"b", b"stale")
    assert [row[-2:] for row in state["log"]] == [
        (1, "load"),
        (0, "skip"),
        (1, "load"),
        (2, "load"),
        (0, "commit_only"),
    ]
    feed.deliver(make_feed_df(spark, batch(2, build_payload_with_pictures(1, "late"))))
    with pytest.raises(ValueError, match="after batch 5"):
        micro_batch_job.drain(feed.read)


def test_later_batches_skip_unaffected_partitions_and_unchanged_index(spark):
    job = create_job(spark)
    job.store(
        make_feed_df(spark, batch(1, build_payload_with_pictures(1, "a", b"a", b"3"))),
        0,
    )
    index_files = job.warehouse.read(PICTURE_INDEX).inputFiles()
    for file in Path(urlsplit(job.warehouse.location).path).glob(
        "mart/supplier_id=3/*.parquet"
    ):
        file.write_bytes(
            b"made-up damage, which any read of this partition would run into"
        )
    job.store(
        make_feed_df(spark, batch(2, build_payload_with_pictures(1, "b", b"a"))), 1
    )
    index_df = job.warehouse.read(PICTURE_INDEX)
    assert (collect_sorted(index_df), index_df.inputFiles()) == (
        get_picture_name_rows(b"2", b"3", b"a"),
        index_files,
    )


def test_separate_consume_and_load_jobs_match_ingest(
    spark, everything, clean_run, tmp_path
):
    job = create_job(spark)
    for _ in range(2):
        consume_for_load(
            job.warehouse, job.pictures, everything, str(tmp_path), job.runs
        )
    assert job.warehouse.read(OFFSETS).isEmpty()
    load_batch_folder(job.warehouse, str(tmp_path), job.runs)
    assert get_job_state(job) == clean_run


def test_lease_is_exclusive_and_expires_when_stale(spark, tmp_path):
    (tmp_path / "holding-0-dead").touch()
    os.utime(tmp_path / "holding-0-dead", (0, 0))
    events = []

    def run_with_lease():
        for _ in range(2):
            with lease(spark, str(tmp_path)):
                events.append("in")
                time.sleep(0.1)
                events.append("out")

    run_concurrently(spark, run_with_lease, run_with_lease, run_with_lease)
    assert events == ["in", "out"] * 6


def test_cleanup_waits_for_load_that_reuses_orphaned_file(spark, monkeypatch):
    job = create_job(spark)
    old_mtime = datetime(2020, 1, 1)
    files = [
        (name_of(content), content, old_mtime)
        for content in (b"revived", b"junk", b"3")
    ]
    job.pictures.write_images(
        spark.createDataFrame(files, PICTURE_FILES), "modified_at"
    )
    old_listing_df = job.pictures.list_images()
    original_write_images = job.pictures.write_images
    # Use a different database name to simulate another process that shares only the directories.
    cleanup_warehouse = Warehouse(
        spark, job.warehouse.location, f"{job.warehouse.database}_cleanup"
    )
    cleanup_thread = threading.Thread(
        target=clean_up_during_ingest, args=(job.pictures, cleanup_warehouse)
    )

    def write_and_start_cleanup(images_df):
        original_write_images(images_df)
        cleanup_thread.start()
        cleanup_thread.join(timeout=5)

    with monkeypatch.context() as patch:
        patch.setattr(job.pictures, "list_images", lambda: old_listing_df)
        patch.setattr(job.pictures, "write_images", write_and_start_cleanup)
        job.store(make_feed_df(spark, batch(1, build_payload_with_pictures(2, "b"))), 0)
        job.store(
            make_feed_df(
                spark, batch(2, build_payload_with_pictures(1, "a", b"revived"))
            ),
            1,
        )
        job.store(make_feed_df(spark, batch(3, build_payload_with_pictures(2, "c"))), 2)
        cleanup_thread.join()
    assert get_job_state(job)["files"] == get_picture_name_rows(b"revived", b"3")


def test_cleanup_retains_indexed_files_that_ingest_would_not_reupload(spark):
    job = create_job(spark)
    files = [
        (name_of(content), content, datetime(2020, 1, 1))
        for content in (b"stale", b"junk")
    ]
    job.pictures.write_images(
        spark.createDataFrame(files, PICTURE_FILES), "modified_at"
    )
    clean_up_during_ingest(job.pictures, job.warehouse)
    assert collect_sorted(
        job.pictures.list_images(), "image_name"
    ) == get_picture_name_rows(b"stale")
