"""Tests for PictureFolder, image cleanup and the weekly maintenance job."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark import TaskContext

from offermill import workspace
from offermill.jobs import maintenance
from offermill.schemas import PICTURE_FILES
from offermill.sources.filesystem import MountedFileStore, FileStore
from offermill.sources.picture_folder import SHARD_DIGITS, PictureFolder
from tests.builders import (
    NOON,
    collect_sorted,
    make_mart_df,
    make_image_names_df,
    make_offer,
)

TICK = timedelta(microseconds=1)
YESTERDAY = NOON - timedelta(days=1)
FILES = [
    (".hidden", b"", YESTERDAY - TICK),
    ("_fresh", b"1", YESTERDAY),
    ("live.png", b"22", datetime(2025, 3, 9, 2, 30)),
    ("копия 1.gz", b"333", YESTERDAY - TICK),
]


def create_populated_folder(spark, shard_digits=SHARD_DIGITS):
    folder = PictureFolder.create(spark, shard_digits)
    folder.write_images(spark.createDataFrame(FILES, PICTURE_FILES), "modified_at")
    return folder


def read_folder_contents(folder):
    paths = Path(folder.location).glob("*/*")
    return {path.name: path.read_bytes() for path in paths if path.is_file()}


def report(report_dir):
    return "".join(
        path.read_text() for path in sorted(Path(report_dir).glob("part-*"))
    ).splitlines()


@pytest.mark.parametrize("shard_digits", [0, 1])
def test_list_images_returns_written_files(spark, shard_digits):
    folder = create_populated_folder(spark, shard_digits)
    (Path(folder.location) / "subfolder").mkdir()
    (Path(folder.location) / "subfolder" / "inner.png").touch()
    files_df = folder.list_images()
    assert collect_sorted(files_df) == [
        (name, len(content), mtime) for name, content, mtime in FILES
    ]
    assert all(Path(path).is_file() for (path,) in folder.paths(files_df).collect())


def test_shard_layout_is_persisted_and_external_folders_default_to_flat(
    spark, tmp_path
):
    location = create_populated_folder(spark, shard_digits=1).location
    assert PictureFolder(spark, location).list_images().count() == len(FILES)
    with pytest.raises(ValueError, match="shard_digits=1"):
        PictureFolder(spark, location, shard_digits=3)
    (tmp_path / "a.png").touch()
    assert collect_sorted(
        PictureFolder(spark, str(tmp_path)).list_images(), "image_name"
    ) == [("a.png",)]


def test_path_resolution_matches_spark(spark, tmp_path, monkeypatch):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.store.link./media", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://store")
    try:
        for location in ("/media/products", "viewfs:/media/products"):
            assert (
                PictureFolder(spark, location).location
                == "viewfs://store/media/products"
            )
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
    monkeypatch.setattr(workspace, "is_local", lambda session: False)
    with pytest.raises(ValueError, match="on a local disk"):
        PictureFolder(spark, str(tmp_path))
    assert PictureFolder(spark, tmp_path.as_uri()).location == str(tmp_path)


@pytest.mark.parametrize("access", [MountedFileStore, FileStore])
def test_file_operations_are_idempotent(tmp_path, access):
    store = access(str(tmp_path / "pictures")).make_folder()
    (tmp_path / "pictures" / "a.gz").write_bytes(b"left by a failed attempt")
    assert store.each(store.write, ["a.gz", "b"], [b"a", b""]) == [1, 0]
    assert sorted(store.complete(*entry)[:2] for entry in store.scan(0)) == [
        ("a.gz", 1),
        ("b", 0),
    ]
    assert store.checksum("a.gz") == "0cc175b9c0f1b6a831c399e269772661"
    assert store.remove("a.gz") and store.remove("a.gz")
    assert store.checksum("a.gz") is None


@pytest.mark.parametrize("name", ["", "..", "../outside", "a/b"])
def test_rejects_path_traversal_and_invalid_file_names(tmp_path, name):
    (tmp_path / "outside").touch()
    store = MountedFileStore(str(tmp_path / "pictures")).make_folder()
    with pytest.raises(ValueError, match="not a file name"):
        store.write(name, b"x")
    assert not store.remove(name)
    assert (tmp_path / "outside").exists()


def test_cannot_take_ownership_of_existing_folder(tmp_path):
    (tmp_path / "a").touch()
    store = MountedFileStore(str(tmp_path))
    with pytest.raises(FileExistsError):
        store.make_folder()
    with pytest.raises(PermissionError):
        store.remove("a")
    assert (tmp_path / "a").exists()


def test_task_retries_are_idempotent(spark, monkeypatch):
    def apply_then_fail_first_attempt(_, action, *iterables):
        results = list(map(action, *iterables))
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of the executor")
        return results

    monkeypatch.setattr(MountedFileStore, "each", apply_then_fail_first_attempt)
    folder = create_populated_folder(spark)
    outcomes_df = maintenance.clean_up_images(
        folder, make_image_names_df(spark, ["live.png"])
    )
    assert collect_sorted(outcomes_df, "outcome") == [("deleted",)] * 3 + [("kept",)]
    assert read_folder_contents(folder) == {"live.png": b"22"}


def test_failed_delete_does_not_block_other_deletes(spark):
    folder = create_populated_folder(spark, shard_digits=0)
    (Path(folder.location) / "stuck").mkdir()
    outcomes_df = folder.delete_images(
        make_image_names_df(spark, ["stuck", "_fresh", ".hidden"])
    )
    assert collect_sorted(outcomes_df) == [
        (".hidden", "deleted"),
        ("_fresh", "deleted"),
        ("stuck", "failed"),
    ]


def test_cleanup_by_index_compares_names_exactly(spark):
    folder = create_populated_folder(spark)
    index_df = make_image_names_df(spark, ["live.png", "old/_fresh", ".HIDDEN", None])
    maintenance.clean_up_images(folder, index_df)
    assert read_folder_contents(folder) == {"live.png": b"22"}
    assert collect_sorted(maintenance.clean_up_images(folder, index_df), "outcome") == [
        ("kept",)
    ]


def test_guarded_cleanup_retains_referenced_and_recent_files(spark):
    folder = create_populated_folder(spark)
    outcomes_df = maintenance.clean_up_images_guarded(
        folder, make_mart_df(spark, [make_offer(1, "a", [None])]), NOON
    )
    assert collect_sorted(outcomes_df, "outcome") == [("spared",)] * 4
    upload_times_df = spark.createDataFrame([(".hidden", None, NOON)], PICTURE_FILES)
    mart_df = make_mart_df(spark, [make_offer(1, "a", ["live.png"])])
    maintenance.clean_up_images_guarded(
        folder, mart_df, NOON, upload_times=upload_times_df
    )
    assert read_folder_contents(folder).keys() == {".hidden", "_fresh", "live.png"}


def test_guarded_weekly_job_handles_stale_index(spark, tmp_path):
    folder = create_populated_folder(spark)
    index_df = make_image_names_df(spark, ["old/.hidden"])
    mart_df = make_mart_df(spark, [make_offer(1, "a", ["live.png"])])
    summary_df = maintenance.run_weekly(
        folder, index_df, mart_df, str(tmp_path), NOON, guarded=True
    )
    assert collect_sorted(summary_df, "n_files", "n_deleted", "bytes_freed") == [
        (4, 1, 3)
    ]
    assert read_folder_contents(folder).keys() == {".hidden", "_fresh", "live.png"}


def test_cleanup_of_external_folder_is_report_only(spark, tmp_path):
    folder = PictureFolder(spark, create_populated_folder(spark).location)
    index_df = make_image_names_df(spark, ["live.png", ".hidden", "копия 1.gz"])
    summary_df = maintenance.run_weekly(
        folder, index_df, make_mart_df(spark, []), str(tmp_path), NOON
    )
    assert collect_sorted(summary_df) == [(4, 0, 0, 0, 1, 1, 0)]
    assert report(tmp_path / "deletable") == [
        *map(str, Path(folder.location).glob("*/_fresh"))
    ]
    assert report(tmp_path / "idle_suppliers") == ["No idle suppliers"]
    with pytest.raises(PermissionError):
        folder.delete_images(index_df)
    assert len(read_folder_contents(folder)) == len(FILES)


def test_idle_report_is_written_even_if_the_cleanup_fails(spark, tmp_path):
    offers = [
        make_offer(10, supplier_name="A<b>&Co", load_timestamp=NOON - TICK),
        make_offer(2, load_timestamp=NOON - 2 * TICK),
        make_offer(1, load_timestamp=NOON),
    ]
    one_week_later = (NOON + timedelta(days=7)).replace(
        tzinfo=timezone(timedelta(hours=3))
    )
    missing_folder = PictureFolder(spark, str(tmp_path / "missing"))
    mart_df = make_mart_df(spark, offers)
    with pytest.raises(FileNotFoundError):
        maintenance.run_weekly(
            missing_folder,
            make_image_names_df(spark, []),
            mart_df,
            str(tmp_path),
            one_week_later,
        )
    assert report(tmp_path / "idle_suppliers") == [
        "ID: 2 (Acme). Last load: 2026-03-09 11:59:59<br>"
        "ID: 10 (A&lt;b&gt;&amp;Co). Last load: 2026-03-09 11:59:59"
    ]
