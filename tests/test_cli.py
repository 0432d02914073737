"""Tests for the CLI commands, run in the order a deployment would use them."""

from offermill.cli import main
from offermill.sources.warehouse import MART, OFFSETS, Warehouse
from tests.builders import NOON, collect_sorted, name_of, make_offer
from tests.snapshots import write_snapshot


def test_publish_ingest_load_and_weekly_report(spark, tmp_path):
    image = {"image_name": name_of(b"a"), "content": b"a", "modified_at": NOON}
    offers = [make_offer(1, "a", [name_of(b"a")]), make_offer(2, "b")]
    snapshot_args = [
        "--snapshot",
        write_snapshot(tmp_path, price_mart=offers, image_store=[image]),
    ]
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "from_command_line",
    ]
    image_args = ["--pictures", str(tmp_path / "pictures")]
    feed_args = ["--feed", str(tmp_path / "feed")]
    (tmp_path / "csv" / "batch_id=9").mkdir(parents=True)
    (tmp_path / "csv" / "batch_id=9" / "list.csv").write_text(
        "1,Acme,c,Lamp,5,1,1,,{}\n"
    )

    main(["init", *warehouse_args], spark)
    main(["publish", *snapshot_args, *feed_args], spark)
    main(["ingest", *warehouse_args, *image_args, *feed_args], spark)
    main(["publish", *snapshot_args, *feed_args], spark)
    main(
        ["consume", *warehouse_args, *image_args, *feed_args, str(tmp_path / "csv")],
        spark,
    )
    main(["load", *warehouse_args, str(tmp_path / "csv")], spark)
    main(["reindex", *warehouse_args], spark)
    report_args = ["--reports", str(tmp_path / "reports")]
    main(["weekly", *warehouse_args, *image_args, *report_args, "--trust-index"], spark)

    warehouse = Warehouse(spark, warehouse_args[1], warehouse_args[3])
    assert collect_sorted(warehouse.read(MART), "supplier_id", "item_uid") == [
        (1, "c"),
        (2, "b"),
    ]
    assert collect_sorted(warehouse.partition_values(OFFSETS)) == [(1,), (2,)]
    for command, n_rows in (
        (["report", "summary"], 7),
        (["monitor", "upload_sessions", *feed_args], 2),
    ):
        output_path = str(tmp_path / command[0])
        main([*command, *warehouse_args, "--output", output_path], spark)
        assert spark.read.parquet(output_path).count() == n_rows
    (image_path,) = (tmp_path / "pictures").glob(f"??/{name_of(b'a')}")
    assert collect_sorted(spark.read.text(str(tmp_path / "reports" / "deletable"))) == [
        (str(image_path),)
    ]
    assert image_path.read_bytes() == b"a"


def test_runs_plan_by_name(spark, tmp_path):
    snapshot_path = write_snapshot(
        tmp_path, price_mart=[make_offer(1, "a", ["p", "p"])]
    )
    output_path = str(tmp_path / "output")
    main(
        ["run", "picture_counts", "--snapshot", snapshot_path, "--output", output_path],
        spark,
    )
    assert collect_sorted(spark.read.parquet(output_path)) == [(2, 1, 0)]
