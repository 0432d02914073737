"""Tests for the skew-handling operators and their expected physical plans."""

import itertools
import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest

from offermill.cli import available_plans
from offermill.operators.conflicts import conflict_counts, shared_image_conflicts
from offermill.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    AdaptiveLookup,
    with_row_number,
    repeat_rows,
    skew_join,
    tiled_pair_join,
)
from offermill.operators.messages import filter_accepted_messages
from offermill.operators.pictures import dedupe_batch_images, new_images, explode_images
from offermill.sources.snapshot import Snapshot
from offermill.workspace import get_shared_folder
from tests.builders import bag, collect_sorted, make_mart_df, make_offer
from tests.snapshots import create_duckdb_connection
from tests.test_plans_against_sql import normalize_rows, get_sql_statement

# Lower the thresholds so that Spark plans a few thousand rows like a large table.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_skew_join_to_aggregate_splits_skewed_partition(spark, configure, plan_of):
    configure(LARGE_DATA_CONF)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    texts_df = df.selectExpr("key", "md5(string(id)) AS text")
    counts_df = df.groupBy("key").count()
    baseline_df, skew_join_df = (
        joined_df.groupBy("key").agg({"count": "sum", "text": "max"})
        for joined_df in (
            texts_df.join(counts_df, "key"),
            skew_join(texts_df, counts_df, ["key"]),
        )
    )
    assert "skew=true" not in plan_of(baseline_df)
    assert "skew=true" in plan_of(skew_join_df)
    assert bag(skew_join_df) == bag(baseline_df)


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, plan_of):
    configure(LARGE_DATA_CONF | {BROADCAST_LIMIT_SETTING: "1000"})
    for length, join_strategy in ((1, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
        joined_df = AdaptiveLookup(lookup_df).join_to(spark.range(20), ["id"])
        assert join_strategy in plan_of(joined_df)
        assert joined_df.count() == 10


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure, plan_of):
    configure(LARGE_DATA_CONF)
    df = spark.range(5000).selectExpr("IF(id % 3 = 0, 5, hash(id) % 10) AS key", "id")
    numbered_df = with_row_number(df, ["key", "id"])
    assert [tuple(row) for row in numbered_df.collect()] == [
        (n, *row) for n, row in enumerate(collect_sorted(df), 1)
    ]
    assert numbered_df.rdd.getNumPartitions() > 4
    assert "SinglePartition" not in plan_of(numbered_df)


def test_repeat_rows_produces_exact_counts(spark):
    counts_df = spark.createDataFrame(
        [(n,) for n in (1, 4096, 4097, 10_000)], "n BIGINT"
    )
    assert bag(repeat_rows(counts_df, "n")) == {(n,): n for (n,) in counts_df.collect()}


def test_tiled_pair_join_distributes_hot_key_across_tasks(spark):
    df = spark.createDataFrame(
        [("hot", 300, n) for n in range(300)], ["key", "size", "id"]
    )
    pairs_df = tiled_pair_join(df, df, "key", "size", "size", tile_rows=20)
    actual = pairs_df.selectExpr("a_id", "b_id", "spark_partition_id()").collect()
    assert sorted(row[:2] for row in actual) == list(
        itertools.product(range(300), repeat=2)
    )
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 4


def test_tiling_preserves_all_conflict_pairs(spark):
    choice = random.Random(1).choice
    offers = [
        make_offer(
            choice([1, 2]),
            choice("ab"),
            [choice("pq"), choice(["p", None])],
            title=choice("xy"),
        )
        for _ in range(60)
    ]
    offers += [make_offer(3, "c", ["r"], title=title) for title in "xxy"] + [
        make_offer(4, "d", None)
    ]
    image_refs = [
        (name, row["supplier_id"], row["item_uid"], row["title"])
        for row in offers
        for name in filter(None, row["image_paths"] or [])
    ]
    expected = Counter(
        a + b[1:]
        for a in image_refs
        for b in image_refs
        if a[0] == b[0] and a[1:3] != b[1:3]
    )
    mart_df = make_mart_df(spark, offers)
    columns = [
        f"{side}_{name}"
        for side in "ab"
        for name in ("supplier_id", "item_uid", "title")
    ]
    assert (
        bag(shared_image_conflicts(mart_df, tile_rows=2), "image", *columns) == expected
    )
    assert (
        sum(row.n_pairs for row in conflict_counts(mart_df).collect())
        == expected.total()
    )


@pytest.mark.parametrize("title", ["'copy'", "string(id)"])
def test_heavily_duplicated_offer_is_not_self_joined(spark, title):
    # Self-joining the duplicates would require 90 billion comparisons.
    n_duplicates = 300_000
    mart_df = spark.range(n_duplicates + 1).selectExpr(
        "sign(id) AS supplier_id",
        "'item' AS item_uid",
        f"{title} AS title",
        "1 AS price",
        "1 AS category_id",
        "array('picture') AS image_paths",
    )
    pairs_df = shared_image_conflicts(mart_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [size for _, size in pairs_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 2 * n_duplicates
    assert max(partition_sizes) < n_duplicates / 2


@pytest.mark.parametrize(
    "name",
    [
        "catalog_ingest_restart",
        "idle_supplier_impact",
        "item_price_history",
        "list_batch_rows_by_supplier",
        "price_outliers",
        "product_groups_by_picture",
        "publish_offers",
        "stream_picture_refcounts",
        "supplier_centrality",
        "supplier_networks",
    ],
)
def test_plans_match_reference_sql_with_broadcast_disabled(
    spark, snapshots, configure, name
):
    configure(LARGE_DATA_CONF)
    plan = available_plans()[name]
    folder = snapshots["awkward"]
    with create_duckdb_connection(folder) as connection:
        expected = connection.sql(get_sql_statement(plan)).fetchall()
    assert normalize_rows(plan(spark, folder).collect()) == normalize_rows(expected)


@pytest.mark.parametrize(
    "name", ["ingest_funnel", "split_price_lists", "supplier_quality_scorecard"]
)
def test_filters_do_not_reparse_payloads(spark, snapshots, configure, plan_of, name):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    plan = plan_of(available_plans()[name](spark, snapshots["small"]))
    assert has_single_decode_pass(plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def has_single_decode_pass(plan):
    # A single decode pass has two unbase64 branches: one for plain Base64 and a fallback.
    return [
        plan.count(expr) for expr in ("from_json(ArrayType", "unbase64", "md5")
    ] == [1, 2, 1]


def test_image_extraction_decodes_once(spark, snapshots, configure, plan_of):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    accepted_df = filter_accepted_messages(
        Snapshot(spark, snapshots["small"]).messages()
    )
    assert has_single_decode_pass(plan_of(dedupe_batch_images(accepted_df)))
    assert has_single_decode_pass(
        plan_of(explode_images(accepted_df, "supplier_id", "batch_id"))
    )


def test_indexed_images_are_filtered_out_before_content_aggregation(
    spark, snapshots, configure, plan_of
):
    configure(LARGE_DATA_CONF)
    snapshot = Snapshot(spark, snapshots["small"])
    accepted_df = filter_accepted_messages(snapshot.messages())
    plan = plan_of(new_images(accepted_df, snapshot.table("image_index")))
    assert plan.rindex("first(content") < plan.index("LeftSemi")


def test_offset_reports_prune_payload_column(spark, snapshots, plan_of):
    for name in ("offset_gaps", "consumer_lag"):
        assert "payload" not in plan_of(
            available_plans()[name](spark, snapshots["small"])
        )


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
