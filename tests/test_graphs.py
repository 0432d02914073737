"""Test connected components, distances and supplier graphs against BFS and SQL references."""

import random
from collections import defaultdict

import pytest

from offermill.operators import networks
from offermill.operators.centrality import compute_centrality
from offermill.operators.graph import connected_components, shortest_distances
from offermill.operators.sharing import find_similar_catalogs
from offermill.plans import sharing
from tests.builders import collect_sorted, make_offer
from tests.snapshots import create_duckdb_connection, write_snapshot
from tests.test_plans_against_sql import normalize_rows, get_sql_statement


def compute_shortest_distances(edges, source):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_with_few_edges_per_task(spark):
    rng = random.Random(1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)]
    edges += [("hub", f"spoke{n}") for n in range(300)]
    edges += [
        (f"{rng.randrange(300)}", f"{rng.randrange(300, 600)}") for _ in range(300)
    ]
    edges += [("", "é"), ("é", ""), ("é", "")]
    ignored_edges = [("loop", "loop"), ("half", None)]
    edges_df = spark.createDataFrame(edges + ignored_edges, "src STRING, dst STRING")
    members = defaultdict(list)
    for node, component in connected_components(
        edges_df, edges_per_share=150
    ).collect():
        members[component].append(node)
    assert sum(map(len, members.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        sorted(nodes) == sorted(compute_shortest_distances(edges, root))
        for root, nodes in members.items()
    )


@pytest.mark.parametrize(("chain_length", "edges_per_share"), [(6, 25), (3000, 10_000)])
def test_shortest_distances_within_and_across_tasks(
    spark, chain_length, edges_per_share
):
    rng = random.Random(2)
    edges = [(f"{rng.randrange(40)}", f"{rng.randrange(40)}") for _ in range(90)]
    edges += [(f"c{n}", f"c{n + 1}") for n in range(chain_length)] + [
        ("out", "of reach")
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "src STRING, dst STRING").selectExpr(
        "*", "0 AS component"
    )
    sources_df = spark.createDataFrame([("0",), ("c0",)], "node STRING")
    distances_df = shortest_distances(edges_df, sources_df, edges_per_share)
    assert collect_sorted(distances_df) == sorted(
        (
            compute_shortest_distances(edges, "0")
            | compute_shortest_distances(edges, "c0")
        ).items()
    )


@pytest.fixture(scope="module")
def resellers(spark, tmp_path_factory):
    """Build a chain of overlapping catalogs with duplicates, isolated suppliers and placeholders."""
    rng = random.Random(3)
    catalogs = {
        position * 37
        - 100: [f"p{position + rng.randrange(7)}.png" for _ in range(position % 11)]
        + [f"blank{n}.png" for n in range(3) if rng.random() < 0.3]
        for position in range(90)
    }
    catalogs |= {
        9000 + n: ["m1.png", "m2.png", "m3.png", f"m4.{n % 2}"] for n in range(4)
    }
    offers = [
        make_offer(supplier_id, f"i{n}", [image_name])
        for supplier_id, image_names in catalogs.items()
        for n, image_name in enumerate([None, *image_names])
    ]
    return write_snapshot(tmp_path_factory.mktemp("resellers"), price_mart=offers)


@pytest.mark.parametrize(
    "plan",
    [
        sharing.supplier_picture_overlap,
        sharing.similar_supplier_catalogs,
        sharing.supplier_networks,
        sharing.supplier_centrality,
    ],
)
def test_supplier_graph_matches_all_pairs_sql(spark, resellers, plan):
    with create_duckdb_connection(resellers) as connection:
        expected = connection.sql(get_sql_statement(plan)).fetchall()
    assert len(expected) > 10
    assert normalize_rows(plan(spark, resellers).collect()) == normalize_rows(expected)


@pytest.mark.parametrize(("crowd_size", "max_combinations"), [(1, 10), (4, 2500)])
def test_networks_are_independent_of_skew_thresholds(
    spark, resellers, monkeypatch, crowd_size, max_combinations
):
    monkeypatch.setattr(networks, "MAX_COMBINATIONS", max_combinations)
    monkeypatch.setattr(networks, "CROWD_SIZE", crowd_size)
    with create_duckdb_connection(resellers) as connection:
        expected = connection.sql(
            get_sql_statement(sharing.supplier_networks)
        ).fetchall()
    assert collect_sorted(sharing.supplier_networks(spark, resellers)) == sorted(
        expected
    )


def test_stock_photos_connect_suppliers_without_pairwise_join(spark):
    # Each supplier lacks one of five photos, so any two share at least three.
    n = 50_000
    photos_expr = "array_remove(split('0 1 2 3 4', ' '), string(id % 5)) AS image_paths"
    networks_df = networks.find_reseller_networks(
        spark.range(n).selectExpr("id AS supplier_id", photos_expr)
    )
    hop_counts_df = networks_df.groupBy("hub_supplier_id", "n_members", "hops").count()
    assert collect_sorted(hop_counts_df) == [(0, n, 0, 1), (0, n, 1, n - 1)]


def test_small_stock_photo_subsets_generate_no_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    candidate_counts = []
    original_count_shared = networks.count_shared

    def count_shared_spy(candidates, members):
        candidate_counts.append(candidates.count())
        return original_count_shared(candidates, members)

    monkeypatch.setattr(networks, "count_shared", count_shared_spy)
    offers = [
        make_offer(n, "a", map(str, rng.sample(range(40), 4))) for n in range(1000)
    ]
    snapshot_dir = write_snapshot(tmp_path, price_mart=offers)
    with create_duckdb_connection(snapshot_dir) as connection:
        expected = connection.sql(
            get_sql_statement(sharing.supplier_networks)
        ).fetchall()
    assert collect_sorted(sharing.supplier_networks(spark, snapshot_dir)) == sorted(
        expected
    )
    assert sum(candidate_counts) == 0


def test_placeholder_shared_by_all_suppliers_generates_no_pairs(spark):
    # A self-join on the placeholder would produce 2.5 billion rows.
    n = 50_000
    mart_df = spark.range(n).selectExpr(
        "id AS supplier_id", "array('blank', string(id)) AS image_paths"
    )
    assert find_similar_catalogs(mart_df).isEmpty()
    assert networks.find_reseller_networks(mart_df).filter("n_members = 1").count() == n
    has_uniform_centrality = f"n_neighbours = {n - 1} AND abs(score * {n} - 1) < 1e-9"
    assert (
        compute_centrality(mart_df, n_steps=2).filter(has_uniform_centrality).count()
        == n
    )
