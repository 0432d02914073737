"""Detect networks of suppliers that resell each other's catalogs.

The graph is bipartite: suppliers connect to link nodes (`tie`), and are linked if they share one.
A group that uses the same images therefore needs one edge per supplier instead of one per pair.
"""

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns, set_fingerprint
from offermill.operators.distribution import skew_join
from offermill.operators.graph import connected_components, shortest_distances
from offermill.operators.picture_pools import (
    SMALLER_FIRST,
    count_shared,
    pair_pool_members,
    build_pool_members,
)
from offermill.operators.pictures import explode_images
from offermill.workspace import checkpointed

# Pools with more members than this skip the all-pairs self-join.
CROWD_SIZE = 64
# Approximate limit on the links generated from combinations of one supplier's large pools.
MAX_COMBINATIONS = 2500


def find_reseller_networks(mart: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find networks of suppliers linked by at least `min_shared` shared images.

    Returns one row per supplier with its network's hub (the member with the most images), the
    network size and the number of hops to the hub.
    """
    members = checkpointed(build_pool_members(explode_images(mart, "supplier_id")))
    edges = checkpointed(_build_links(members, min_shared))
    linked_suppliers = checkpointed(
        members.selectExpr("supplier_id", "n_own", "string(supplier_id) AS node")
        .distinct()
        .join(connected_components(edges), "node")
    )
    networks = linked_suppliers.groupBy("component").agg(
        *to_columns(
            "min_by(supplier_id, struct(-n_own, supplier_id)) AS hub",
            "count(*) AS n_members",
        )
    )
    distances = shortest_distances(
        skew_join(
            edges, linked_suppliers.selectExpr("node AS src", "component"), ["src"]
        ),
        networks.selectExpr("string(hub) AS node"),
    )
    network_members = skew_join(
        linked_suppliers.join(distances, "node"), networks, ["component"]
    )
    return (
        mart.select("supplier_id")
        .distinct()
        .join(network_members, "supplier_id", "left")
        .selectExpr(
            "supplier_id",
            "coalesce(hub, supplier_id) AS hub_supplier_id",
            "coalesce(n_members, 1) AS n_members",
            # Each hop spans two edges: supplier -> link node -> supplier.
            "int(coalesce(distance div 2, 0)) AS hops",
        )
    )


def _build_links(members: DataFrame, min_shared: int) -> DataFrame:
    """Build supplier-to-link edges from pools that reach `min_shared` images alone or combined."""
    shared = members.filter("n_members > 1")
    links = shared.filter(f"n_pictures >= {min_shared}").selectExpr(
        "supplier_id", "concat('#', pool) AS tie"
    )
    below_threshold = shared.filter(f"n_pictures < {min_shared}")
    small_pools = below_threshold.filter(
        f"n_members <= {CROWD_SIZE} AND reach >= {min_shared}"
    )
    candidate_pairs = pair_pool_members(small_pools, small_pools).filter(SMALLER_FIRST)
    links = links.union(_build_pair_links(candidate_pairs, below_threshold, min_shared))
    large_pools = below_threshold.filter(f"n_members > {CROWD_SIZE}")
    if not large_pools.isEmpty():
        links = links.union(_build_large_pool_links(large_pools, min_shared))
    return links.selectExpr("string(supplier_id) AS src", "tie AS dst")


def _build_pair_links(
    candidate_pairs: DataFrame, members: DataFrame, min_shared: int
) -> DataFrame:
    """Build a link for each candidate pair that shares at least `min_shared` images."""
    return (
        count_shared(candidate_pairs, members)
        .filter(f"n_shared >= {min_shared}")
        .selectExpr(
            "explode(array(a_supplier_id, b_supplier_id)) AS supplier_id",
            "concat(a_supplier_id, '&', b_supplier_id) AS tie",
        )
    )


def _build_large_pool_links(large_pools: DataFrame, min_shared: int) -> DataFrame:
    """Build the links that depend only on large pools, such as widely used stock photos.

    Suppliers in exactly the same large pools are linked to each other and have the same neighbours,
    so only one representative is processed. Its links are the combinations of its pools with enough
    images. Representatives with too many pools fall back to pairwise comparison within each pool.
    """
    max_pools = max(
        n
        for n in range(MAX_COMBINATIONS + 1)
        if _is_within_combination_limit(n, min_shared)
    )
    aggregates = to_columns(
        f"{set_fingerprint('pool')} AS profile", "sum(n_pictures) AS n", "count(*) AS k"
    )
    profiles = (
        large_pools.groupBy("supplier_id").agg(*aggregates).filter(f"n >= {min_shared}")
    )
    representative_ids = profiles.groupBy("profile").agg(
        expr("min(supplier_id) AS delegate")
    )
    assignments = checkpointed(skew_join(profiles, representative_ids, ["profile"]))
    representatives = assignments.filter("supplier_id = delegate").selectExpr(
        "supplier_id", f"k > {max_pools} AS wide"
    )
    pools = large_pools.join(representatives, "supplier_id")
    links = build_combination_links(pools.filter("NOT wide"), min_shared)
    if not representatives.filter("wide").isEmpty():
        eligible_members = pools.filter(f"reach >= {min_shared}")
        candidate_pairs = pair_pool_members(
            eligible_members, eligible_members.filter("wide")
        )
        links = links.union(_build_pair_links(candidate_pairs, pools, min_shared))
    links = links.toDF("delegate", "tie")
    return skew_join(assignments, links, ["delegate"]).selectExpr(
        "supplier_id", "concat('=', tie)"
    )


def build_combination_links(members: DataFrame, min_shared: int) -> DataFrame:
    """Return `supplier_id` and `tie` per sorted pool combination, stopping at `min_shared` images.

    Two suppliers that share enough images both produce the combination of their lowest common pools.
    """
    combinations = members.groupBy("supplier_id").agg(
        expr("sort_array(collect_list(struct(pool, n_pictures))) AS rest")
    )
    combinations = combinations.selectExpr(
        "*", "0L AS n", "CAST(array() AS ARRAY<STRING>) AS taken"
    )
    for _ in range(min_shared):
        next_pool_expr = (
            f"posexplode_outer(IF(n < {min_shared}, rest, NULL)) AS (place, next)"
        )
        combinations = combinations.selectExpr("*", next_pool_expr).selectExpr(
            "supplier_id",
            "slice(rest, place + 2, size(rest)) AS rest",
            "n + coalesce(next.n_pictures, 0) AS n",
            "array_append(taken, next.pool) AS taken",
        )
    return combinations.filter(f"n >= {min_shared}").selectExpr(
        "supplier_id", "to_json(taken) AS tie"
    )


def _is_within_combination_limit(n_pools: int, min_shared: int) -> bool:
    return comb(n_pools, min(min_shared, n_pools // 2)) <= MAX_COMBINATIONS
