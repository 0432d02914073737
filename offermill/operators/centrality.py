"""Supplier centrality in the image-sharing graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns, set_fingerprint
from offermill.operators.distribution import AdaptiveLookup, with_row_number, skew_join
from offermill.operators.picture_pools import build_pool_members
from offermill.operators.pictures import explode_images
from offermill.workspace import checkpointed

_STEPS_PER_CHECKPOINT = 5


def compute_centrality(
    mart: DataFrame, n_steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each supplier's `n_neighbours` and PageRank `score`, weighted by shared images.

    Scores propagate over the bipartite supplier-pool graph, so each iteration is linear in the
    number of memberships even if all suppliers share one image. Isolated suppliers all have the
    same score, which is computed from supplier counts alone.
    """
    suppliers = checkpointed(mart.select("supplier_id").distinct())
    members = checkpointed(
        build_pool_members(explode_images(mart, "supplier_id")).filter("n_members > 1")
    )
    connected_suppliers = members.groupBy("supplier_id").agg(
        *to_columns(
            "sum(n_pictures * (n_members - 1)) AS weight", "sum(n_pictures) AS n_pooled"
        )
    )
    # Cancel each supplier's contribution to its own score with a negative-weight singleton pool.
    self_loop_corrections = connected_suppliers.selectExpr(
        "supplier_id",
        "string(supplier_id) AS pool",
        "1 / weight AS gives",
        "-n_pooled AS takes",
    )
    pool_edges = skew_join(members, connected_suppliers, ["supplier_id"]).selectExpr(
        "supplier_id", "concat('#', pool)", "1 / weight", "n_pictures"
    )
    edges = AdaptiveLookup(self_loop_corrections.union(pool_edges))

    n_suppliers = suppliers.count()
    n_isolated = n_suppliers - connected_suppliers.count()
    uniform_score = base_score = 1 / max(n_suppliers, 1)
    scores = connected_suppliers.selectExpr("supplier_id", f"{base_score!r}D AS score")
    for step in range(1, n_steps + 1):
        base_score = (1 - damping + damping * n_isolated * base_score) * uniform_score
        pool_scores = (
            edges.join_to(scores, ["supplier_id"])
            .groupBy("pool")
            .agg(expr("sum(score * gives) AS pooled"))
        )
        scores = (
            edges.join_to(pool_scores, ["pool"])
            .groupBy("supplier_id")
            .agg(expr(f"{base_score!r}D + {damping!r}D * sum(pooled * takes) AS score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpointed(scores)
    return (
        suppliers.join(_count_neighbours(members), "supplier_id", "left")
        .join(scores, "supplier_id", "left")
        .fillna({"n_neighbours": 0, "score": base_score})
    )


def _count_neighbours(members: DataFrame) -> DataFrame:
    """Compute `n_neighbours` for each supplier in shared pools, without enumerating supplier pairs.

    Suppliers with identical pool memberships have the same degree, so it is computed for one
    representative. Its largest pool is counted from its size. Only its other pools are expanded, as
    bitmaps over dense supplier indices, to find neighbours outside the largest pool.
    """
    fingerprints = members.groupBy("supplier_id").agg(
        expr(f"{set_fingerprint('pool')} AS profile")
    )
    indexed = with_row_number(fingerprints, ["profile", "supplier_id"])
    representatives = indexed.groupBy("profile").agg(
        expr("min(supplier_id) AS supplier_id")
    )
    pool_bitmaps = (
        skew_join(members, indexed, ["supplier_id"])
        .groupBy("pool", expr("shiftright(row_no, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(row_no & 63))) AS bits"))
    )
    members = skew_join(members, representatives, ["supplier_id"], "left_semi")
    largest_pools = members.groupBy("supplier_id").agg(
        expr("max(struct(n_members, pool)) AS largest")
    )
    other_pools = skew_join(members, largest_pools, ["supplier_id"]).filter(
        "pool != largest.pool"
    )
    neighbour_bitmaps = (
        skew_join(other_pools, pool_bitmaps, ["pool"])
        .groupBy("supplier_id", "word", "largest.pool")
        .agg(expr("bit_or(bits) AS met"))
    )
    extra_counts = skew_join(
        neighbour_bitmaps, pool_bitmaps, ["pool", "word"], "left"
    ).selectExpr("supplier_id", "bit_count(met & ~coalesce(bits, 0)) AS n")
    neighbour_counts = (
        extra_counts.union(
            largest_pools.selectExpr("supplier_id", "largest.n_members - 1")
        )
        .groupBy("supplier_id")
        .agg(expr("sum(n) AS n_neighbours"))
    )
    counts_by_profile = representatives.join(neighbour_counts, "supplier_id").drop(
        "supplier_id"
    )
    return skew_join(indexed, counts_by_profile, ["profile"]).select(
        "supplier_id", "n_neighbours"
    )
