"""Group pictures into pools for the supplier picture-sharing reports.

Pictures referenced by the same set of suppliers are equivalent in these reports, so they are
grouped into one *pool*. This reduces a resold catalog of a million pictures to one row per reseller.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns, set_fingerprint
from offermill.operators.distribution import skew_join, tiled_pair_join
from offermill.workspace import checkpointed

# Deduplicates symmetric supplier pairs, keeping the supplier with fewer pictures on side a.
SMALLER_FIRST = "(a_n_own, a_supplier_id) < (b_n_own, b_supplier_id)"
_PAIR = ("a_supplier_id", "b_supplier_id", "a_n_own", "b_n_own")


def build_pool_members(image_refs: DataFrame) -> DataFrame:
    """Build one row per `pool` and `supplier_id` from (`supplier_id`, `image_name`) rows.

    `n_members` and `n_pictures` describe the pool; `n_own` is the supplier's total picture count.
    `reach` counts the supplier's pictures that are referenced by at least `n_members` suppliers.
    In the rarest pool two suppliers share, each one's `reach` is an upper bound on their overlap.
    """
    image_refs = image_refs.select("supplier_id", "image_name").distinct()
    pools = (
        image_refs.groupBy("image_name")
        .agg(
            *to_columns(
                "count(*) AS n_members", f"{set_fingerprint('supplier_id')} AS shown_by"
            )
        )
        .groupBy("n_members", "shown_by")
        .agg(*to_columns("min(image_name) AS image_name", "count(*) AS n_pictures"))
    )
    members = checkpointed(
        skew_join(image_refs, pools, ["image_name"]).selectExpr(
            "image_name AS pool", "supplier_id", "n_members", "n_pictures"
        )
    )
    totals = (
        members.groupBy("supplier_id", "n_members")
        .agg(expr("sum(n_pictures) AS n"))
        .selectExpr(
            "supplier_id",
            "n_members",
            "sum(n) OVER (PARTITION BY supplier_id) AS n_own",
            "sum(n) OVER (PARTITION BY supplier_id ORDER BY n_members DESC) AS reach",
        )
    )
    return skew_join(members, totals, ["supplier_id", "n_members"])


def pair_pool_members(left: DataFrame, right: DataFrame) -> DataFrame:
    return tiled_pair_join(
        left, right, "pool", left_size="n_members", right_size="n_members"
    )


def count_shared(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact `n_shared` for each distinct candidate pair by probing with side a's pools."""
    a_pools = members.selectExpr("supplier_id AS a_supplier_id", "pool", "n_pictures")
    b_pools = members.selectExpr("supplier_id AS b_supplier_id", "pool")
    probes = skew_join(candidates.select(*_PAIR).distinct(), a_pools, ["a_supplier_id"])
    return (
        skew_join(probes, b_pools, ["b_supplier_id", "pool"], "left_semi")
        .groupBy(*_PAIR)
        .agg(expr("sum(n_pictures) AS n_shared"))
    )
