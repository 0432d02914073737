"""Find pairs of suppliers that reference the same pictures."""

from pyspark.sql import DataFrame

from offermill.functions.sql import to_columns
from offermill.operators.picture_pools import (
    SMALLER_FIRST,
    count_shared,
    pair_pool_members,
    build_pool_members,
)
from offermill.operators.pictures import explode_images
from offermill.workspace import checkpointed


def compute_picture_overlap(mart: DataFrame) -> DataFrame:
    """Return supplier pairs that share pictures, with the overlap as a fraction of the smaller set."""
    members = (
        build_pool_members(explode_images(mart, "supplier_id"))
        .filter("n_members > 1")
        .selectExpr(
            "pool",
            "n_members",
            "supplier_id",
            "n_own AS pictures",
            "n_pictures AS pooled",
        )
    )
    return (
        pair_pool_members(members, members)
        .filter("a_supplier_id < b_supplier_id")
        .groupBy("a_supplier_id", "b_supplier_id")
        .agg(
            *to_columns(
                "sum(a_pooled) AS n_shared",
                "max(a_pictures) AS a_pictures",
                "max(b_pictures) AS b_pictures",
            )
        )
        .selectExpr("*", "n_shared / least(a_pictures, b_pictures) AS containment")
    )


def find_similar_catalogs(mart: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find supplier pairs whose picture sets have a Jaccard similarity of at least `threshold`.

    File extensions are ignored. This is a set similarity join with prefix filtering, so there are
    no false negatives. Candidates come only from pools whose `reach` can still meet the threshold,
    which prunes common placeholder pictures in an otherwise distinct catalog.
    """
    image_refs = explode_images(mart, "supplier_id").selectExpr(
        "supplier_id", "substring_index(image_name, '.', 1) AS image_name"
    )
    members = checkpointed(build_pool_members(image_refs).filter("n_members > 1"))
    smaller_prefixes = members.filter(
        f"reach * (1 + {threshold}) >= 2 * {threshold} * n_own"
    )
    larger_prefixes = members.filter(f"reach >= {threshold} * n_own")
    candidates = pair_pool_members(smaller_prefixes, larger_prefixes).filter(
        f"""{SMALLER_FIRST}
        AND least(a_reach, b_reach) * (1 + {threshold}) >= {threshold} * (a_n_own + b_n_own)"""
    )
    return (
        count_shared(candidates, members)
        .selectExpr(
            "least(a_supplier_id, b_supplier_id) AS a_supplier_id",
            "greatest(a_supplier_id, b_supplier_id) AS b_supplier_id",
            "n_shared",
            "n_shared / (a_n_own + b_n_own - n_shared) AS similarity",
        )
        .filter(f"similarity >= {threshold}")
    )
