"""Detect distinct offers that reference the same image.

Offers are compared on supplier, item, price and category. Titles are output but not compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns, struct_of
from offermill.operators.distribution import (
    TILE_ROWS,
    repeat_rows,
    skew_join,
    tiled_pair_join,
)
from offermill.operators.pictures import explode_images
from offermill.schemas import OFFER_KEY

_DISPLAY_COLUMNS = ("supplier_id", "item_uid", "title", "price", "category_id")


def shared_image_conflicts(mart: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return one row per image and ordered pair of differing offers, preserving duplicates.

    The output is quadratic in the number of offers per image; `conflict_counts` computes its size
    in linear time. The cost stays proportional to the output: an image's most frequent offer
    (`leader`) is never joined to itself, duplicate rows are aggregated into counts before the
    join, and hot images are split into tiles that run as separate tasks.
    """
    references = (
        explode_images(mart, *_DISPLAY_COLUMNS)
        .groupBy("image_name", *_DISPLAY_COLUMNS)
        .agg(expr("count(*) AS n_copies"))
    )
    conflicting_images = (
        references.groupBy("image_name", *OFFER_KEY)
        .agg(expr("sum(n_copies) AS n"))
        .groupBy("image_name")
        .agg(
            *to_columns(
                "sum(n) AS n_all", f"max({struct_of(['n', *OFFER_KEY])}) AS leader"
            )
        )
        .filter("n_all > leader.n")
    )
    weighted_offers = (
        skew_join(references, conflicting_images, ["image_name"])
        .selectExpr(
            "*", f"explode(sequence(n_copies, 1L, -{tile_rows:d}L)) AS n_unbundled"
        )
        .selectExpr(
            "image_name",
            *_DISPLAY_COLUMNS,
            "n_all",
            "n_all - leader.n AS n_others",
            " AND ".join(f"{name} = leader.{name}" for name in OFFER_KEY) + " AS leads",
            "n_unbundled",
            f"least(n_unbundled, {tile_rows:d}) AS n",
        )
    )
    non_leaders = weighted_offers.filter("NOT leads")
    pairs = (
        tiled_pair_join(
            non_leaders, weighted_offers, "image_name", "n_others", "n_all", tile_rows
        ).filter(" OR ".join(f"a_{name} != b_{name}" for name in OFFER_KEY))
        # The leader only appears on the right side, so emit its pairs in both orders.
        .selectExpr(
            "*", "explode(IF(b_leads, array(false, true), array(false))) AS swapped"
        )
    )
    pair_exprs = [
        f"IF(swapped, {other}_{name}, {side}_{name}) AS {side}_{name}"
        for name in _DISPLAY_COLUMNS
        for side, other in ("ab", "ba")
    ]
    return repeat_rows(pairs, "a_n * b_n").selectExpr(
        "image_name AS image", *pair_exprs
    )


def conflict_counts(mart: DataFrame) -> DataFrame:
    """Count the `shared_image_conflicts` rows per image without materializing the pairs.

    Same-offer and same-supplier pair counts are sums of squares, subtracted from the n^2 total.
    """
    by_supplier = (
        explode_images(mart, *OFFER_KEY)
        .groupBy("image_name", *OFFER_KEY)
        .agg(expr("count(*) AS n"))
        .groupBy("image_name", "supplier_id")
        .agg(*to_columns("sum(n) AS n", "sum(n * n) AS n_same_offer"))
    )
    return (
        by_supplier.groupBy("image_name")
        .agg(
            *to_columns(
                "sum(n) AS n_references",
                "count(*) AS n_suppliers",
                "sum(n) * sum(n) - sum(n_same_offer) AS n_pairs",
                "sum(n) * sum(n) - sum(n * n) AS n_cross_supplier_pairs",
            )
        )
        .filter("n_pairs > 0")
    )


def cheapest_offers(mart: DataFrame) -> DataFrame:
    """Return the best offer and lowest competitor price for each image with multiple suppliers."""
    ranking_columns = ("price", "delivery_days", "supplier_id", "item_uid")
    best_per_supplier = (
        explode_images(mart, *ranking_columns)
        .groupBy("image_name", "supplier_id")
        .agg(expr(f"min({struct_of(ranking_columns)}) AS bid"))
    )
    best_per_image = (
        best_per_supplier.groupBy("image_name")
        .agg(*to_columns("count(*) AS n_suppliers", "min(bid) AS best"))
        .filter("n_suppliers > 1")
    )
    return (
        skew_join(best_per_supplier, best_per_image, ["image_name"])
        .filter("supplier_id != best.supplier_id")
        .groupBy("image_name", "n_suppliers", "best")
        .agg(expr("min(bid.price) AS rival_price"))
        .selectExpr(
            "image_name",
            "n_suppliers",
            "best.supplier_id",
            "best.item_uid",
            "best.price",
            "best.delivery_days",
            "rival_price",
        )
    )
