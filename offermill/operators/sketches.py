"""Approximate queries using small, mergeable sketches, for when exact results need a full shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns
from offermill.operators.distribution import AdaptiveLookup
from offermill.operators.pictures import explode_images

# Distinct-count sketches keep 2**14 entries, for a standard error of about 0.8 percent.
_SKETCH_BITS = 14
# Sketches skip empty strings, so names are hashed first.
_NAME_HASH = "IF(image_name IS NULL, NULL, xxhash64(image_name))"
_BATCHES_PER_SPAN = 1024

# Twenty names per eight-word block give a false positive rate of about 1 in 10,000.
_BLOOM_WORDS_PER_BLOCK = 8
_BLOOM_NAMES_PER_BLOCK = 20


def estimate_distinct_pictures(mart: DataFrame) -> DataFrame:
    """Count references and estimate distinct pictures per category, plus a total row for the mart.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    sketches = (
        mart.selectExpr("category_id", "explode_outer(image_paths) AS image_name")
        .groupBy("category_id")
        .agg(
            *to_columns(
                "count(image_name) AS n_references",
                f"theta_sketch_agg({_NAME_HASH}, {_SKETCH_BITS}) AS sketch",
            )
        )
    )
    categories = sketches.selectExpr(
        "'category' AS scope",
        "category_id",
        "n_references",
        "theta_sketch_estimate(sketch) AS approx_pictures",
    )
    overall = sketches.selectExpr(
        "'all'",
        "NULL",
        "coalesce(sum(n_references), 0)",
        f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_BITS}))",
    )
    return categories.union(overall)


def build_batch_picture_sketches(offers: DataFrame) -> DataFrame:
    """Return `n_references` and a HyperLogLog picture `sketch` (at most 16 KB) per batch."""
    return (
        offers.selectExpr("batch_id", "explode_outer(image_paths) AS image_name")
        .groupBy("batch_id")
        .agg(
            *to_columns(
                "count(image_name) AS n_references",
                f"hll_sketch_agg({_NAME_HASH}, {_SKETCH_BITS}) AS sketch",
            )
        )
    )


def estimate_picture_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct pictures from `build_batch_picture_sketches`.

    The cumulative union is computed within spans of batches, then across spans using one merged
    sketch per span.
    """
    batches = sketches.selectExpr("*", f"batch_id div {_BATCHES_PER_SPAN} AS span")
    spans = (
        batches.groupBy("span")
        .agg(expr("hll_union_agg(sketch) AS sketch"))
        .selectExpr("span", "hll_union_agg(sketch) OVER (ORDER BY span) AS so_far")
        .selectExpr("span", "lag(so_far) OVER (ORDER BY span) AS before_span")
    )
    return (
        batches.selectExpr(
            "*",
            "hll_union_agg(sketch) OVER (PARTITION BY span ORDER BY batch_id) AS in_span",
        )
        .join(spans, "span")
        .selectExpr(
            "batch_id",
            "n_references",
            "hll_sketch_estimate(sketch) AS approx_pictures",
            "hll_sketch_estimate(coalesce(hll_union(before_span, in_span), in_span))"
            " AS approx_pictures_so_far",
        )
    )


def estimate_price_quantiles(mart: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p5/p50/p95 price and p95 delivery days per category, with rank error 1 / `accuracy`."""
    return (
        mart.groupBy("category_id")
        .agg(
            *to_columns(
                "count(*) AS n_offers",
                f"percentile_approx(price, array(0.05, 0.5, 0.95), {accuracy:d}) AS prices",
                f"percentile_approx(delivery_days, 0.95, {accuracy:d}) AS delivery_p95",
            )
        )
        .selectExpr(
            "category_id",
            "n_offers",
            "prices[0] AS price_p05",
            "prices[1] AS price_p50",
            "prices[2] AS price_p95",
            "delivery_p95",
        )
    )


def find_frequent_images(pictures: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Find image names whose estimated share of rows is at least `min_share`.

    Uses a frequent-items sketch. The count error is less than a fifth of that share.
    """
    k = math.ceil(2 / min_share)
    top_k_expr = f"approx_top_k(image_name, {k}, {10 * k})"
    return (
        pictures.filter("image_name IS NOT NULL")
        .selectExpr(f"{top_k_expr} AS top", "count(*) AS n_total")
        .selectExpr("inline(top) AS (image_name, approx_count)", "n_total")
        .filter(f"approx_count >= {min_share} * n_total")
    )


def find_approx_orphans(files: DataFrame, mart: DataFrame) -> DataFrame:
    """Find unreferenced files. May miss a few, but never returns a referenced file.

    Live names go into a split-block Bloom filter of about four bytes per name. The filter is a table
    with one row per block, so it can use a regular join when it is too large to broadcast.
    """
    live_images = explode_images(mart)
    n_names = live_images.selectExpr("approx_count_distinct(image_name)").first()[0]
    hashes = (
        f"pmod(xxhash64(image_name), {n_names // _BLOOM_NAMES_PER_BLOCK + 1}L) AS block",
        "xxhash64(1, image_name) AS bits",
    )
    masks = {
        f"word_{word}": f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))"
        for word in range(_BLOOM_WORDS_PER_BLOCK)
    }
    blocks = AdaptiveLookup(
        live_images.selectExpr(*hashes)
        .groupBy("block")
        .agg(
            *to_columns(*[f"bit_or({mask}) AS {word}" for word, mask in masks.items()])
        )
    )
    return (
        blocks.join_to(files.selectExpr("*", *hashes), ["block"], "left")
        .filter(
            " OR ".join(
                f"(coalesce({word}, 0) & {mask}) = 0" for word, mask in masks.items()
            )
        )
        .selectExpr(*files.columns)
    )
