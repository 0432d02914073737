"""Classification of offers that share an image as the same product or as image misuse.

Uses probabilistic record linkage (Fellegi and Sunter, 1969): a mixture of matches and non-matches
is fitted to the offers' agreement patterns by expectation maximisation (EM). Where reviewers have
assigned items to products, those labels fine-tune the weights. The comparisons run in Spark; the
fit itself needs only the counts per agreement pattern.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns, struct_of
from offermill.functions.text import words
from offermill.operators.distribution import skew_join
from offermill.operators.pictures import explode_images
from offermill.schemas import ITEM_KEY, OFFER_KEY
from offermill.workspace import stored

# Maps each comparison expression to its number of agreement levels, n. Levels run from 0 to n - 1.
_COMPARISONS = {
    "int(title_overlap > 0) + int(title_overlap > 0.3) + int(title_overlap > 0.7)": 4,
    "int(price_ratio < 8) + int(price_ratio < 3) + int(price_ratio < 1.5)": 4,
    "int(same_category)": 2,
    "coalesce(2 * int(same_size), 1)": 3,
}
_EM_STEPS = 200
# Pseudo-count for the prior that matches agree and non-matches disagree.
_PRIOR_WEIGHT = 4
# Regularisation strength toward the EM weights when fine-tuning on review labels.
_L2_PENALTY = 0.5
_FINE_TUNE_STEPS = 500
_EXTRACT_NUMBERS_SQL = "regexp_extract_all({}, '[0-9]++', 0)"


def compare_with_representative(mart: DataFrame) -> DataFrame:
    """Compare each offer with the representative offer of each image that it shares.

    The representative (`typical` in the output) has the most title words, numbers and category in
    common with the image's other offers. This takes one comparison per offer and image, avoiding a
    quadratic all-pairs comparison.
    """
    links = _get_shared_image_links(mart)
    candidate = struct_of(["support", *OFFER_KEY, "title"])
    representatives = (
        links.join(_compute_support(links).hint("merge"), "link_id")
        .groupBy("image_name")
        .agg(*to_columns("count(*) AS n_offers", f"max({candidate}) AS typical"))
        .filter("n_offers > 1")
    )
    size_exprs = [
        f"nullif({_EXTRACT_NUMBERS_SQL.format(title)}, array())"
        for title in ("title", "typical.title")
    ]
    is_representative = " AND ".join(f"{name} = typical.{name}" for name in OFFER_KEY)
    return (
        skew_join(links, representatives.hint("merge"), ["image_name"])
        .selectExpr(
            "*", f"{words('title')} AS own", f"{words('typical.title')} AS other"
        )
        .selectExpr(
            "image_name",
            *OFFER_KEY,
            "title",
            f"IF({is_representative}, 'typical', 'compared') AS role",
            *[
                f"typical.{name} AS typical_{name}"
                for name in ("supplier_id", "item_uid", "title")
            ],
            "size(array_intersect(own, other)) / greatest(least(size(own), size(other)), 1)"
            " AS title_overlap",
            "exp(abs(ln(greatest(price, 1e-2) / greatest(typical.price, 1e-2)))) AS price_ratio",
            "category_id = typical.category_id AS same_category",
            f"arrays_overlap({', '.join(size_exprs)}) AS same_size",
        )
    )


def classify_conflicts(mart: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """Return `compare_with_representative` rows with `same_product_probability` and `verdict`.

    The representative gets the probability of its best match. An offer that does not match it is
    labelled `misused_picture` only if another offer does match. Otherwise there is no evidence of
    which product the image belongs to, and all its offers are `undecided`.
    """
    comparisons = stored(compare_with_representative(mart))
    pairs = _with_review_labels(comparisons.filter("role = 'compared'"), reviews)
    count_cols = to_columns("count(*)", "count(is_same)", "count_if(is_same)")
    # Safe to collect: one row per agreement pattern, 96 at most.
    patterns = pairs.groupBy(*to_columns(*_COMPARISONS)).agg(*count_cols).collect()
    pattern_counts = np.array(sorted(patterns), np.int64).reshape(
        -1, len(_COMPARISONS) + len(count_cols)
    )
    prior, weights = _fine_tune_weights(
        *_fit_mixture(pattern_counts[:, :-2]), pattern_counts
    )
    weight_exprs = [
        f"array({', '.join(f'{weight}D' for weight in level_weights)})[{level_expr}]"
        for level_expr, level_weights in zip(_COMPARISONS, weights, strict=True)
    ]
    log_odds = " + ".join([f"{prior}D", *weight_exprs])
    probability = f"IF(role = 'compared', 1 / (1 + exp(-({log_odds}))), NULL)"
    scored = comparisons.selectExpr("*", f"{probability} AS p")
    best_scores = scored.groupBy("image_name").agg(expr("max(p) AS best"))
    return skew_join(scored, best_scores, ["image_name"]).selectExpr(
        *comparisons.columns,
        "coalesce(p, best) AS same_product_probability",
        """CASE WHEN best < 0.5 THEN 'undecided' WHEN p < 0.5 THEN 'misused_picture'
            ELSE 'same_product' END AS verdict""",
    )


def _get_shared_image_links(mart: DataFrame) -> DataFrame:
    """Return one row per offer and shared image, with surrogate keys `link_id` and `picture_id`."""
    links = stored(
        explode_images(mart, *OFFER_KEY, "title")
        .groupBy("image_name", *OFFER_KEY)
        .agg(expr("max(title) AS title"))
        .selectExpr("*", "monotonically_increasing_id() AS link_id")
    )
    shared_images = (
        links.groupBy("image_name")
        .agg(*to_columns("count(*) AS n_links", "min(link_id) AS picture_id"))
        .filter("n_links > 1")
        .drop("n_links")
    )
    return stored(skew_join(links, shared_images, ["image_name"]))


def _compute_support(links: DataFrame) -> DataFrame:
    """Compute `support` per `link_id`: how often its tokens occur in the image's other links.

    Exploding produces one row per token, so rows carry the two ids instead of names and titles.
    """
    tokens_expr = f"{words('title')} || {_EXTRACT_NUMBERS_SQL.format('title')} || array('#' || category_id)"
    tokens = links.selectExpr(
        "link_id", "picture_id", f"explode(array_distinct({tokens_expr})) AS trait"
    )
    # Hint a sort-merge join: Spark's size estimate ignores `explode`, risking a huge broadcast.
    token_counts = tokens.groupBy("picture_id", "trait").count().hint("merge")
    return (
        skew_join(tokens, token_counts, ["picture_id", "trait"])
        .groupBy("link_id")
        .agg(expr("sum(count - 1) AS support"))
    )


def _with_review_labels(pairs: DataFrame, reviews: DataFrame | None) -> DataFrame:
    """Add `is_same`: whether the latest reviews of both items, if any, assign the same product."""
    if reviews is None:
        return pairs.selectExpr("*", "boolean(NULL) AS is_same")
    latest_product = expr(
        "max_by(product_id, struct(reviewed_at, review_id)) AS product"
    )
    products = (
        reviews.filter("product_id IS NOT NULL").groupBy(*ITEM_KEY).agg(latest_product)
    )
    for prefix in ("", "typical_"):
        prefixed_products = products.toDF(*(prefix + name for name in products.columns))
        pairs = skew_join(
            pairs, prefixed_products, prefixed_products.columns[:-1], "left"
        )
    return pairs.selectExpr("*", "product = typical_product AS is_same")


def _fine_tune_weights(
    prior: float, weights: list[np.ndarray], patterns: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Fit a logistic regression on the reviewed pairs, L2-regularised toward the EM weights."""
    *levels, _, n_reviewed, n_matches = patterns.T
    one_hot = [
        np.eye(len(level_weights))[level]
        for level, level_weights in zip(levels, weights)
    ]
    design_matrix = np.column_stack([np.ones(len(patterns)), *one_hot])
    em_coefs = coefs = np.concatenate([[prior], *weights])
    # Use an upper bound on the Hessian of the loss so that Newton steps never overshoot.
    hessian_bound = (
        design_matrix.T * n_reviewed / 4 @ design_matrix
        + _L2_PENALTY * np.eye(len(em_coefs))
    )
    for _ in range(_FINE_TUNE_STEPS):
        residuals = n_reviewed / (1 + np.exp(-design_matrix @ coefs)) - n_matches
        gradient = design_matrix.T @ residuals + _L2_PENALTY * (coefs - em_coefs)
        coefs = coefs - np.linalg.solve(hessian_bound, gradient)
    return coefs[0], np.split(coefs[1:], np.cumsum([*_COMPARISONS.values()])[:-1])


def _fit_mixture(patterns: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Fit the prior match log odds and each comparison's per-level log likelihood ratios by EM."""
    levels = patterns[:, :-1].T
    counts = patterns[:, -1]
    level_priors = [
        3.0 ** np.arange(n) / (3.0 ** np.arange(n)).sum() for n in _COMPARISONS.values()
    ]

    def estimate_log_probs(
        level: np.ndarray, soft_counts: np.ndarray, level_prior: np.ndarray
    ) -> np.ndarray:
        smoothed_counts = (
            np.bincount(level, soft_counts, len(level_prior))
            + _PRIOR_WEIGHT * level_prior
        )
        return np.log(smoothed_counts / smoothed_counts.sum())

    prior = 0.0
    weights = [np.log(probs / probs[::-1]) for probs in level_priors]
    for _ in range(_EM_STEPS):
        log_odds = prior + sum(map(np.take, weights, levels))
        matches = counts / (1 + np.exp(-log_odds))
        non_matches = counts - matches
        prior = np.log((matches.sum() + 1) / (non_matches.sum() + 1))
        weights = [
            estimate_log_probs(level, matches, probs)
            - estimate_log_probs(level, non_matches, probs[::-1])
            for level, probs in zip(levels, level_priors, strict=True)
        ]
    return prior, weights
