"""Offer category prediction from title and description.

Each token votes for the categories in which it occurs more often than expected by chance. The model
is a table, so neither the vocabulary nor the set of categories has to fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from offermill.functions.text import tokenize_offer
from offermill.operators.distribution import AdaptiveLookup, skew_join

_OFFER_TOKENS = tokenize_offer("title", "description")
_TEXT_KEY = "sha2(concat(length(title), ':', title, coalesce(description, '')), 256)"
# Scale votes to integers so that sums do not depend on aggregation order.
_VOTE_SCALE = 10**12


@dataclass(frozen=True)
class CategoryModel:
    """Token-voting category classifier.

    `votes` has `clue` (the token), `category_id` and `vote`. `fallback` is the most frequent
    category.
    """

    votes: AdaptiveLookup
    fallback: int | None

    @classmethod
    def fit(cls, offers: DataFrame) -> "CategoryModel":
        """Fit the vote weights from token counts per category."""
        category_counts = AdaptiveLookup(
            offers.groupBy("category_id").agg(expr("count(*) AS n_in_category"))
        )
        n_offers, fallback = category_counts.table.selectExpr(
            "coalesce(sum(n_in_category), 1)",
            "min_by(category_id, struct(-n_in_category, category_id))",
        ).first()
        token_counts = (
            offers.selectExpr("category_id", f"explode({_OFFER_TOKENS}) AS clue")
            .groupBy("clue", "category_id")
            .agg(expr("count(*) AS n"))
            .selectExpr("*", "sum(n) OVER (PARTITION BY clue) AS n_with_clue")
        )
        expected_count = f"n_with_clue / {n_offers} * n_in_category"
        vote_expr = (
            f"ceil({_VOTE_SCALE} * (n - {expected_count}) / (n_with_clue + 1)) AS vote"
        )
        votes = category_counts.join_to(token_counts, ["category_id"]).selectExpr(
            "clue", "category_id", vote_expr
        )
        return cls(AdaptiveLookup(votes.filter("vote > 0")), fallback)

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add `predicted_category_id`. Each distinct text is scored once."""
        keyed_offers = offers.selectExpr("*", f"{_TEXT_KEY} AS text_key")
        distinct_texts = keyed_offers.dropDuplicates(["text_key"])
        tokens = distinct_texts.selectExpr(
            "text_key", f"explode({_OFFER_TOKENS}) AS clue"
        )
        top_categories = (
            self.votes.join_to(tokens, ["clue"])
            .groupBy("text_key", "category_id")
            .agg(expr("sum(vote) AS votes"))
            .groupBy("text_key")
            .agg(expr("min_by(category_id, struct(-votes, category_id)) AS winner"))
        )
        prediction = coalesce("winner", lit(self.fallback)).alias(
            "predicted_category_id"
        )
        return skew_join(keyed_offers, top_categories, ["text_key"], "left").select(
            *offers.columns, prediction
        )
