"""Offer price estimation by ridge regression of log price on hashed features."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from offermill.functions.text import tokenize_offer
from offermill.workspace import checkpointed

_N_FEATURES = 1 << 16
# The first standalone number in a title is usually the product size, as in "cable 25 m".
_SIZE = r"try_cast(regexp_extract(title, r'(?<!\S)([0-9]{1,9})(?!\S)') AS INT)"
_TERMS = f"""concat({tokenize_offer("title", "description")}, array(
    concat('category=', category_id),
    concat('supplier=', supplier_id),
    concat('days=', floor(log2(greatest(delivery_days, 1)))),
    concat('size=', coalesce(floor(2 * log2({_SIZE} + 1)), -1))))"""


def _hash_features(offers: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hasher.transform(offers.selectExpr("*", f"array_compact({_TERMS}) AS terms"))


@dataclass(frozen=True)
class PriceModel:
    """A fitted regression (None if there was no training data) and its training log-price range."""

    regression: LinearRegressionModel | None
    lowest: float = -math.inf
    highest: float = math.inf

    @classmethod
    def fit(cls, offers: DataFrame, max_iterations: int = 30) -> "PriceModel":
        """Fit the model on offers with a positive price."""
        training_data = checkpointed(
            _hash_features(offers.filter("price > 0")).selectExpr(
                "features", "ln(price) AS label"
            )
        )
        n_rows, min_label, max_label = training_data.selectExpr(
            "count(*)", "min(label)", "max(label)"
        ).first()
        if n_rows == 0:
            return cls(None)
        # The L2 penalty has about as much influence on each weight as one training example.
        ridge = LinearRegression(
            regParam=1 / n_rows,
            standardization=False,
            solver="l-bfgs",
            maxIter=max_iterations,
        )
        return cls(ridge.fit(training_data), min_label, max_label)

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add `estimated_price`, clamped to the range of the training prices."""
        if self.regression is None:
            return offers.selectExpr("*", "double(NULL) AS estimated_price")
        estimate = (
            f"exp(least(greatest(prediction, {self.lowest!r}D), {self.highest!r}D))"
        )
        scored = self.regression.transform(_hash_features(offers))
        return scored.selectExpr(*offers.columns, f"{estimate} AS estimated_price")
