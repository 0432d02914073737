"""Model training and scoring on snapshot data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offermill.models.categories import CategoryModel
from offermill.models.holdout import split_by_title
from offermill.models.idleness import predict_idle_risk, with_arrival_time
from offermill.models.picture_matches import classify_conflicts
from offermill.models.prices import PriceModel
from offermill.models.segments import supplier_segments
from offermill.operators.messages import validate_payloads
from offermill.plans import SNAPSHOT_TIME
from offermill.schemas import ITEM_KEY
from offermill.sources.snapshot import Snapshot


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout offers with their actual category and the one predicted from their text."""
    train_df, holdout_df = split_by_title(Snapshot(spark, data_dir).table("price_mart"))
    predictions_df = CategoryModel.fit(train_df).predict(holdout_df)
    return predictions_df.selectExpr(
        *ITEM_KEY, "title", "category_id", "predicted_category_id"
    )


def estimate_offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout offers with their actual and predicted prices."""
    priced_df = Snapshot(spark, data_dir).table("price_mart").filter("price > 0")
    train_df, holdout_df = split_by_title(priced_df)
    predictions_df = PriceModel.fit(train_df).predict(holdout_df)
    return predictions_df.selectExpr(
        *ITEM_KEY, "category_id", "price", "estimated_price"
    )


def segment_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into four segments so that similar ones can be managed together."""
    return supplier_segments(Snapshot(spark, data_dir).table("price_mart"))


def classify_picture_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each offer with a shared image as a product match or a misuse of the image."""
    snapshot = Snapshot(spark, data_dir)
    return classify_conflicts(
        snapshot.table("price_mart"), snapshot.table("item_reviews")
    )


def predict_idle_suppliers(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    report_at: datetime | None = None,
) -> DataFrame:
    """Predict each supplier's probability of being idle at the next weekly report.

    `now` defaults to the start time of the latest ingest run.
    """
    snapshot = Snapshot(spark, data_dir)
    runs_df = snapshot.table("ingest_runs")
    now = now or runs_df.selectExpr("max(started_at)").first()[0] or SNAPSHOT_TIME
    validated_df = with_arrival_time(validate_payloads(snapshot.messages()), runs_df)
    return predict_idle_risk(validated_df, snapshot.table("price_mart"), now, report_at)
