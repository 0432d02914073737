"""Supplier segmentation by offer count, delivery time and image coverage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, xxhash64

from offermill.functions.pictures import has_image
from offermill.functions.sql import to_columns
from offermill.workspace import checkpointed

_FEATURES = {
    "log_offers": "ln(count(*))",
    "mean_delivery_days": "sum(delivery_days) / count(*)",
    "picture_share": f"count_if({has_image('image_paths')}) / count(*)",
}
_MIN_PARTITIONS = 4
_SUPPLIERS_PER_PARTITION = 100_000


def supplier_segments(mart: DataFrame, n_segments: int = 4, seed: int = 1) -> DataFrame:
    """Return each supplier's features and k-means `segment`, fitted on standardised values."""
    feature_exprs = [f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    profiles = checkpointed(
        mart.groupBy("supplier_id").agg(*to_columns(*feature_exprs))
    )
    # K-means samples its initial centroids per partition, so for reproducible results the
    # partitioning and row order must depend only on the data.
    n_partitions = max(_MIN_PARTITIONS, profiles.count() // _SUPPLIERS_PER_PARTITION)
    repartitioned = profiles.repartition(n_partitions, xxhash64("supplier_id"))
    profiles = checkpointed(repartitioned.sortWithinPartitions("supplier_id"))
    feature_stats = profiles.selectExpr(
        *[f"array(avg({name}), stddev_pop({name})) AS {name}" for name in _FEATURES]
    ).first()
    z_scores = [
        f"({name} - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev) in feature_stats.asDict().items()
        if stddev
    ]
    if not z_scores:
        return profiles.selectExpr("*", "0 AS segment")
    assembled = profiles.withColumn(
        "features", array_to_vector(array(*to_columns(*z_scores)))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=50, predictionCol="segment").fit(
        assembled
    )
    return model.transform(assembled).drop("features")
