"""Dealer segmentation by sales volume, price level and order size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log, stddev_pop, struct

from starmart.concurrency import map_concurrently
from starmart.functions.sales import has_price
from starmart.lake.scratch import materialize

_FEATURE_COLUMNS = ("row_count", "unit_price", "units_per_row")
# Below this log-scale standard deviation, a feature is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def segment_dealers(sales: DataFrame, segments: int = 5, starts: int = 3) -> DataFrame:
    """Return each dealer's three features and `segment`, using k-means on standardised logs.

    A single initialisation can waste centroids on a few outliers, so this fits `starts` models
    and keeps the one with the lowest training cost.
    """
    dealers = materialize(
        sales.filter(F.col("dealer_id").isNotNull() & has_price())
        .groupBy("dealer_id")
        .agg(
            count("*").alias("row_count"),
            (F.sum("revenue") / F.sum("units_sold")).alias("unit_price"),
            (F.sum("units_sold") / count("*")).alias("units_per_row"),
        )
    )
    if dealers.isEmpty():
        return dealers.withColumn("segment", lit(0))

    features = dealers.withColumn(
        "features", array_to_vector(_standardise_log_features(dealers))
    )
    estimators = [
        KMeans(k=segments, seed=seed, predictionCol="segment") for seed in range(starts)
    ]
    models = map_concurrently(
        sales.sparkSession, lambda kmeans: kmeans.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def _standardise_log_features(dealers: DataFrame) -> Column:
    log_features = [log(feature) for feature in _FEATURE_COLUMNS]
    stats = dealers.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    return array(
        *[
            (col - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
            for col, (mean, stddev) in zip(log_features, stats, strict=True)
        ]
    )
