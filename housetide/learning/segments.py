"""Cluster regions into market segments."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, lit, stddev_pop

from housetide.markets.similarity import compute_region_features
from housetide.sources.scratch import materialize

log = logging.getLogger(__name__)

SEGMENT_FEATURES = {
    "mean_price": "median_sale_price",
    "mean_listings": "active_listings",
    "mean_days": "median_days_on_market",
    "mean_drops": "percent_active_listings_with_price_drops",
}
_MAX_ATTEMPTS = 8
# Accept a clustering if its fraction of unexplained variance is at most this value.
_MIN_ACCEPTABLE_SCORE = 0.4
# Means of a constant feature vary due to floating-point error, by less than this on a log scale.
_ROUNDING_TOLERANCE = 1e-10


def segment_regions(feed: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster regions by k-means on standardized log features; segment 0 has the lowest price."""
    # K-means initialization depends on row order, so sort for deterministic results.
    regions = materialize(
        compute_region_features(feed, SEGMENT_FEATURES).orderBy("region_id")
    )
    if regions.isEmpty():
        return regions.withColumn("segment", lit(0))

    z_scores = _standardize_features(regions)
    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    feature_vectors = assembler.transform(regions.withColumns(z_scores))

    model = _fit_best_kmeans(feature_vectors, num_segments)
    centroids = model.clusterCenters()
    clusters_by_price = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    segment = array_position(lit(clusters_by_price), F.col("prediction")) - 1
    return model.transform(feature_vectors).select(
        *regions.columns, segment.cast("int").alias("segment")
    )


def _standardize_features(regions: DataFrame) -> dict[str, Column]:
    """Return the z-score of each log-transformed feature, or 0 for a constant feature."""
    log_features = {f"{feature}_score": F.log(feature) for feature in SEGMENT_FEATURES}
    stats = regions.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_features.values())
    )
    return {
        name: (
            (log_features[name] - mean) / stddev
            if stddev > _ROUNDING_TOLERANCE
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(log_features, stats.first())
    }


def _fit_best_kmeans(feature_vectors: DataFrame, num_segments: int) -> KMeansModel:
    """Return the best k-means fit, retrying with new seeds on a poor optimum or empty cluster."""
    attempts = []
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(
            feature_vectors
        )
        sizes = model.summary.clusterSizes
        num_empty = num_segments - sum(size > 0 for size in sizes)
        unexplained_variance = model.summary.trainingCost / (
            sum(sizes) * len(SEGMENT_FEATURES)
        )
        attempts.append((num_empty, unexplained_variance, seed, model))
        if not num_empty and unexplained_variance <= _MIN_ACCEPTABLE_SCORE:
            break
    _, unexplained_variance, _, model = min(attempts)
    log.info(
        "The segments leave %.0f%% of the variance unexplained",
        100 * unexplained_variance,
    )
    return model
