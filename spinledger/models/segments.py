"""Cluster listeners into segments by skip rate and listening variety."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.names import null_if_empty
from spinledger.operators.history import filter_dated_plays
from spinledger.session import checkpoint, write_with_count

FEATURE_COLUMNS = ("skip_rate", "track_variety", "artist_variety")
SEGMENT_CENTROID_SCHEMA = """
    segment int, skip_rate double, track_variety double, artist_variety double,
    n_listeners bigint"""

_SEEDS = range(5)


def compute_listener_features(history: DataFrame) -> DataFrame:
    """Compute each listener's skip rate on labeled plays and distinct tracks and artists per play."""
    skip_rate = F.zeroifnull(F.try_divide(F.count_if("skipped"), F.count("skipped")))
    return (
        filter_dated_plays(history)
        .groupBy("listener_id")
        .agg(
            skip_rate.alias("skip_rate"),
            (F.count_distinct(null_if_empty("track_id")) / F.count("*")).alias(
                "track_variety"
            ),
            (F.count_distinct(null_if_empty("artist_name")) / F.count("*")).alias(
                "artist_variety"
            ),
        )
    )


def assign_segments(features: DataFrame, n_segments: int = 4) -> DataFrame:
    """Assign each listener a `segment` by running k-means on the unscaled features."""
    assemble = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform
    features = checkpoint(features)
    # Collapse identical feature vectors into one weighted point to avoid duplicate centroids.
    points, n_points = write_with_count(
        assemble(features.groupBy(*FEATURE_COLUMNS).count())
    )
    if n_points < 2:
        return features.withColumn("segment", F.lit(0))
    model = _fit_kmeans(points, n_segments, min(n_segments, n_points))
    return model.transform(assemble(features)).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Compute the mean feature values and listener count of each segment."""
    means = (F.avg(feature).alias(feature) for feature in FEATURE_COLUMNS)
    return segmented.groupBy("segment").agg(*means, F.count("*").alias("n_listeners"))


def _fit_kmeans(points: DataFrame, k: int, n_expected: int) -> KMeansModel:
    """Fit k-means, retrying with another random seed in the rare case of an empty cluster."""
    for seed in _SEEDS:
        kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=1e-4, weightCol="count")
        model = kmeans.setPredictionCol("segment").fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_expected:
            break
    return model
