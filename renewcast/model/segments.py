"""Behavioural segmentation of active subscriptions, used to target retention offers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features.cohorts import LABEL
from renewcast.model.classifier import repartition_deterministically
from renewcast.model.examples import COUNT_INPUTS, as_log_scaled
from renewcast.operators.statistics import standardize
from renewcast.runtime import bounded_tasks, materialize
from renewcast.sources.tables import PERIOD_ID

SEGMENT_INPUTS = ("avg_rating", "otif_late", "no_order_days", *COUNT_INPUTS)


def subscriber_segments(
    features: DataFrame, seed: int, num_segments: int = 5
) -> DataFrame:
    """Cluster subscriptions with k-means on seven standardized features; labels are not used.

    Segments are numbered by descending size. ``squared_distance`` is measured to the centroid of
    the row's segment, so lower values indicate more typical subscriptions.
    """
    row_count = features.count()
    scaled_cols = standardize(
        features, {name: as_log_scaled(name) for name in SEGMENT_INPUTS}
    )
    points = materialize(
        repartition_deterministically(
            features.select(PERIOD_ID, LABEL, *scaled_cols), row_count
        )
    )
    # MLlib requires k >= 2 and cannot produce more clusters than there are distinct points.
    with bounded_tasks(features.sparkSession, row_count):
        num_segments = (
            points.select(*SEGMENT_INPUTS).distinct().limit(num_segments).count()
        )
    if num_segments > 1:
        vectors = points.withColumn(
            "features", array_to_vector(F.array(*SEGMENT_INPUTS))
        )
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        )
        clustered = kmeans.fit(vectors).transform(vectors)
    else:
        clustered = points.withColumn("cluster", F.lit(0))
    # The unpartitioned window and the broadcast are safe: each holds only one row per segment.
    size_window = Window.orderBy(F.count("*").desc(), F.min(PERIOD_ID))
    centroids = clustered.groupBy("cluster").agg(
        F.row_number().over(size_window).alias("segment"),
        F.struct(*[F.avg(name).alias(name) for name in SEGMENT_INPUTS]).alias("centre"),
    )
    squared_distance = sum(
        (F.col(name) - F.col("centre")[name]) ** 2 for name in SEGMENT_INPUTS
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        PERIOD_ID, LABEL, "segment", squared_distance.alias("squared_distance")
    )
