"""Cluster lines by their hourly disruption profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.times import hour_of_day
from linepulse.ml.features import SEED, stage_training_data
from linepulse.reports.disruptions import disruption_counts
from linepulse.scratch import checkpoint

MAX_ITERATIONS = 1000
MAX_FIT_ATTEMPTS = 20


def _build_line_profiles(landed: DataFrame, min_records: int) -> DataFrame:
    """Return hourly disruption rates for each line with enough records. Empty hours use the line's overall rate."""
    overall_rate = F.sum("disrupted") / F.sum("records")
    hourly_rate = F.col("disrupted") / F.col("records")
    profile = F.array(
        *(
            F.coalesce(F.max(F.when(F.col("hour") == hour, hourly_rate)), overall_rate)
            for hour in range(24)
        )
    )
    return (
        disruption_counts(landed, hour_of_day("observed_at").alias("hour"))
        .groupBy("line")
        .agg(F.sum("records").alias("records"), profile.alias("profile"))
        .filter(F.col("records") >= min_records)
    )


def _fit_kmeans_to_convergence(points: DataFrame, clusters: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    for attempt in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=clusters,
            weightCol="lines",
            tol=1e-9,
            maxIter=MAX_ITERATIONS,
            seed=SEED + attempt,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model
    raise RuntimeError(
        f"k-means found no {clusters} non-empty clusters in {MAX_FIT_ATTEMPTS} starts."
    )


def cluster_line_profiles(
    landed: DataFrame, clusters: int = 3, min_records: int = 50
) -> DataFrame:
    """Cluster lines by the hours of the day at which they tend to be disrupted.

    Fewer clusters are returned only if there are too few distinct profiles. Clusters are numbered from 0 in order of their
    smallest line, and ``distance`` is the Euclidean distance from a profile to its centroid. Results are deterministic.
    """
    profiles = checkpoint(
        _build_line_profiles(landed, min_records).withColumn(
            "features", array_to_vector(F.col("profile"))
        )
    )
    distinct_profiles = profiles.groupBy("profile").agg(
        F.count("*").alias("lines"), F.min("line").alias("line")
    )
    points = stage_training_data(
        distinct_profiles.withColumn("features", array_to_vector(F.col("profile"))),
        "line",
    )
    clusters = min(clusters, points.count())
    if clusters < 2:
        return profiles.select(
            "line", "records", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    model = _fit_kmeans_to_convergence(points, clusters)
    assigned = model.transform(profiles)
    smallest_lines = (
        assigned.groupBy("prediction")
        .agg(F.min("line").alias("line"))
        .orderBy("line")
        .collect()
    )
    cluster_id = (
        F.array_position(
            F.lit([row.prediction for row in smallest_lines]), F.col("prediction")
        )
        - 1
    )
    centroid = F.get(
        F.lit([center.tolist() for center in model.clusterCenters()]), "prediction"
    )
    squared_diffs = F.zip_with(
        "profile", centroid, lambda rate, mean_rate: (rate - mean_rate) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.select(
        "line",
        "records",
        cluster_id.cast("int").alias("cluster"),
        distance.alias("distance"),
    )
