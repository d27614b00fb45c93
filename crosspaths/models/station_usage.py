"""Cluster stations by their hourly arrival profiles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit, transform

from crosspaths.functions.times import hour_of_day
from crosspaths.operators.events import entries
from crosspaths.sources.scratch import materialize

_HOURS = range(24)

# K-means stops once no centroid moves further than this (0.5% of a day's arrivals).
_CONVERGENCE_TOLERANCE = 0.005


def arrival_profiles(events: DataFrame, min_entries: int) -> DataFrame:
    """Compute each station's ``profile``: the fraction of its distinct entries in each UTC hour.

    Stations with fewer than ``min_entries`` distinct entries are excluded.
    """
    counts = (
        entries(events)
        .distinct()
        .withColumn("hour", hour_of_day(col("ts")))
        .groupBy("station_id")
        .agg(
            count("*").alias("n_entries"),
            array(*(count_if(col("hour") == hour) for hour in _HOURS)).alias("profile"),
        )
        .filter(col("n_entries") >= min_entries)
    )
    return counts.withColumn(
        "profile", transform("profile", lambda n: n / col("n_entries"))
    )


def station_usage_clusters(
    events: DataFrame, n_clusters: int = 4, min_entries: int = 30, n_starts: int = 3
) -> DataFrame:
    """Add a ``cluster_no`` to the arrival profiles, using the best of ``n_starts`` k-means runs."""
    profiles = materialize(arrival_profiles(events, min_entries), "profiles")
    # Spark's k-means fails if initialization yields fewer than k centroids, so cap k at the number
    # of distinct profiles and allow one initialization step per centroid.
    k = profiles.select("profile").distinct().limit(n_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster_no", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE,
            predictionCol="cluster_no",
        )
        return kmeans.fit(features)

    with ThreadPoolExecutor(n_starts) as pool:
        with_job_context = inheritable_thread_target(events.sparkSession)
        futures = [pool.submit(with_job_context(fit), seed) for seed in range(n_starts)]
    best_model = min(
        (f.result() for f in futures), key=lambda model: model.summary.trainingCost
    )
    return best_model.transform(features).drop("features")


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean ``profile`` to help analysts label it."""
    return clustered.groupBy("cluster_no").agg(
        count("*").alias("n_stations"),
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("profile"),
    )
