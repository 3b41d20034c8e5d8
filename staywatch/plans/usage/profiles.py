"""Behavioural segmentation: cluster users by the time of day they are online."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    lit,
    pmod,
    when,
)

from staywatch.functions.times import DAY, period_no
from staywatch.operators.reports import deduplicate_reports, filter_plausible_stays
from staywatch.sources.storage import materialize
from staywatch.sources.tables import read_table

Centroid = list[float]

_BLOCKS = 6
_SHARE_COLUMNS = [f"share_{block}" for block in range(_BLOCKS)]
_SEED = 7

# Share vectors are at most sqrt(2) apart. If every centroid is within this tolerance of its cluster's mean,
# no point is closer to another cluster's mean by more than 0.01 in squared distance.
_CONVERGENCE_TOLERANCE = 0.01 / (4 * math.sqrt(2))


def usage_profiles(reports: DataFrame) -> DataFrame:
    """Compute each user's total time online and the share of it in each four-hour block of the UTC day."""
    block = pmod(period_no("reported_at", DAY // _BLOCKS), lit(_BLOCKS)).alias("block")
    stays = deduplicate_reports(
        filter_plausible_stays(reports), "name", block, "stay_time"
    )
    total = F.sum("stay_time")
    shares = (
        (
            F.sum(when(col("block") == block_no, col("stay_time")).otherwise(0)) / total
        ).alias(column)
        for block_no, column in enumerate(_SHARE_COLUMNS)
    )
    return stays.groupBy("name").agg(total.alias("total_stay_time"), *shares)


def _with_nearest_centroid(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's ``cluster_no`` and the squared ``distance`` to it."""

    def squared_distance(centroid: Centroid) -> Column:
        return sum(
            (col(column) - value) ** 2
            for column, value in zip(_SHARE_COLUMNS, centroid)
        )

    return profiles.withColumn(
        "distances", array(*map(squared_distance, centroids))
    ).withColumns(
        {
            "distance": array_min("distances"),
            "cluster_no": (
                array_position("distances", array_min("distances")) - 1
            ).cast("int"),
        }
    )


def _refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters from the farthest point where possible."""
    while True:
        assignments = _with_nearest_centroid(profiles, centroids)
        cluster_rows = (
            assignments.groupBy("cluster_no")
            .agg(array(*map(avg, _SHARE_COLUMNS)))
            .orderBy("cluster_no")
            .collect()
        )
        means = [mean for _, mean in cluster_rows]
        if len(means) < num_clusters:
            farthest = assignments.orderBy(desc("distance"), *_SHARE_COLUMNS).first()
            if farthest.distance > 0:
                centroids = [
                    centroids[cluster_no] for cluster_no, _ in cluster_rows
                ] + [[farthest[column] for column in _SHARE_COLUMNS]]
                continue
        if all(
            math.dist(centroids[cluster_no], mean) <= _CONVERGENCE_TOLERANCE
            for cluster_no, mean in cluster_rows
        ):
            return [centroids[cluster_no] for cluster_no, _ in cluster_rows]
        centroids = means


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster users into ``num_clusters`` groups by usage profile using k-means."""
    profiles = materialize(profiles, "usage-profiles")
    if profiles.isEmpty():
        return profiles.select("name", "total_stay_time", lit(0).alias("cluster_no"))
    features = profiles.select(
        array_to_vector(array(*_SHARE_COLUMNS)).alias("features")
    )
    model = KMeans(
        k=num_clusters, seed=_SEED, tol=_CONVERGENCE_TOLERANCE / 2, maxIter=50
    ).fit(features)
    centroids = _refine_centroids(
        profiles,
        [centroid.tolist() for centroid in model.clusterCenters()],
        num_clusters,
    )
    return _with_nearest_centroid(profiles, centroids).select(
        "name", "total_stay_time", "cluster_no"
    )


def usage_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four time-of-day clusters, such as morning or night users."""
    return cluster_profiles(
        usage_profiles(read_table(spark, data_dir, "activity_reports"))
    )
