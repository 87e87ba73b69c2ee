"""Cluster pickup zones by hourly demand profile, for example into commuter, nightlife and airport zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.lakehouse.trial import create_sandbox_lakehouse
from meterlake.session import run_concurrently
from meterlake.sources.dataset import read_valid_trips
from meterlake.sources.scratch import materialize, materialize_with_metric
from meterlake.trips import pickup_hour

HOURS = range(24)


def zone_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Return each pickup zone's trip count, peak hour and cluster, and write the clusters' mean profiles to gold."""
    clustered = cluster_profiles(
        hourly_profiles(read_valid_trips(spark, data_dir, "pulocationid")), clusters
    )
    create_sandbox_lakehouse(spark, data_dir).gold_table(
        "zone_cluster_profiles"
    ).overwrite(mean_profiles(clustered))
    return clustered.drop("profile")


def hourly_profiles(trips: DataFrame, min_trips: int = 24) -> DataFrame:
    """Return the earliest ``peak_hour`` and a ``profile`` of 24 hourly shares per zone with at least ``min_trips``."""
    return (
        trips.where(F.col("pulocationid").isNotNull())
        .select("pulocationid", pickup_hour())
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("trip_count"),
            F.expr(
                f"array({', '.join(f'count_if(pickup_hour = {hour})' for hour in HOURS)}) AS per_hour"
            ),
        )
        .where(F.col("trip_count") >= min_trips)
        .selectExpr(
            "pulocationid",
            "trip_count",
            "int(array_position(per_hour, array_max(per_hour)) - 1) AS peak_hour",
            "transform(per_hour, trips -> trips / trip_count) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int, seeds: range = range(3)
) -> DataFrame:
    """Run unweighted k-means once per seed and add ``cluster_id`` from the model with the lowest training cost.

    No cluster is left empty, provided there are enough distinct profiles.
    """
    profiles, row_count = materialize_with_metric(profiles, F.count("*"))
    if not row_count:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=clusters, seed=seed, predictionCol="cluster_id") for seed in seeds
    ]
    models = run_concurrently(
        profiles.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    clustered, used_ids = materialize_with_metric(
        best.transform(vectors).drop("features"), F.collect_set("cluster_id")
    )
    for empty_cluster_id in sorted(set(range(clusters)) - set(used_ids)):
        clustered = materialize(_fill_empty_cluster(clustered, empty_cluster_id))
    return clustered


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return the mean ``share`` across zones for each cluster and hour."""
    return (
        clustered.select(
            "cluster_id", F.posexplode("profile").alias("pickup_hour", "share")
        )
        .groupBy("cluster_id", "pickup_hour")
        .agg(F.avg("share").alias("share"), F.count("*").alias("zone_count"))
    )


def _fill_empty_cluster(clustered: DataFrame, empty_cluster_id: int) -> DataFrame:
    """Reassign a profile from a cluster that has several to an empty cluster. This never increases the k-means cost."""
    donor_profile = (
        clustered.groupBy("cluster_id")
        .agg(F.nullif(F.max("profile"), F.min("profile")).alias("spare"))
        .agg(F.max("spare"))
        .scalar()
    )
    new_cluster_id = F.when(
        F.col("profile") == donor_profile, empty_cluster_id
    ).otherwise(F.col("cluster_id"))
    return clustered.withColumn("cluster_id", new_cluster_id)
