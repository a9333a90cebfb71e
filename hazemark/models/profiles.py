"""Cluster stations by the shape of their daily pollution profile in local time."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    collect_list,
    expr,
    lit,
    pmod,
    stddev_pop,
    struct,
)

from hazemark.functions.numbers import deterministic_mean
from hazemark.functions.times import epoch_hour
from hazemark.models.regressions import has_min_span
from hazemark.operators.joins import join_lookup
from hazemark.reports import scope
from hazemark.session import run_concurrently, materialize

HOURS = 24


def build_daily_profiles(
    facts: DataFrame, stations: DataFrame, parameter: str = "pm25"
) -> DataFrame:
    """Return each station's standardised mean per local solar hour, excluding incomplete or constant profiles."""
    hourly_means = (
        scope.filter_plausible(scope.filter_by_parameter(facts, parameter))
        .groupBy("station_sk", pmod(epoch_hour(), lit(HOURS)).alias("utc_hour"))
        .agg(deterministic_mean().alias("mean"))
    )
    return (
        scope.with_station(
            hourly_means, stations.filter("longitude between -180 and 180"), "longitude"
        )
        .withColumn(
            "local_hour", expr(f"pmod(utc_hour + floor(longitude / 15 + 0.5), {HOURS})")
        )
        .groupBy("station_sk")
        .agg(
            array_sort(collect_list(struct("local_hour", "mean"))).alias("hours"),
            avg("mean").alias("level"),
            stddev_pop("mean").alias("spread"),
            has_min_span(F.min("mean"), F.max("mean")).alias("varies"),
        )
        .filter(f"varies and size(hours) = {HOURS}")
        .selectExpr(
            "station_sk",
            "transform(hours.mean, mean -> (mean - level) / spread) as profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each station's cluster and distance to its centroid, using the best of `num_runs` k-means runs."""
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.selectExpr(
            "station_sk", "0 as cluster_id", "0D as centre_distance"
        )
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    # The default solver fails when there are fewer distinct profiles than clusters.
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=50,
            solver="row",
            predictionCol="cluster_id",
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    assignments = min(
        models, key=lambda model: round(model.summary.trainingCost, 6)
    ).transform(features_df)
    centroids = assignments.groupBy("cluster_id").agg(
        array(*[expr(f"avg(profile[{hour}])") for hour in range(HOURS)]).alias("centre")
    )
    squared_diffs_expr = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    distance_expr = f"sqrt(aggregate({squared_diffs_expr}, 0D, (total, square) -> total + square)) as centre_distance"
    joined_df = join_lookup(assignments, centroids, ["cluster_id"], ["station_sk"])
    return joined_df.selectExpr("station_sk", "cluster_id", distance_expr)
