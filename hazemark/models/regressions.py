"""Least-squares linear regression per series or station, using Spark's mergeable aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from hazemark.functions.numbers import deterministic_mean
from hazemark.functions.times import epoch_day, epoch_hour
from hazemark.operators.joins import join_lookup
from hazemark.reports import scope
from hazemark.schema import SERIES_KEY
from hazemark.session import materialize

# Means whose range is below the resolution of stored values are treated as constant.
MIN_SPAN = 0.0001


def has_min_span(low: Column, high: Column) -> Column:
    """Check whether two means are at least `MIN_SPAN` apart, allowing for floating-point error."""
    return F.round(high - low, 10) >= MIN_SPAN


def series_trend(facts: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit a linear trend to each series' daily means. Missing dates count as elapsed time."""
    daily_means = (
        scope.filter_plausible(facts)
        .groupBy(*SERIES_KEY, epoch_day().alias("day"))
        .agg(deterministic_mean().alias("daily_mean"))
    )
    return (
        daily_means.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("day_count"),
            regr_slope("daily_mean", "day").alias("slope_per_day"),
            avg("daily_mean").alias("mean_level"),
        )
        .filter(col("day_count") >= min_days)
    )


def station_calibration(
    facts: DataFrame, stations: DataFrame, parameter: str = "pm25", min_hours: int = 24
) -> DataFrame:
    """Regress the hourly mean of a locality's other stations on each station's own hourly mean.

    The peer mean is derived from the locality total minus the station's own value, which avoids a pairwise self-join.
    """
    hourly_means = (
        scope.filter_plausible(scope.filter_by_parameter(facts, parameter))
        .groupBy("station_sk", epoch_hour().alias("hour"))
        .agg(deterministic_mean().alias("own"))
    )
    hourly_means = materialize(
        scope.with_station(hourly_means, stations, "locality_sk"), "hourly-means"
    )
    totals = (
        hourly_means.groupBy("locality_sk", "hour")
        .agg(F.sum("own").alias("total"), count("*").alias("stations"))
        .filter("stations > 1")
    )
    both_vary = has_min_span(F.min("own"), F.max("own")) & has_min_span(
        F.min("peers"), F.max("peers")
    )
    correlation = try_divide(
        covar_pop("own", "peers"), stddev_pop("own") * stddev_pop("peers")
    )
    return (
        join_lookup(hourly_means, totals, ["locality_sk", "hour"], ["station_sk"])
        .withColumn("peers", expr("(total - own) / (stations - 1)"))
        .groupBy("station_sk")
        .agg(
            count("*").alias("hour_count"),
            avg("own").alias("own_mean"),
            avg("peers").alias("peer_mean"),
            when(both_vary, regr_slope("peers", "own")).alias("slope"),
            when(both_vary, correlation).alias("correlation"),
        )
        .filter(col("hour_count") >= min_hours)
    )
