"""Named queries that fit a model to the fact table in a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazemark.models import faults, forecasts, profiles, regressions
from hazemark.sources.dataset import Dataset

# Forecast models are trained on days before this date and tested from this date onwards.
SPLIT_DATE = date(2024, 1, 22)


def series_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each series' daily means to detect rising pollution or sensor drift."""
    return regressions.series_trend(Dataset(spark, folder).facts)


def station_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each station's PM2.5 against the other stations in its locality to detect and correct bias."""
    dataset = Dataset(spark, folder)
    return regressions.station_calibration(dataset.facts, dataset.stations)


def pm25_next_day_forecast(
    spark: SparkSession, folder: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Forecast each station's next-day mean PM2.5 on held-out days."""
    return forecasts.forecast_next_day_means(Dataset(spark, folder).facts, split_date)


def exceedance_risk(
    spark: SparkSession, folder: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Predict each locality's probability of a next-day PM2.5 exceedance on held-out days."""
    dataset = Dataset(spark, folder)
    return forecasts.exceedance_risk(dataset.facts, dataset.stations, split_date)


def station_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations by the shape of their daily PM2.5 profile in local time."""
    dataset = Dataset(spark, folder)
    return profiles.cluster_profiles(
        profiles.build_daily_profiles(dataset.facts, dataset.stations)
    )


def sensor_fault_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each series and day for the likelihood of a sensor fault rather than real pollution."""
    dataset = Dataset(spark, folder)
    return faults.score_faults(dataset.facts, dataset.stations)
