"""Named time series queries over the fact table in a dataset folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemark.defaults import RUN_TIME
from hazemark.series import hourly, outliers, sequences
from hazemark.sources.dataset import Dataset


def latest_readings(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the latest reading of each series, with a flag for stale series."""
    return sequences.latest_readings(Dataset(spark, folder).facts, run_time)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages: gaps much longer than the series' usual sampling interval."""
    return sequences.find_gaps(Dataset(spark, folder).facts)


def stuck_value_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find stuck sensors: long runs of a constant value."""
    return sequences.find_stuck_runs(Dataset(spark, folder).facts)


def no2_at_pm25_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Join each PM2.5 exceedance to the station's most recent NO2 reading, an indicator of the pollution source."""
    return sequences.join_no2_to_exceedances(Dataset(spark, folder).facts)


def rolling_24h_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling 24-hour mean per series and hour."""
    return hourly.compute_rolling_mean(Dataset(spark, folder).facts)


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each series to hourly means and interpolate short gaps."""
    return hourly.fill_gaps(Dataset(spark, folder).facts)


def hourly_pollutant_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly means per station, pivoted to one column per pollutant."""
    return hourly.pivot_pollutants(Dataset(spark, folder).facts)


def daily_limit_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Check each station's daily means against the PM2.5 limit, for days with enough data."""
    return hourly.compute_daily_compliance(Dataset(spark, folder).facts)


def spike_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find spikes and error codes: readings implausibly far from their series' median."""
    return outliers.detect_spikes(Dataset(spark, folder).facts)


def clipped_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' baseline as its mean after sigma-clipping outliers."""
    return outliers.compute_clipped_baseline(Dataset(spark, folder).facts)
