"""Named report queries over the stored tables in a dataset folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemark.defaults import RUN_TIME
from hazemark.functions.times import as_utc
from hazemark.reports import bulletin, extracts, insights, localities, sketches
from hazemark.sources.dataset import Dataset, Warehouse


def _read_facts_and_dimensions(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    data = Dataset(spark, folder)
    return data.facts, data.stations, data.localities


def pm25_trailing_mean(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute the seven-day trailing PM2.5 mean per locality."""
    return insights.compute_trailing_mean(
        *_read_facts_and_dimensions(spark, folder), run_time
    )


def pm25_exceedance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """List and count the days on which PM2.5 exceeded the limit in each locality."""
    return insights.summarise_exceedances(exceedance_days(spark, folder))


def no2_top_stations(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each locality's station with the highest mean NO2 over the last three days, including ties."""
    return insights.get_top_stations(
        insights.station_means(*_read_facts_and_dimensions(spark, folder), run_time)
    )


def target_headlines(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Summarise the three standard reports in one row per target."""
    data = Dataset(spark, folder)
    return insights.headlines(
        data.targets, data.facts, data.stations, data.localities, run_time
    )


def air_quality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each locality's daily band (1 to 6) across pollutants, with the main pollutant and worst station."""
    data = Dataset(spark, folder)
    return bulletin.compute_daily_index(data.facts, data.stations)


def exceedance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each locality's PM2.5 exceedance days, with reading and station counts and the peak value."""
    return insights.exceedance_days(*_read_facts_and_dimensions(spark, folder))


def rank_stations(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rank the stations in each locality by mean NO2 over the last three days."""
    return insights.rank_stations(
        insights.station_means(*_read_facts_and_dimensions(spark, folder), run_time)
    )


def enrich_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the wide table of all readings with their station, locality and country."""
    warehouse = Warehouse.copy_of(Dataset(spark, folder))
    extracts.publish_wide_table(warehouse)
    return warehouse.read(extracts.WIDE_MEASUREMENTS)


def target_recent_readings(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the last seven days of PM2.5 readings for each target."""
    data = Dataset(spark, folder)
    return extracts.get_target_readings(
        data.targets, data.facts, data.stations, data.localities, run_time
    )


def locality_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily statistics per locality and pollutant, with the day-over-day change."""
    return localities.compute_daily_means(*_read_facts_and_dimensions(spark, folder))


def trailing_mean_history(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute each locality's seven-day PM2.5 mean as of every midnight in the month to date."""
    today = as_utc(run_time).date()
    return localities.compute_trailing_mean_history(
        *_read_facts_and_dimensions(spark, folder), today.replace(day=1), today
    )


def worst_localities(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the five localities per country with the highest mean PM2.5 over the last seven days."""
    return localities.worst_localities(
        *_read_facts_and_dimensions(spark, folder), run_time
    )


def exceedance_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each locality's PM2.5 exceedance days into episodes of consecutive days."""
    data = Dataset(spark, folder)
    return localities.find_exceedance_episodes(data.facts, data.stations)


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pollutant's mean per locality and hour of day."""
    data = Dataset(spark, folder)
    return localities.diurnal_profile(data.facts, data.stations)


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly statistics per pollutant at station, locality, country and world level."""
    return localities.monthly_rollup(*_read_facts_and_dimensions(spark, folder))


def approx_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles per locality and pollutant."""
    data = Dataset(spark, folder)
    return sketches.estimate_locality_percentiles(data.facts, data.stations)


def approx_active_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and weekly active station counts per country from stored daily sketches."""
    warehouse = Warehouse.copy_of(Dataset(spark, folder))
    sketches.store_station_sketches(warehouse)
    return sketches.active_stations(warehouse.read(sketches.STATION_SKETCHES))


def approx_frequent_exceeders(spark: SparkSession, folder: str) -> DataFrame:
    """Find the stations that account for a large share of their country's PM2.5 exceedances."""
    return sketches.find_exceedance_heavy_hitters(
        *_read_facts_and_dimensions(spark, folder)
    )
