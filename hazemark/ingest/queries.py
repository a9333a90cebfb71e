"""Named queries over the landed pages in a folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemark.defaults import RUN_TIME
from hazemark.ingest import countries, readings, sensors, stations
from hazemark.operators.keys import assign_keys
from hazemark.sources.dataset import Dataset


def scan_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per country record in the latest successful fetch."""
    return countries.scan_countries(Dataset(spark, folder).country_pages)


def scan_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one flattened row per station record across all successful fetches."""
    return stations.station_records(Dataset(spark, folder).location_pages).distinct()


def scan_station_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per entry in each station's current sensor list."""
    return sensors.scan_station_sensors(Dataset(spark, folder).sensor_pages)


def scan_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per reading across all successful fetches, with a rejection reason if invalid."""
    records = readings.parse_readings(Dataset(spark, folder).measurement_pages).records
    return records.select(
        "sensor_id",
        *readings.INGESTION_ORDER,
        "measurement_timestamp",
        "value",
        "reason"
    ).distinct()


def clean_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid, typed readings deduplicated by sensor and timestamp."""
    return readings.deduplicate_by_sensor_time(
        readings.parse_readings(Dataset(spark, folder).measurement_pages).passing
    )


def check_station_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source records that violate the station table constraints, one row per violation."""
    return stations.rejected_stations(
        stations.station_records(Dataset(spark, folder).location_pages)
    )


def match_target_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations that the source currently lists for each target locality."""
    dataset = Dataset(spark, folder)
    resolved_targets = countries.resolve_targets(
        dataset.targets,
        dataset.countries,
        countries.scan_countries(dataset.country_pages),
    )
    return stations.match_targets(
        stations.get_current_stations(stations.station_records(dataset.location_pages)),
        resolved_targets,
    )


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each station's version history from landed pages, since the station table overwrites old versions."""
    return stations.station_history(
        stations.station_records(Dataset(spark, folder).location_pages)
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate key of every stored or source station. New keys continue the existing sequence."""
    dataset = Dataset(spark, folder)
    source_ids = (
        stations.station_records(dataset.location_pages).select("station_id").dropna()
    )
    station_ids = source_ids.unionByName(
        dataset.stations.select("station_id")
    ).distinct()
    return assign_keys(station_ids, dataset.stations, ["station_id"], "station_sk")


def get_monitored_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's sensors for monitored pollutants, flagging unit mismatches."""
    dataset = Dataset(spark, folder)
    return sensors.monitored_sensors(
        sensors.scan_station_sensors(dataset.sensor_pages), dataset.parameters
    )


def compute_fetch_ranges(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute the time range to fetch for each monitored sensor at a stored station."""
    dataset = Dataset(spark, folder)
    return sensors.plan_fetch_ranges(
        dataset.sensor_pages,
        dataset.parameters,
        dataset.stations,
        dataset.watermarks,
        run_time,
    )
