"""Named data quality queries over the tables in a dataset folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemark.defaults import RUN_TIME
from hazemark.ingest import queries as ingested
from hazemark.ingest.countries import resolve_targets, scan_countries
from hazemark.ingest.readings import parse_readings
from hazemark.ingest.sensors import scan_station_sensors
from hazemark.ingest.stations import get_current_stations, station_records
from hazemark.quality import contents, loads, tables
from hazemark.schema import PAGE_TABLES
from hazemark.sources.dataset import Dataset


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed, unfinished and empty fetches per page table and day."""
    data = Dataset(spark, folder)
    return loads.fetch_health({table.name: data.read(table) for table in PAGE_TABLES})


def station_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored station's measurement load status, with the failure reason if any."""
    data = Dataset(spark, folder)
    sensors = scan_station_sensors(data.sensor_pages)
    return loads.compute_station_load_status(
        data.stations, sensors, data.parameters, data.measurement_pages
    )


def coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each target's stations, sensors and readings at each pipeline stage."""
    data = Dataset(spark, folder)
    return loads.coverage_counts(
        resolve_targets(
            data.targets, data.countries, scan_countries(data.country_pages)
        ),
        get_current_stations(station_records(data.location_pages)),
        scan_station_sensors(data.sensor_pages),
        data.parameters,
        data.measurement_pages,
    )


def monitored_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monitored pollutants with their sensor and station counts."""
    data = Dataset(spark, folder)
    return loads.compute_parameter_coverage(
        data.parameters, scan_station_sensors(data.sensor_pages)
    )


def late_readings_missed(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the new or revised readings per series that the watermark filter skips."""
    data = Dataset(spark, folder)
    ranges = ingested.compute_fetch_ranges(spark, folder, run_time)
    return loads.late_readings_missed(
        parse_readings(data.measurement_pages).passing, ranges, data.facts
    )


def refetch_plan(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the sensors and time ranges to retry because the latest fetch is missing, failed or unfinished."""
    pages = Dataset(spark, folder).measurement_pages
    return loads.refetch_plan(
        ingested.compute_fetch_ranges(spark, folder, run_time), pages
    )


def sensor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise differences between sensors that measure the same pollutant at the same station."""
    pages = Dataset(spark, folder).measurement_pages
    return loads.compute_sensor_agreement(
        ingested.get_monitored_sensors(spark, folder), pages
    )


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned values in the warehouse's foreign keys and the feed's station key."""
    return tables.find_orphans(Dataset(spark, folder).read)


def check_table_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each column constraint and unique key in the six stored tables."""
    return tables.check_constraints(Dataset(spark, folder).read)


def find_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed keys that would violate the fact table's primary key."""
    data = Dataset(spark, folder)
    return tables.find_duplicate_keys(data.feed, data.facts)


def watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each series' watermark with its latest stored reading."""
    data = Dataset(spark, folder)
    return tables.audit_watermarks(
        data.stations, data.parameters, data.watermarks, data.facts
    )


def provider_scorecard(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Summarise station coverage, activity and data quality per provider."""
    data = Dataset(spark, folder)
    return tables.provider_scorecard(data.stations, data.facts, run_time)


def unit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find series with readings whose unit differs from the configured unit."""
    data = Dataset(spark, folder)
    return contents.audit_units(data.facts, data.parameters)


def duplicate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Find series that exactly duplicate another station's series."""
    return contents.find_duplicate_series(Dataset(spark, folder).facts)


def feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery latency per provider and day."""
    data = Dataset(spark, folder)
    return contents.compute_feed_latency(data.feed, data.stations)
