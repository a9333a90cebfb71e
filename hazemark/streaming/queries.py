"""Named queries that run a streaming job to completion over a folder's feed or pages and return the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemark.defaults import RUN_TIME
from hazemark.schema import FACTS, FEED, MEASUREMENT_PAGES, Table
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.streaming import loads, monitors, views
from hazemark.streaming.runner import Job, read_stream


def _create_job(spark: SparkSession, folder: str) -> tuple[Dataset, Job]:
    return Dataset(spark, folder), Job(Warehouse.scratch(spark))


def _read_result(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).select(table.columns)


def incremental_load_stream(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the fact table after a streaming load of the measurement pages."""
    dataset, job = _create_job(spark, folder)
    warehouse = Warehouse.copy_of(dataset)
    loads.load_pages(
        read_stream(dataset, MEASUREMENT_PAGES), warehouse, dataset, run_time, job
    ).awaitTermination()
    return _read_result(warehouse, FACTS)


def stream_upsert_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after a streaming upsert of the feed."""
    dataset, job = _create_job(spark, folder)
    warehouse = Warehouse.copy_of(dataset)
    loads.upsert_feed(read_stream(dataset, FEED), warehouse, job).awaitTermination()
    return _read_result(warehouse, FACTS)


def stream_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated feed archive, with one row per delivery."""
    dataset, job = _create_job(spark, folder)
    views.archive_feed(read_stream(dataset, FEED), job).awaitTermination()
    return _read_result(job.state, views.ARCHIVE)


def stream_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly statistics per locality and pollutant, including late readings and corrections."""
    dataset, job = _create_job(spark, folder)
    views.maintain_hourly_means(
        read_stream(dataset, FEED), dataset.stations, job
    ).awaitTermination()
    return _read_result(job.state, views.HOURLY_MEANS)


def stream_sliding_no2_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's NO2 means over three-day windows that slide by one day."""
    dataset, job = _create_job(spark, folder)
    views.maintain_sliding_means(read_stream(dataset, FEED), job).awaitTermination()
    return _read_result(job.state, views.SLIDING_MEANS)


def stream_exceedance_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's PM2.5 exceedance sessions, from first to last reading above the limit."""
    dataset, job = _create_job(spark, folder)
    views.track_high_hours(read_stream(dataset, FEED), job).awaitTermination()
    return views.spells(job.state.read(views.HIGH_HOURS))


def stream_pollutant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return PM2.5 and NO2 readings joined on station and timestamp, even if they arrived in different batches."""
    dataset, job = _create_job(spark, folder)
    views.pair_pollutants(read_stream(dataset, FEED), job).awaitTermination()
    return _read_result(job.state, views.POLLUTANT_PAIRS)


def stream_exceedance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per locality and day with a PM2.5 reading above the limit."""
    dataset, job = _create_job(spark, folder)
    monitors.emit_alerts(
        read_stream(dataset, FEED), dataset.stations, dataset.localities, job
    ).awaitTermination()
    return monitors.read_alerts(job)


def stream_series_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' latest reading and its total and late delivery counts."""
    dataset, job = _create_job(spark, folder)
    monitors.track_series(read_stream(dataset, FEED), job).awaitTermination()
    return monitors.read_series_state(job)
