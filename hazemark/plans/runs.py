"""Scheduler entry points. Each takes the datasets it operates on and the run time."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazemark.defaults import DEFAULT_PARAMETERS, Parameter
from hazemark.functions.times import as_utc
from hazemark.ingest import sensors
from hazemark.plans import acquisition, dimensions, measurements, watermarks
from hazemark.plans.intake import ingest_measurements
from hazemark.plans.outcomes import RUN_OUTCOMES, Load, build_station_outcomes
from hazemark.quality.loads import get_latest_sensor_fetches
from hazemark.reports.insights import insights
from hazemark.session import run_concurrently, materialize, scratch_scope, side_steps
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sources.fetch import Fetcher

log = logging.getLogger(__name__)


class Run(NamedTuple):
    """The result of a run: the three `reports` for its targets and the stored `outcomes` per target and station."""

    reports: DataFrame
    outcomes: DataFrame


def initialise(warehouse: Warehouse) -> None:
    """Create any of the six tables that are missing, and seed the default pollutants if none are configured."""
    warehouse.create_tables()
    if warehouse.parameters.isEmpty():
        dimensions.add_parameters(warehouse, DEFAULT_PARAMETERS)


def load_targets(
    warehouse: Warehouse, landing: Dataset, targets: DataFrame, run_time: datetime
) -> Load:
    """Load the countries, localities, stations and new readings of all targets from landed pages.

    Targets with no valid station are quarantined and do not block the others.
    """

    def load_dimensions() -> tuple[dimensions.Listing, DataFrame]:
        with side_steps(warehouse.spark):
            listing = dimensions.prepare_listing(warehouse, targets, landing)
            return listing, dimensions.load_stations(warehouse, listing)

    with side_steps(warehouse.spark):
        (listing, loaded_stations), ingested = run_concurrently(
            warehouse.spark,
            load_dimensions,
            lambda: ingest_measurements(warehouse, landing, warehouse.parameters),
        )
        batch = measurements.load_readings(
            warehouse, ingested, loaded_stations, run_time
        )
    return Load(listing, loaded_stations, ingested, batch)


def report(tables: Dataset, targets: DataFrame, run_time: datetime) -> DataFrame:
    """Build the three reports for every target from stored tables, logging a warning for reports without data."""
    reports = materialize(
        insights(targets, tables.facts, tables.stations, tables.localities, run_time),
        "insights",
    )
    for report_name, empty_target_count in (
        reports.filter("not has_data").groupBy("report").count().collect()
    ):
        log.warning(
            "Report %s has no data for %d target(s)", report_name, empty_target_count
        )
    return reports


def full_run(
    warehouse: Warehouse, landing: Dataset, targets: DataFrame, run_time: datetime
) -> DataFrame:
    """Load all targets, then build reports from the updated tables for those with a valid station."""
    load = load_targets(warehouse, landing, targets, run_time)
    return report(
        warehouse, load.listing.targets_with_stations(valid_only=True), run_time
    )


def fetch_load_report(
    fetcher: Fetcher, warehouse: Warehouse, targets: DataFrame, run_time: datetime
) -> Run:
    """Fetch the targets' pages, load only those pages, build the reports, and store each station's outcome.

    Raises `SourceError`, leaving the warehouse unchanged, if the source is unavailable. Sensor failures
    are isolated: the station is marked 'fetch_failed' and the next run retries that sensor's range.
    """
    landed = acquisition.fetch_targets(fetcher, warehouse, targets, run_time)
    load = load_targets(warehouse, landed, targets, run_time)
    reports = report(
        warehouse, load.listing.targets_with_stations(valid_only=True), run_time
    )

    outcomes = build_station_outcomes(
        load,
        sensors.scan_station_sensors(landed.sensor_pages),
        warehouse.parameters,
        reports,
    )
    outcomes_table = warehouse.table(RUN_OUTCOMES)
    outcomes_table.append(
        outcomes.withColumns(
            {"fetched_at": lit(landed.fetched_at), "run_time": lit(as_utc(run_time))}
        )
    )
    run_outcomes = outcomes_table.read([landed.fetched_at.date().isoformat()]).filter(
        col("fetched_at") == landed.fetched_at
    )
    return Run(reports, run_outcomes.select(outcomes.columns))


def incremental_load(
    warehouse: Warehouse, landing: Dataset, run_time: datetime
) -> None:
    """Load the new readings of every stored station."""
    with scratch_scope(warehouse.spark), side_steps(warehouse.spark):
        ingested = ingest_measurements(warehouse, landing, warehouse.parameters)
        measurements.load_readings(warehouse, ingested, warehouse.stations, run_time)


def repair_watermarks(
    warehouse: Warehouse, landing: Dataset, run_time: datetime
) -> None:
    """Rebuild the watermarks from the facts, without advancing those of series with a failed fetch."""
    monitored = sensors.monitored_sensors(
        sensors.scan_station_sensors(landing.sensor_pages), warehouse.parameters
    )
    failed_series = measurements.find_failed_series(
        sensors.get_station_sensors(monitored, warehouse.stations),
        get_latest_sensor_fetches(landing.measurement_pages),
    )
    watermarks.rebuild_watermarks(warehouse, failed_series, run_time)


def start_monitoring(
    warehouse: Warehouse, landing: Dataset, parameter: Parameter, run_time: datetime
) -> DataFrame:
    """Add a monitored pollutant, load its first week for every stored station, and return its parameter row."""
    dimensions.add_parameters(warehouse, [parameter])
    parameter_df = warehouse.parameters.filter(
        col("parameter_id") == parameter.parameter_id
    )
    with scratch_scope(warehouse.spark), side_steps(warehouse.spark):
        watermarks.seed_watermarks(warehouse, warehouse.stations, parameter_df)
        measurements.load_readings(
            warehouse,
            ingest_measurements(warehouse, landing, parameter_df),
            warehouse.stations,
            run_time,
        )
    return parameter_df
