"""Per-target and per-station outcomes recorded by each run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from hazemark.ingest import stations
from hazemark.operators.joins import join_lookup
from hazemark.plans.dimensions import Listing
from hazemark.plans.intake import IngestResult
from hazemark.plans.measurements import MeasurementBatch
from hazemark.quality.loads import compute_load_status_from_fetches
from hazemark.schema import VALUE_SUM_TYPE, Table
from hazemark.sources.pages import latest_fetches

# A run is identified by the `fetched_at` timestamp of its pages.
RUN_OUTCOMES = Table(
    "run_outcomes",
    {
        "fetched_at": "timestamp",
        "run_time": "timestamp",
        "target_id": "bigint",
        "station_id": "bigint",
        "status": "string",
        "readings_loaded": "bigint",
        "value_sum": VALUE_SUM_TYPE,
        "reports_with_data": "int",
    },
    key=("fetched_at", "target_id", "station_id"),
    dated_by="fetched_at",
    date_column="fetch_date",
)


@dataclass(frozen=True)
class Load:
    """The result of loading targets: their listing, the loaded stations, the ingest result and the stored batch."""

    listing: Listing
    stations: DataFrame
    intake: IngestResult
    batch: MeasurementBatch


def build_station_outcomes(
    load: Load, sensors: DataFrame, parameters: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per target and loaded station, plus one row with the reason for each unmatched target."""
    statuses = compute_load_status_from_fetches(
        load.stations,
        sensors,
        parameters,
        latest_fetches(load.intake.fetches, "sensor_id"),
    )
    station_totals = load.batch.readings.groupBy("station_sk").agg(
        count("*").alias("readings"), F.sum("value").alias("value_sum")
    )
    outcomes = statuses.join(station_totals, "station_sk", "left").select(
        "station_id", "status", "readings", "value_sum"
    )
    matched = stations.match_targets(
        load.listing.stations.filter("valid"), load.listing.targets
    )
    targets = load.listing.targets.selectExpr(
        "target_id",
        "if(country_id is null, status || '_country', 'no_stations') as obstacle",
    )
    report_counts = (
        reports.filter("has_data")
        .groupBy("target_id")
        .agg(count_distinct("report").alias("reports"))
    )
    matched_outcomes = join_lookup(
        matched.join(outcomes, "station_id"),
        report_counts,
        ["target_id"],
        ["station_id"],
        "left",
    )
    unmatched_targets = targets.join(
        matched.select("target_id").distinct(), "target_id", "left_anti"
    )
    return matched_outcomes.unionByName(
        unmatched_targets, allowMissingColumns=True
    ).selectExpr(
        "target_id",
        "station_id",
        "coalesce(status, obstacle) as status",
        "coalesce(readings, 0) as readings_loaded",
        "value_sum",
        "coalesce(reports, 0) as reports_with_data",
    )


def compute_run_totals(outcomes: DataFrame) -> DataFrame:
    """Aggregate a run's outcomes into one row, counting each station once even if it matches several targets."""
    per_station = (
        outcomes.filter("station_id is not null")
        .select("station_id", "status", "readings_loaded")
        .distinct()
    )
    return per_station.selectExpr(
        "if(count_if(status = 'fetch_failed') > 0, 'partial', 'succeeded') as run_status",
        "count_if(status = 'ok') as stations_ok",
        "count_if(status = 'fetch_failed') as stations_failed",
        "coalesce(sum(readings_loaded), 0) as readings_loaded",
    )
