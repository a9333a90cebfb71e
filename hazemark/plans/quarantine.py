"""Quarantine tables for rejected records. Writes are idempotent, so each rejected record is stored once."""

from pyspark.sql import DataFrame

from hazemark.ingest import feed, stations
from hazemark.ingest.readings import ParsedReadings
from hazemark.ingest.stations import LOCALITY_JOIN_KEYS
from hazemark.operators.joins import join_lookup
from hazemark.schema import FEED, TARGETS, Table
from hazemark.session import run_concurrently
from hazemark.sources.dataset import Warehouse

_RECORD_LINEAGE_TYPES = {
    "fetched_at": "timestamp",
    "page": "int",
    "record_index": "int",
}

REJECTED_TARGETS = Table(
    "rejected_targets",
    TARGETS.types | {"reason": "string"},
    (*TARGETS.columns, "reason"),
)
REJECTED_STATIONS = Table(
    "rejected_stations",
    {
        "country_id": "bigint",
        **_RECORD_LINEAGE_TYPES,
        "reason": "string",
        "station_id": "bigint",
    },
    key=("country_id", *_RECORD_LINEAGE_TYPES, "reason"),
)
REJECTED_READINGS = Table(
    "rejected_readings",
    {
        "sensor_id": "bigint",
        **_RECORD_LINEAGE_TYPES,
        "reason": "string",
        "value_text": "string",
        "time_text": "string",
    },
    key=("sensor_id", *_RECORD_LINEAGE_TYPES),
    dated_by="fetched_at",
    date_column="fetch_date",
)
FAILED_FETCHES = Table(
    "failed_fetches",
    {"sensor_id": "bigint", "fetched_at": "timestamp"},
    key=("sensor_id", "fetched_at"),
)
REJECTED_DELIVERIES = Table(
    "rejected_deliveries",
    FEED.types | {"reason": "string"},
    key=("delivery_id", "reason"),
    dated_by="received_at",
    date_column="received_date",
)
TABLES = (
    REJECTED_TARGETS,
    REJECTED_STATIONS,
    REJECTED_READINGS,
    FAILED_FETCHES,
    REJECTED_DELIVERIES,
)


def quarantine_targets(
    warehouse: Warehouse, resolved_targets: DataFrame, current_stations: DataFrame
) -> None:
    """Quarantine targets that have no valid station, with the first applicable rejection reason."""
    covered_localities = (
        current_stations.filter("valid").select(LOCALITY_JOIN_KEYS).distinct()
    )
    rejected = join_lookup(
        resolved_targets,
        covered_localities,
        LOCALITY_JOIN_KEYS,
        ["target_id"],
        "left_anti",
    ).selectExpr(
        *TARGETS.columns,
        """case when country_id is null then concat('country_', status)
                when locality_key is null then 'locality_invalid'
                else 'no_valid_station' end as reason""",
    )
    warehouse.table(REJECTED_TARGETS).append_absent(rejected)


def quarantine_stations(warehouse: Warehouse, records: DataFrame) -> None:
    warehouse.table(REJECTED_STATIONS).append_absent(
        stations.rejected_stations(records)
    )


def quarantine_readings(warehouse: Warehouse, parsed: ParsedReadings) -> None:
    """Quarantine rejected readings from successful fetches, and record the failed fetches."""
    failed_fetches = (
        parsed.pages.filter("failed").select(FAILED_FETCHES.columns).distinct()
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(REJECTED_READINGS).append_absent(parsed.rejected),
        lambda: warehouse.table(FAILED_FETCHES).append_absent(failed_fetches),
    )


def quarantine_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    warehouse.table(REJECTED_DELIVERIES).append_absent(
        feed.rejected_deliveries(deliveries, warehouse.stations)
    )
