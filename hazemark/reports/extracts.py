"""Reading-level extracts for consumers who need unaggregated data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from hazemark.defaults import PM25_PERIOD
from hazemark.operators.joins import join_lookup
from hazemark.reports import scope
from hazemark.schema import FACTS, LOCALITIES, STATIONS, Table
from hazemark.sources.dataset import Warehouse

WIDE_MEASUREMENTS = Table(
    "wide_measurements",
    {
        name: dtype
        for name, dtype in (FACTS.types | STATIONS.types | LOCALITIES.types).items()
        if name != "locality_sk"
    },
    key=FACTS.key,
)


def publish_wide_table(warehouse: Warehouse) -> None:
    """Write all readings with their station, locality and country to one denormalised table."""
    enriched = scope.enrich_facts(
        warehouse.facts, warehouse.stations, warehouse.localities
    )
    warehouse.table(WIDE_MEASUREMENTS).replace(enriched)


def get_target_readings(
    targets: DataFrame,
    facts: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    run_time: datetime,
    parameter: str = "pm25",
    period: timedelta = PM25_PERIOD,
) -> DataFrame:
    """Return recent readings for each target's locality. Targets are matched to stations before joining the facts."""
    target_stations = scope.get_target_stations(targets, stations, localities)
    return join_lookup(
        scope.filter_recent(facts, parameter, run_time, period),
        target_stations.select("target_id", "station_sk", "station_name"),
        ["station_sk"],
        ["measurement_timestamp"],
    ).select(
        "target_id",
        "station_sk",
        "station_name",
        "measurement_timestamp",
        "value",
        "unit",
    )
