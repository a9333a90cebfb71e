"""Load readings from landed pages into the fact table.

Facts are always written before watermarks. If a load fails between the two writes, the watermarks
are unchanged, so the next load reprocesses the same readings. This is safe because the upsert is idempotent.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazemark.functions.times import as_utc
from hazemark.ingest import readings, sensors
from hazemark.ingest.readings import ParsedReadings
from hazemark.operators import merge
from hazemark.operators.joins import join_lookup
from hazemark.plans import quarantine, watermarks
from hazemark.plans.intake import IngestResult, ingest_measurements
from hazemark.schema import FACTS, WATERMARKS
from hazemark.session import materialize
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sources.pages import latest_fetches

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MeasurementBatch:
    """The `readings` to upsert, one per fact key, and the `held` series whose watermarks must not advance."""

    readings: DataFrame
    held: DataFrame

    @property
    def progress(self) -> DataFrame:
        """Per-series statistics from `compute_batch_statistics`, excluding the `held` series."""
        return watermarks.compute_batch_statistics(self.readings).join(
            self.held, list(WATERMARKS.key), "left_anti"
        )


def parse_and_quarantine_pages(
    warehouse: Warehouse, pages: DataFrame
) -> ParsedReadings:
    """Parse measurement pages and quarantine failed fetches and rejected readings."""
    parsed = readings.parse_readings(pages)
    quarantine.quarantine_readings(warehouse, parsed)
    return parsed


def find_failed_series(
    ranges: DataFrame, latest_sensor_fetches: DataFrame
) -> DataFrame:
    """Return the series with a sensor whose latest fetch failed.

    Advancing their watermarks would skip that sensor's readings.
    """
    failed = join_lookup(
        ranges,
        latest_sensor_fetches.filter("failed"),
        ["sensor_id"],
        ["station_sk"],
        "left_semi",
    )
    return failed.select(*WATERMARKS.key)


def prepare_batch(
    warehouse: Warehouse,
    ingested: IngestResult,
    stations: DataFrame,
    run_time: datetime,
) -> MeasurementBatch:
    """Build the incremental batch for `stations`, starting from their watermarks."""
    fetch_ranges = sensors.compute_fetch_ranges(
        sensors.get_station_sensors(ingested.monitored, stations),
        warehouse.watermarks,
        run_time,
    )
    ranges = materialize(fetch_ranges, "ranges")
    return MeasurementBatch(
        materialize(
            readings.select_incremental_readings(ingested.passing(ranges), ranges),
            "readings",
        ),
        find_failed_series(ranges, latest_fetches(ingested.fetches, "sensor_id")),
    )


def write_facts(warehouse: Warehouse, batch: MeasurementBatch) -> None:
    warehouse.table(FACTS).upsert(batch.readings)


def load_readings(
    warehouse: Warehouse,
    ingested: IngestResult,
    stations: DataFrame,
    run_time: datetime,
) -> MeasurementBatch:
    """Upsert the incremental batch for `stations`, then advance their watermarks."""
    batch = prepare_batch(warehouse, ingested, stations, run_time)
    write_facts(warehouse, batch)
    watermarks.advance_watermarks(warehouse, batch.progress)
    if log.isEnabledFor(logging.INFO):
        counts = batch.readings.count(), batch.held.distinct().count()
        log.info("Upserted %d readings; failed fetches hold back %d series", *counts)
    return batch


def backfill_readings(
    warehouse: Warehouse, landing: Dataset, run_time: datetime
) -> DataFrame:
    """Upsert all landed readings up to `run_time`, ignoring watermarks, and return the changes.

    This picks up the late-arriving and revised readings that incremental loads skip. Only new or
    changed rows are written.
    """
    ingested = ingest_measurements(warehouse, landing, warehouse.parameters)
    station_sensors = sensors.get_station_sensors(
        ingested.monitored, warehouse.stations
    )
    eligible_readings = ingested.passing().filter(
        col("measurement_timestamp") <= as_utc(run_time)
    )
    landed = readings.deduplicate_by_fact_key(
        readings.enrich_readings(eligible_readings, station_sensors)
    )
    landed = materialize(landed.select(FACTS.columns), "readings")
    facts = warehouse.table(FACTS)
    affected_rows = merge.get_affected_rows(
        facts.read_alongside(landed), landed, FACTS.key, ["value", "unit"]
    )
    changes = materialize(affected_rows.filter("changed"), "changes")
    facts.upsert(changes)
    return changes.selectExpr(
        *FACTS.columns,
        "old_value",
        "if(action = 'inserted', action, 'revised') as action"
    )
