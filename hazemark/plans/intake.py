"""Incremental ingestion of landed measurement fetches, parsing each fetch once across loads.

Parsed readings are stored in a typed table partitioned by fetch date, then the fetch is logged as parsed.
If a load fails between the two writes, the fetch is parsed again; the duplicate readings do not affect results.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)

from hazemark.ingest import readings, sensors
from hazemark.ingest.readings import INGESTION_ORDER
from hazemark.operators.joins import join_lookup, keep_matching
from hazemark.plans import quarantine
from hazemark.schema import VALUE_TYPE, Table
from hazemark.session import run_concurrently, materialize, run_in_background
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sources.stored import StoredTable

FETCH_KEY = ["sensor_id", "fetched_at"]
_FETCH_TYPES = {"sensor_id": "bigint", "fetched_at": "timestamp"}

PARSED_READINGS = Table(
    "parsed_readings",
    _FETCH_TYPES
    | {
        "page": "int",
        "record_index": "int",
        "measurement_timestamp": "timestamp",
        "value": VALUE_TYPE,
    },
    key=("sensor_id", *INGESTION_ORDER),
    dated_by="fetched_at",
    date_column="fetch_date",
)
# `page_count` is part of the key, so a fetch that gains pages after being logged is parsed and logged again.
PARSED_FETCHES = Table(
    "parsed_fetches",
    _FETCH_TYPES
    | {"page_count": "bigint", "failed": "boolean", "last_reading": "timestamp"},
    key=(*FETCH_KEY, "page_count"),
    dated_by="fetched_at",
    date_column="fetch_date",
)


@dataclass(frozen=True)
class IngestResult:
    """The `monitored` sensors of all stations, with their landed fetches and readings.

    `new_readings` were parsed from `new_fetches` in this load. Readings of previously parsed
    `known_fetches` are stored in `archive`.
    """

    monitored: DataFrame
    new_fetches: DataFrame
    new_readings: DataFrame
    known_fetches: DataFrame | None
    archive: StoredTable
    fetched_since: datetime | None

    @property
    def fetches(self) -> DataFrame:
        """All fetches regardless of age, with their `failed` flag."""
        return (
            self.new_fetches
            if self.known_fetches is None
            else self.new_fetches.unionByName(self.known_fetches)
        )

    def passing(self, ranges: DataFrame | None = None) -> DataFrame:
        """Return the valid readings, skipping known fetches that end before their sensor's `range_start`."""
        is_recent = (
            col("fetched_at") >= self.fetched_since if self.fetched_since else lit(True)
        )
        if self.known_fetches is None:
            return self.new_readings.filter(is_recent)
        to_read = self.known_fetches.filter(is_recent & ~col("failed"))
        if ranges is not None:
            range_starts = ranges.groupBy("sensor_id").agg(
                F.min("range_start").alias("start")
            )
            to_read = join_lookup(
                to_read, range_starts, ["sensor_id"], ["fetched_at"]
            ).filter("last_reading >= start")
        to_read = materialize(to_read.select(FETCH_KEY), "wanted-fetches")
        archived = keep_matching(
            self.archive.read_alongside(to_read), to_read, FETCH_KEY, INGESTION_ORDER
        )
        return self.new_readings.filter(is_recent).unionByName(
            archived.select(self.new_readings.columns)
        )


def ingest_measurements(
    warehouse: Warehouse, landing: Dataset, parameters: DataFrame
) -> IngestResult:
    """Parse the unprocessed measurement fetches of the sensors that measure `parameters`.

    This does not depend on the dimension load, so the two can run concurrently.
    """
    station_sensors = sensors.scan_station_sensors(landing.sensor_pages)
    monitored = materialize(
        sensors.monitored_sensors(station_sensors, parameters), "sensors"
    )
    pages = landing.measurement_pages
    pages = keep_matching(
        pages, monitored.select("sensor_id"), ["sensor_id"], ["fetched_at", "page"]
    )
    fetch_log = warehouse.table(PARSED_FETCHES)
    archive = warehouse.table(PARSED_READINGS)
    if not fetch_log.is_written():
        return IngestResult(
            monitored,
            *_parse_and_store(warehouse, pages),
            None,
            archive,
            landing.fetched_since
        )

    # Scan only the key columns to find unparsed fetches, then skip files that predate the oldest one.
    landed = pages.groupBy(FETCH_KEY).agg(count_distinct("page").alias("page_count"))
    logged = fetch_log.read().select(PARSED_FETCHES.columns).hint("merge")
    landed = materialize(
        landed.join(logged, list(PARSED_FETCHES.key), "left"), "landed-fetches"
    )
    unparsed = landed.filter("failed is null").select(FETCH_KEY)
    min_fetch_micros = unparsed.agg(unix_micros(F.min("fetched_at"))).first()[0]
    if min_fetch_micros is None:
        new_data = fetch_log.read([]).select(PARSED_FETCHES.columns), archive.read(
            []
        ).select(PARSED_READINGS.columns)
    else:
        recent_pages = pages.filter(
            col("fetched_at") >= timestamp_micros(lit(min_fetch_micros))
        )
        new_data = _parse_and_store(
            warehouse, keep_matching(recent_pages, unparsed, FETCH_KEY, ["page"])
        )
    return IngestResult(
        monitored,
        *new_data,
        landed.filter("failed is not null"),
        archive,
        landing.fetched_since
    )


def _parse_and_store(
    warehouse: Warehouse, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse `pages`, store both valid and rejected records, and return the fetches and valid readings."""
    parsed = readings.parse_readings(pages)
    fetches = parsed.pages.groupBy(FETCH_KEY).agg(
        count_distinct("page").alias("page_count"),
        bool_or("failed").alias("failed"),
        F.max("measurement_timestamp").alias("last_reading"),
    )

    def write_results() -> None:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(PARSED_READINGS).append_as_read(parsed.passing),
            lambda: quarantine.quarantine_readings(warehouse, parsed),
        )
        warehouse.table(PARSED_FETCHES).append(fetches)

    run_in_background(write_results)
    return fetches, parsed.passing
