"""Parse station sensor lists, select the monitored sensors and compute their fetch ranges."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, from_json, isnull, lit, max_by

from hazemark.defaults import FIRST_LOAD_PERIOD
from hazemark.functions.times import as_utc
from hazemark.operators.joins import join_lookup
from hazemark.operators.merge import last_row_per_key
from hazemark.schema import WATERMARKS
from hazemark.sources.pages import decode_pages

# Parse entries individually so that one malformed entry does not invalidate the whole list.
_RECORD_SCHEMA = "struct<sensors: array<string>>"
_ENTRY_SCHEMA = "id bigint, parameter struct<id: bigint, units: string>"

# Sensor columns required to build fact rows from readings.
SENSOR_COLUMNS = [
    "station_sk",
    "sensor_id",
    "list_index",
    "parameter_sk",
    "parameter",
    "unit",
]


def scan_station_sensors(pages: DataFrame) -> DataFrame:
    """Return the unvalidated sensor list entries from each station's latest successful fetch."""
    return (
        decode_pages(pages, _RECORD_SCHEMA)
        .groupBy("station_id", "fetched_at")
        .agg(
            expr("bool_or(failed) as failed"),
            expr("min_by(get(records, 0).sensors, page) as sensors"),
        )
        .filter("not failed")
        .groupBy("station_id")
        .agg(max_by("sensors", "fetched_at").alias("sensors"))
        .selectExpr("station_id", "posexplode(sensors) as (list_index, entry)")
        .withColumn("sensor", from_json("entry", _ENTRY_SCHEMA))
        .selectExpr(
            "station_id",
            "list_index",
            "sensor.id as sensor_id",
            "sensor.parameter.id as parameter_id",
            "sensor.parameter.units as sensor_unit",
        )
    )


def monitored_sensors(sensors: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return the sensors for monitored pollutants, keeping the last matching entry per station and sensor.

    Readings are stored under the configured unit without conversion, so `unit_differs` flags
    sensors that report a different unit.
    """
    entries = join_lookup(
        sensors.filter("sensor_id != 0"), parameters, ["parameter_id"], ["sensor_id"]
    )
    return last_row_per_key(
        entries, ["station_id", "sensor_id"], ["list_index"]
    ).selectExpr(
        "station_id",
        "sensor_id",
        "list_index",
        "parameter_sk",
        "parameter_name as parameter",
        "unit",
        "nullif(sensor_unit, '') as sensor_unit",
        "coalesce(sensor_unit not in ('', unit), false) as unit_differs",
    )


def get_station_sensors(monitored: DataFrame, stations: DataFrame) -> DataFrame:
    """Return `SENSOR_COLUMNS` for the monitored sensors at the given stations."""
    return monitored.join(
        stations.select("station_id", "station_sk"), "station_id"
    ).select(SENSOR_COLUMNS)


def plan_fetch_ranges(
    sensor_pages: DataFrame,
    parameters: DataFrame,
    stations: DataFrame,
    watermarks: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Parse the landed sensor lists and apply `compute_fetch_ranges` to all monitored sensors at `stations`."""
    monitored = monitored_sensors(scan_station_sensors(sensor_pages), parameters)
    return compute_fetch_ranges(
        get_station_sensors(monitored, stations), watermarks, run_time
    )


def compute_fetch_ranges(
    sensors: DataFrame,
    watermarks: DataFrame,
    run_time: datetime,
    initial_lookback: timedelta = FIRST_LOAD_PERIOD,
) -> DataFrame:
    """Add an inclusive range from the series watermark (or `run_time - initial_lookback` if none) to `run_time`."""
    run_time = as_utc(run_time)
    return sensors.join(watermarks, list(WATERMARKS.key), "left").select(
        *SENSOR_COLUMNS,
        coalesce("last_updated_at", lit(run_time - initial_lookback)).alias(
            "range_start"
        ),
        lit(run_time).alias("range_end"),
        isnull("last_updated_at").alias("never_loaded"),
    )
