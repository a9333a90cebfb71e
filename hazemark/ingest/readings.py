"""Parse, validate and deduplicate sensor readings from landed pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hazemark.functions.numbers import parse_number, to_stored_value
from hazemark.functions.times import epoch_day, parse_instant
from hazemark.operators.joins import join_lookup
from hazemark.operators.merge import last_row_per_key
from hazemark.schema import FACTS, SERIES_KEY
from hazemark.session import materialize
from hazemark.sources.pages import (
    decode_pages,
    filter_successful_fetch_records,
    explode_page_records,
)

# Read `value` as a string: with a double type, the parser would turn the numeric string "12.5" into null.
_RECORD_SCHEMA = (
    "struct<value: string, period: struct<datetimeFrom: struct<utc: string>>>"
)

# The parser returns "Infinity", including the quotes, for a JSON number that overflows a double.
_REJECTION_REASON_SQL = """case when value_text is null then 'value_missing'
                  when number is null and value_text not in ('"Infinity"', '"-Infinity"') then 'value_not_numeric'
                  when value is null then 'value_out_of_range'
                  when time_text is null or time_text = '' then 'time_missing'
                  when measurement_timestamp is null then 'time_invalid' end"""

INGESTION_ORDER = ["fetched_at", "page", "record_index"]


@dataclass(frozen=True)
class ParsedReadings:
    """The result of parsing a set of measurement pages.

    `records` holds all typed records from successful fetches. Invalid records have a `reason` and
    retain their raw strings. `pages` has at least one row per page, with its `failed` flag, and one
    row per `measurement_timestamp` in that page.
    """

    records: DataFrame
    pages: DataFrame

    @property
    def passing(self) -> DataFrame:
        """Valid records, including duplicates and revisions."""
        valid_records = self.records.filter("reason is null")
        return valid_records.select(
            "sensor_id", "measurement_timestamp", "value", *INGESTION_ORDER
        )

    @property
    def rejected(self) -> DataFrame:
        """Distinct records that failed validation."""
        rejected_records = self.records.filter("reason is not null")
        return rejected_records.select(
            "sensor_id", *INGESTION_ORDER, "reason", "value_text", "time_text"
        ).distinct()


def parse_readings(pages: DataFrame) -> ParsedReadings:
    """Decode, cast and validate measurement pages in one pass, materializing the result to scratch storage."""
    validated = (
        explode_page_records(decode_pages(pages, _RECORD_SCHEMA))
        .selectExpr(
            "*",
            "record.value as value_text",
            "record.period.datetimeFrom.utc as time_text",
        )
        .withColumn("number", parse_number(col("value_text")))
        .withColumn("value", to_stored_value(col("number")))
        .withColumn("measurement_timestamp", parse_instant(col("time_text")))
        .withColumn("reason", expr(_REJECTION_REASON_SQL))
        .selectExpr(
            "sensor_id",
            *INGESTION_ORDER,
            "failed",
            "measurement_timestamp",
            "value",
            "reason",
            "nvl2(reason, value_text, null) as value_text",
            "nvl2(reason, time_text, null) as time_text",
        )
    )
    materialized = materialize(validated, "reading-records")
    page_metadata = materialized.select(
        "sensor_id", "fetched_at", "page", "failed", "measurement_timestamp"
    )
    return ParsedReadings(filter_successful_fetch_records(materialized), page_metadata)


def deduplicate_by_sensor_time(valid_readings: DataFrame) -> DataFrame:
    """Return the most recently ingested valid reading for each sensor and timestamp."""
    latest = last_row_per_key(
        valid_readings, ["sensor_id", "measurement_timestamp"], INGESTION_ORDER
    )
    return latest.select("sensor_id", "measurement_timestamp", "value", "fetched_at")


def enrich_readings(valid_readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Inner join valid readings to `sensors`, adding all sensor columns."""
    return join_lookup(valid_readings, sensors, ["sensor_id"], INGESTION_ORDER)


def deduplicate_by_fact_key(enriched_readings: DataFrame) -> DataFrame:
    """Keep one enriched reading per fact key: the most recently ingested one from the first-listed sensor.

    Repartitioning by series and day co-locates similar rows, which improves shuffle compression.
    """
    columns = [*FACTS.columns, "parameter_sk", "list_index", *INGESTION_ORDER]
    repartitioned = enriched_readings.select(
        *columns, epoch_day().alias("_day")
    ).repartition(*SERIES_KEY, "_day")
    return last_row_per_key(
        repartitioned, [*FACTS.key, "_day"], [-col("list_index"), *INGESTION_ORDER]
    ).drop("_day")


def select_incremental_readings(
    valid_readings: DataFrame, fetch_ranges: DataFrame
) -> DataFrame:
    """Select the readings for an incremental load: one per fact key within each sensor's fetch range."""
    enriched_readings = enrich_readings(valid_readings, fetch_ranges)
    return deduplicate_by_fact_key(
        enriched_readings.filter(
            "measurement_timestamp between range_start and range_end"
        )
    )
