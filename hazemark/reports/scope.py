"""Filters that select the facts for a report, and joins to the station and locality dimensions.

Reports aggregate the facts per station before joining. The joins then process only a few rows per
station, regardless of how many readings a station has.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from hazemark.defaults import PLAUSIBLE_RANGE, PM25_LIMIT
from hazemark.functions.text import name_key
from hazemark.functions.times import as_utc
from hazemark.operators.joins import join_lookup
from hazemark.schema import FACTS, VALUE_TYPE
from hazemark.sources.stored import collect_distinct_dates, filter_by_dates

PLACE_NAME_COLUMNS = ["locality_name", "country_name"]
PLACE_KEY = ["country_key", "locality_key"]

_MAX_PUSHDOWN_STATIONS = 200


def stored_value(number: float | Decimal) -> Column:
    """Return a literal of the fact table's decimal type, so comparisons are pushed down to the Parquet scan."""
    return lit(Decimal(str(number))).cast(VALUE_TYPE)


def filter_by_parameter(facts: DataFrame, parameter: str) -> DataFrame:
    return facts.filter(col("parameter") == parameter)


def since(facts: DataFrame, start: datetime) -> DataFrame:
    """Return facts at or after `start`. Also filters on the date partition, which Spark does not infer."""
    start = as_utc(start)
    if FACTS.date_column in facts.columns:
        facts = facts.filter(col(FACTS.date_column) >= start.date())
    return facts.filter(col("measurement_timestamp") >= start)


def filter_recent(
    facts: DataFrame, parameter: str, run_time: datetime, period: timedelta
) -> DataFrame:
    """Return one pollutant's facts at or after `run_time - period`. There is no upper bound."""
    return since(filter_by_parameter(facts, parameter), as_utc(run_time) - period)


def filter_exceedances(
    facts: DataFrame, parameter: str = "pm25", limit: float = PM25_LIMIT
) -> DataFrame:
    """Return one pollutant's individual readings that are strictly above `limit`."""
    return filter_by_parameter(facts, parameter).filter(
        col("value") > stored_value(limit)
    )


def filter_plausible(facts: DataFrame) -> DataFrame:
    """Return facts with a value within `PLAUSIBLE_RANGE`, which excludes error codes."""
    return facts.filter(col("value").between(*map(stored_value, PLAUSIBLE_RANGE)))


def filter_to_batch_dates(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Return facts on the dates in `batch`. Only these can share a key with it, so this avoids a full scan."""
    return filter_by_dates(facts, FACTS, collect_distinct_dates(batch, FACTS.dated_by))


def with_station(
    station_aggregates: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Join station `columns` onto per-station aggregates, dropping rows with an unknown station."""
    return station_aggregates.join(
        stations.select("station_sk", *columns), "station_sk"
    )


def with_place(
    station_aggregates: DataFrame, stations: DataFrame, localities: DataFrame
) -> DataFrame:
    """Join `station_name` and the locality columns onto per-station aggregates."""
    enriched = with_station(station_aggregates, stations, "station_name", "locality_sk")
    return join_lookup(enriched, localities, ["locality_sk"], ["station_sk"])


def enrich_facts(
    facts: DataFrame, stations: DataFrame, localities: DataFrame
) -> DataFrame:
    """Join all station and locality columns onto the facts, dropping facts that lack either match."""
    station_localities = join_lookup(
        stations, localities, ["locality_sk"], ["station_sk"]
    )
    return join_lookup(
        facts, station_localities, ["station_sk"], ["measurement_timestamp"]
    )


def get_target_place_keys(targets: DataFrame) -> DataFrame:
    """Return each `target_id` with its `PLACE_KEY`, normalised for case and surrounding whitespace."""
    return targets.select(
        "target_id",
        name_key("country").alias("country_key"),
        name_key("locality").alias("locality_key"),
    )


def with_place_key(df: DataFrame) -> DataFrame:
    """Add the `PLACE_KEY` columns from the stored names, which are lowercased but not trimmed."""
    return df.withColumns(
        {"country_key": lower("country_name"), "locality_key": lower("locality_name")}
    )


def get_target_stations(
    targets: DataFrame, stations: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return one row per `target_id` and stored station in that target's locality."""
    target_localities = join_lookup(
        get_target_place_keys(targets),
        with_place_key(localities),
        PLACE_KEY,
        ["target_id"],
    )
    return join_lookup(
        stations,
        target_localities.select("target_id", "locality_sk"),
        ["locality_sk"],
        ["station_sk"],
    )


def prefilter_by_targets(
    facts: DataFrame, targets: DataFrame, stations: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return a superset of the facts for the targets' stations.

    A short station list is pushed down to the scan, so a report on one town skips nearly all of the
    sorted fact files. A long list would save nothing, so the facts are then returned unfiltered.
    """
    target_localities = with_place_key(localities).join(
        get_target_place_keys(targets).select(PLACE_KEY).distinct(),
        PLACE_KEY,
        "left_semi",
    )
    target_stations = join_lookup(
        stations, target_localities, ["locality_sk"], ["station_sk"], "left_semi"
    )
    station_keys = [
        row.station_sk
        for row in target_stations.select("station_sk").take(_MAX_PUSHDOWN_STATIONS + 1)
    ]
    return (
        facts.filter(col("station_sk").isin(station_keys))
        if len(station_keys) <= _MAX_PUSHDOWN_STATIONS
        else facts
    )
