"""Validate the flat feed of readings against the fact table constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from hazemark.operators.constraints import (
    violated_rules,
    is_missing,
    passes_rules,
    exceeds_length,
    find_orphan_keys,
)
from hazemark.operators.joins import join_lookup
from hazemark.operators.merge import last_row_per_key
from hazemark.schema import FACTS, FEED, MAX_LENGTH


def _validation_rules() -> dict[str, Column]:
    return {
        "station_missing": is_missing("station_sk"),
        "time_missing": is_missing("measurement_timestamp"),
        "parameter_missing": is_missing("parameter"),
        "value_missing": is_missing("value"),
        "unit_missing": is_missing("unit"),
        "parameter_too_long": exceeds_length("parameter", MAX_LENGTH["parameter"]),
        "unit_too_long": exceeds_length("unit", MAX_LENGTH["unit"]),
        "station_unknown": col("_unknown"),
    }


def _flag_unknown_stations(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Flag rows that reference an unknown station. There are few orphan keys, so the feed is rarely shuffled."""
    orphan_keys = find_orphan_keys(feed, stations, "station_sk").selectExpr(
        "missing_key as station_sk", "true as _unknown"
    )
    return join_lookup(feed, orphan_keys, ["station_sk"], ["delivery_id"], "left")


def filter_valid_records(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the feed rows that satisfy the fact table constraints, without deduplicating."""
    return (
        _flag_unknown_stations(feed, stations)
        .filter(passes_rules(_validation_rules()))
        .select(FEED.columns)
    )


def rejected_deliveries(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per feed record and violated rule, with the rule name in `reason`."""
    rules = _validation_rules()
    invalid = _flag_unknown_stations(feed, stations).filter(~passes_rules(rules))
    return invalid.select(
        *FEED.columns, explode(violated_rules(rules)).alias("reason")
    ).distinct()


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest record per fact key by `delivery_id`, so corrections supersede earlier records."""
    return last_row_per_key(feed, FACTS.key, ["delivery_id"])
