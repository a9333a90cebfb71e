"""Parse and validate the source's station listings and match them to target localities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, length, lit, lower, max_by, struct, when

from hazemark.functions.text import strip
from hazemark.operators import ordered
from hazemark.operators.constraints import (
    violated_rules,
    is_missing,
    passes_rules,
    exceeds_length,
    is_out_of_range,
)
from hazemark.operators.joins import join_lookup
from hazemark.operators.merge import last_row_per_key
from hazemark.schema import BOUNDS, MAX_LENGTH
from hazemark.session import materialize
from hazemark.sources.pages import (
    decode_pages,
    filter_successful_fetch_records,
    explode_page_records,
)

_RECORD_SCHEMA = """struct<id: bigint, name: string, locality: string, provider: struct<name: string>,
                    coordinates: struct<latitude: double, longitude: double>>"""
_LINEAGE_COLUMNS = ["country_id", "fetched_at", "page", "record_index"]
_INGESTION_ORDER = ["fetched_at", "page", "record_index", "country_id"]

# The attributes that a listing overwrites in the station table, and the join keys for a target's locality.
STATION_ATTRIBUTES = ["station_name", "provider_name", "latitude", "longitude"]
LOCALITY_JOIN_KEYS = ["country_id", "locality_key"]


def locality_key(locality: str) -> Column:
    """Normalise a locality into a join key. Blank or overlong values become null, so they never match."""
    stripped = strip(locality)
    return when(
        length(stripped).between(1, MAX_LENGTH["locality_name"]), lower(stripped)
    )


def station_rules() -> dict[str, Column]:
    return {
        "id_missing": is_missing("station_id"),
        "name_missing": is_missing("station_name"),
        "name_too_long": exceeds_length("station_name", MAX_LENGTH["station_name"]),
        "provider_too_long": exceeds_length(
            "provider_name", MAX_LENGTH["provider_name"]
        ),
        "latitude_out_of_range": is_out_of_range("latitude", *BOUNDS["latitude"]),
        "longitude_out_of_range": is_out_of_range("longitude", *BOUNDS["longitude"]),
    }


def station_records(pages: DataFrame) -> DataFrame:
    """Flatten the station records of successful fetches, without validation. A page ingested twice yields duplicates."""
    flattened = explode_page_records(decode_pages(pages, _RECORD_SCHEMA)).selectExpr(
        *_LINEAGE_COLUMNS,
        "failed",
        "record.id as station_id",
        "record.name as station_name",
        "record.locality as locality",
        "record.provider.name as provider_name",
        "record.coordinates.latitude as latitude",
        "record.coordinates.longitude as longitude",
    )
    return filter_successful_fetch_records(materialize(flattened, "station-records"))


def rejected_stations(records: DataFrame) -> DataFrame:
    """Return one row per station record and violated validation rule."""
    reason = explode(violated_rules(station_rules())).alias("reason")
    return records.select(*_LINEAGE_COLUMNS, reason, "station_id").distinct()


def get_current_stations(records: DataFrame) -> DataFrame:
    """Return the latest record for each station, with its `LOCALITY_JOIN_KEYS` and a `valid` flag."""
    latest = last_row_per_key(
        records.filter("station_id is not null"), ["station_id"], _INGESTION_ORDER
    )
    return latest.select(
        "station_id",
        "country_id",
        locality_key("locality").alias("locality_key"),
        *STATION_ATTRIBUTES,
        passes_rules(station_rules()).alias("valid"),
    )


def match_targets(
    current_stations: DataFrame, resolved_targets: DataFrame
) -> DataFrame:
    """Return one row per target and current station in the same locality."""
    matched = join_lookup(
        current_stations,
        resolved_targets.select("target_id", *LOCALITY_JOIN_KEYS),
        LOCALITY_JOIN_KEYS,
        ["station_id"],
    )
    return matched.select(
        "target_id", "station_id", "country_id", *STATION_ATTRIBUTES, "valid"
    )


def station_history(records: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each station's attributes and locality, with validity intervals."""
    key_columns = ["station_id"]
    details = struct(
        "station_name", "locality", "provider_name", "latitude", "longitude"
    )
    snapshots = materialize(
        records.filter("station_id is not null")
        .groupBy("station_id", "fetched_at")
        .agg(max_by(details, struct(*_INGESTION_ORDER)).alias("details")),
        "sightings",
    )
    runs = ordered.find_constant_runs(
        ordered.assign_time_blocks(snapshots, key_columns, "fetched_at"),
        key_columns,
        "fetched_at",
        "details",
    )
    versions = materialize(
        runs.selectExpr(
            *key_columns, ordered.BLOCK, "run_start as valid_from", "details"
        ),
        "versions",
    )
    numbered = ordered.add_preceding_sum(
        versions, key_columns, ["valid_from"], lit(1), "earlier_versions"
    )
    with_valid_to = ordered.add_following_min(
        numbered, key_columns, ["valid_from"], col("valid_from"), "valid_to"
    )
    return with_valid_to.selectExpr(
        "station_id",
        "int(earlier_versions + 1) as version_number",
        "valid_from",
        "valid_to",
        "details.*",
    )
