"""Load the pollutant, country, locality and station dimensions.

Every step is idempotent: members keep their original surrogate keys, and a rerun changes no rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from hazemark.defaults import Parameter
from hazemark.functions.text import name_key
from hazemark.ingest import countries, stations
from hazemark.ingest.stations import LOCALITY_JOIN_KEYS, STATION_ATTRIBUTES
from hazemark.operators import merge
from hazemark.operators.joins import join_lookup
from hazemark.operators.keys import assign_keys
from hazemark.plans import quarantine, watermarks
from hazemark.schema import COUNTRIES, LOCALITIES, MAX_LENGTH, PARAMETERS, STATIONS
from hazemark.session import run_concurrently, materialize, run_in_background
from hazemark.sources.dataset import Dataset, Warehouse

log = logging.getLogger(__name__)

# Localities with the same name in different countries are distinct. Case and padding are ignored.
LOCALITY_BUSINESS_KEY = ["country_code", "locality_key"]


@dataclass(frozen=True)
class Listing:
    """Inputs for one run: the `targets` with their resolved countries, and the currently listed `stations`."""

    targets: DataFrame
    stations: DataFrame

    def targets_with_stations(self, valid_only: bool) -> DataFrame:
        stations_df = self.stations.filter("valid") if valid_only else self.stations
        return join_lookup(
            self.targets,
            stations_df.select(LOCALITY_JOIN_KEYS).distinct(),
            LOCALITY_JOIN_KEYS,
            ["target_id"],
            "left_semi",
        )


def add_parameters(warehouse: Warehouse, parameters: Sequence[Parameter]) -> None:
    """Add pollutants to the monitored parameters, skipping any whose ID or name already exists."""
    ids = [parameter.parameter_id for parameter in parameters]
    names = [parameter.parameter_name for parameter in parameters]
    max_key, *existing_values = warehouse.parameters.agg(
        zeroifnull(F.max("parameter_sk")),
        collect_set(when(col("parameter_id").isin(ids), col("parameter_id"))),
        collect_set(when(col("parameter_name").isin(names), col("parameter_name"))),
    ).first()
    ids, names = map(set, existing_values)
    new_rows = []
    for parameter in parameters:
        if (
            len(parameter.parameter_name) > MAX_LENGTH["parameter"]
            or len(parameter.unit) > MAX_LENGTH["unit"]
        ):
            raise ValueError(f"The name or unit of {parameter} is too long to store")
        if parameter.parameter_id not in ids and parameter.parameter_name not in names:
            ids.add(parameter.parameter_id)
            names.add(parameter.parameter_name)
            new_rows.append(
                struct(*map(lit, (max_key + len(new_rows) + 1, *parameter)))
            )
    if new_rows:
        new_df = warehouse.spark.range(1, numPartitions=1).select(
            inline(array(*new_rows))
        )
        merged_df = merge.append_strict(
            warehouse.parameters, new_df.toDF(*PARAMETERS.columns), PARAMETERS.key
        )
        warehouse.table(PARAMETERS).replace(merged_df)


def load_countries(
    warehouse: Warehouse, targets_df: DataFrame, landing: Dataset
) -> DataFrame:
    """Insert any new countries referenced by the targets, and return the resolved targets."""
    source_countries_df = countries.scan_countries(landing.country_pages)
    resolved_df = materialize(
        countries.resolve_targets(targets_df, warehouse.countries, source_countries_df),
        "targets",
    )
    new_df = resolved_df.filter("status = 'inserted'").select(countries.COUNTRY_COLUMNS)

    def insert_new_countries() -> None:
        if not new_df.isEmpty():
            keyed_df = assign_keys(
                new_df.distinct(), warehouse.countries, ["country_id"], "country_sk"
            )
            merged_df = merge.insert_if_absent(
                warehouse.countries, keyed_df.select(COUNTRIES.columns), ["country_id"]
            )
            warehouse.table(COUNTRIES).replace(merged_df)

    run_in_background(insert_new_countries)
    return resolved_df


def prepare_listing(
    warehouse: Warehouse, targets_df: DataFrame, landing: Dataset
) -> Listing:
    """Load the targets' countries and parse the station listings, quarantining invalid records."""
    spark = warehouse.spark

    def parse_stations() -> DataFrame:
        records_df = stations.station_records(landing.location_pages)
        run_in_background(lambda: quarantine.quarantine_stations(warehouse, records_df))
        return materialize(stations.get_current_stations(records_df), "listed-stations")

    listing = Listing(
        *run_concurrently(
            spark,
            lambda: load_countries(warehouse, targets_df, landing),
            parse_stations,
        )
    )
    run_in_background(
        lambda: quarantine.quarantine_targets(
            warehouse, listing.targets, listing.stations
        )
    )
    return listing


def load_localities(warehouse: Warehouse, listing: Listing) -> DataFrame:
    """Upsert the target localities that have a listed station, and return them with `locality_sk` and `is_new`.

    Existing localities keep their spelling; only their country name is updated.
    """
    existing_df = warehouse.localities
    requested_df = merge.first_row_per_key(
        listing.targets_with_stations(valid_only=False).select(
            *LOCALITY_BUSINESS_KEY, "target_id", "locality_name", "country_name"
        ),
        LOCALITY_BUSINESS_KEY,
        ["target_id"],
    )
    normalized_df = existing_df.withColumn("locality_key", name_key("locality_name"))
    keyed_df = assign_keys(
        requested_df, normalized_df, LOCALITY_BUSINESS_KEY, "locality_sk"
    )
    warehouse.table(LOCALITIES).replace(
        merge.upsert(existing_df, keyed_df, LOCALITIES.key, ["country_name"])
    )
    return keyed_df


def load_stations(warehouse: Warehouse, listing: Listing) -> DataFrame:
    """Upsert the target localities, then their valid stations. Returns the stations with `station_sk` and `is_new`.

    Existing stations have their attributes overwritten, even with nulls, but keep their original locality.
    Every loaded station gets a watermark row for each monitored pollutant.
    """
    localities_df = load_localities(warehouse, listing).select(
        *LOCALITY_BUSINESS_KEY, "locality_sk"
    )
    locality_lookup_df = (
        listing.targets.select("country_id", *LOCALITY_BUSINESS_KEY)
        .distinct()
        .join(localities_df, LOCALITY_BUSINESS_KEY)
    )
    target_stations_df = join_lookup(
        listing.stations.filter("valid"),
        locality_lookup_df,
        LOCALITY_JOIN_KEYS,
        ["station_id"],
    )
    existing_df = warehouse.stations
    members_df = target_stations_df.select(
        "station_id", *STATION_ATTRIBUTES, "locality_sk"
    )
    keyed_df = assign_keys(members_df, existing_df, ["station_id"], "station_sk")
    warehouse.table(STATIONS).replace(
        merge.upsert(existing_df, keyed_df, STATIONS.key, STATION_ATTRIBUTES)
    )
    watermarks.seed_watermarks(warehouse, keyed_df, warehouse.parameters)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Loaded %d stations, %d of them new",
            keyed_df.count(),
            keyed_df.filter("is_new").count(),
        )
    return keyed_df


def merge_duplicate_localities(warehouse: Warehouse) -> DataFrame:
    """Deduplicate localities by business key, keeping the oldest, and return each one's surviving record.

    Stations are reassigned before the duplicates are deleted, so a failure in between leaves no orphans.
    """
    localities_df = warehouse.localities
    stations_df = warehouse.stations
    normalized_df = localities_df.withColumn("locality_key", name_key("locality_name"))
    survivors_df = normalized_df.groupBy(*LOCALITY_BUSINESS_KEY).agg(
        F.min("locality_sk").alias("surviving_sk"),
        min_by("locality_name", "locality_sk").alias("surviving_name"),
    )
    survivor_map_df = materialize(
        join_lookup(
            normalized_df, survivors_df, LOCALITY_BUSINESS_KEY, ["locality_sk"]
        ),
        "locality-fates",
    )
    duplicates_df = survivor_map_df.filter("surviving_sk != locality_sk").select(
        "locality_sk", "surviving_sk"
    )
    mapped_stations_df = join_lookup(
        stations_df, duplicates_df, ["locality_sk"], ["station_sk"], "left"
    )
    warehouse.table(STATIONS).replace(
        mapped_stations_df.withColumn(
            "locality_sk", coalesce("surviving_sk", "locality_sk")
        )
    )
    warehouse.table(LOCALITIES).replace(
        survivor_map_df.filter("surviving_sk = locality_sk")
    )

    moved_counts_df = mapped_stations_df.groupBy("locality_sk").agg(
        count("surviving_sk").alias("stations_moved")
    )
    return survivor_map_df.join(moved_counts_df, "locality_sk", "left").selectExpr(
        "locality_sk",
        "surviving_sk",
        "surviving_name",
        "coalesce(stations_moved, 0) as stations_moved",
    )
