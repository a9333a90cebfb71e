"""Fetch the source data required to load a set of targets."""

import logging
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hazemark.ingest import countries, sensors, stations
from hazemark.ingest.stations import LOCALITY_JOIN_KEYS
from hazemark.operators.joins import join_lookup
from hazemark.schema import (
    COUNTRY_PAGES,
    LOCATION_PAGES,
    MEASUREMENT_PAGES,
    PAGE_TABLES,
    SENSOR_PAGES,
)
from hazemark.session import materialize
from hazemark.sources import fetch
from hazemark.sources.dataset import Dataset, SingleRunLanding
from hazemark.sources.fetch import Fetcher
from hazemark.sources.http import SourceError
from hazemark.sources.pages import decode_pages, get_fetch_key, summarise_fetches

log = logging.getLogger(__name__)


def fetch_targets(
    fetcher: Fetcher, dataset: Dataset, targets_df: DataFrame, run_time: datetime
) -> SingleRunLanding:
    """Fetch the country list and the targets' station listings, sensors and readings into the landing zone.

    Each step builds its requests from the previous step's pages, skipping stations outside the targets,
    unmonitored sensors, and readings before the series' watermark in `dataset` or after `run_time`.
    Pages are stamped with wall-clock time, so a retry with the same `run_time` counts as a separate
    fetch. Returns the fetched pages. Raises `SourceError` if the country list cannot be fetched.
    """
    run_landing = SingleRunLanding(
        fetcher.landing.spark, fetcher.landing.folder, datetime.now(timezone.utc)
    )
    fetcher.land(
        fetch.build_country_requests(run_landing.spark),
        COUNTRY_PAGES,
        run_landing.fetched_at,
    )
    if (
        not decode_pages(run_landing.country_pages, "struct<>")
        .filter("failed")
        .isEmpty()
    ):
        cause = (
            run_landing.country_pages.agg(F.max("error")).first()[0]
            or "its answer is no JSON object"
        )
        raise SourceError(f"The source did not deliver the country list: {cause}")

    resolved_df = countries.resolve_targets(
        targets_df,
        dataset.countries,
        countries.scan_countries(run_landing.country_pages),
    )
    localities_df = materialize(
        resolved_df.select(LOCALITY_JOIN_KEYS).dropna().distinct(), "places"
    )
    fetcher.land(
        fetch.build_location_requests(localities_df),
        LOCATION_PAGES,
        run_landing.fetched_at,
    )

    valid_stations_df = stations.get_current_stations(
        stations.station_records(run_landing.location_pages)
    ).filter("valid")
    target_stations_df = join_lookup(
        valid_stations_df,
        localities_df,
        LOCALITY_JOIN_KEYS,
        ["station_id"],
        "left_semi",
    )
    station_ids_df = materialize(target_stations_df.select("station_id"), "stations")
    fetcher.land(
        fetch.build_sensor_requests(station_ids_df),
        SENSOR_PAGES,
        run_landing.fetched_at,
    )

    # A new station has no surrogate key and therefore no watermark, so it gets the initial load range.
    keyed_df = station_ids_df.join(dataset.stations, "station_id", "left")
    ranges_df = sensors.plan_fetch_ranges(
        run_landing.sensor_pages,
        dataset.parameters,
        keyed_df,
        dataset.watermarks,
        run_time,
    )
    fetcher.land(
        fetch.build_measurement_requests(ranges_df),
        MEASUREMENT_PAGES,
        run_landing.fetched_at,
    )

    error_dfs = [
        run_landing.read(table).select(lit(table.name).alias("kind"), "error")
        for table in PAGE_TABLES
    ]
    for table_name, count in (
        reduce(DataFrame.union, error_dfs).dropna().groupBy("kind").count().collect()
    ):
        log.warning("%d request(s) for %s kept failing", count, table_name)
    return run_landing


def landed_fetches(landing: Dataset) -> DataFrame:
    """Return one row per fetch in the four page tables: requested ID, page and record counts, and `failed` flag."""

    def summarise_table(table_name: str, pages_df: DataFrame) -> DataFrame:
        requested_id = (
            fetch_key[0]
            if len(fetch_key := get_fetch_key(pages_df)) > 1
            else "bigint(null)"
        )
        return summarise_fetches(decode_pages(pages_df, "struct<>")).selectExpr(
            f"'{table_name}' as source_table",
            f"{requested_id} as requested_id",
            "page_count",
            "record_count",
            "failed",
        )

    return reduce(
        DataFrame.unionByName,
        [summarise_table(table.name, landing.read(table)) for table in PAGE_TABLES],
    )
