"""Data quality checks for fetches and loads, computed from the landed pages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from hazemark.functions.numbers import exact_mean, round_half_up
from hazemark.functions.times import utc_date
from hazemark.ingest import readings
from hazemark.ingest.sensors import monitored_sensors
from hazemark.ingest.stations import LOCALITY_JOIN_KEYS
from hazemark.operators import merge
from hazemark.operators.joins import join_lookup, tiled_join
from hazemark.reports.scope import filter_to_batch_dates
from hazemark.schema import FACTS, PARAMETERS, SERIES_KEY
from hazemark.session import materialize
from hazemark.sources.pages import decode_pages, summarise_fetches, latest_fetches


def _decode_page_metadata(pages: DataFrame) -> DataFrame:
    """Decode only the fields needed to detect failures and count records."""
    return decode_pages(pages, "struct<>")


def get_latest_sensor_fetches(measurement_pages: DataFrame) -> DataFrame:
    """Return each sensor's latest fetch with a `failed` flag. Pages from earlier fetches are not parsed."""
    latest_times = measurement_pages.groupBy("sensor_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    pages = join_lookup(
        measurement_pages, latest_times, latest_times.columns, ["page"], "left_semi"
    )
    return latest_fetches(_decode_page_metadata(pages), "sensor_id")


def fetch_health(page_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count failed, unfinished (stopped after a full page) and empty fetches per page table and day."""
    fetch_summaries = [
        summarise_fetches(_decode_page_metadata(pages)).select(
            lit(name).alias("source_table"),
            "fetched_at",
            "failed",
            "unfinished",
            "page_count",
            "record_count",
        )
        for name, pages in page_tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, fetch_summaries)
        .groupBy("source_table", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("fetches"),
            F.sum("page_count").alias("page_count"),
            count_if("failed").alias("failed_fetches"),
            expr("count_if(not failed and unfinished) as unfinished_fetches"),
            expr("count_if(not failed and record_count = 0) as empty_fetches"),
            expr("sum(if(failed, 0, record_count)) as record_count"),
        )
    )


def _count_sensors_per_station(
    sensors: DataFrame, parameters: DataFrame, per_sensor: DataFrame, agg_expr: Column
) -> DataFrame:
    """Count total and monitored sensors per station with sensors, applying `agg_expr` to the monitored ones."""
    sensors = materialize(sensors, "sensors")
    sensor_counts = sensors.groupBy("station_id").agg(count("*").alias("sensors_found"))
    monitored_stats = (
        join_lookup(
            monitored_sensors(sensors, parameters),
            per_sensor,
            ["sensor_id"],
            ["station_id"],
            "left",
        )
        .groupBy("station_id")
        .agg(count("*").alias("sensors_relevant"), agg_expr)
    )
    return sensor_counts.join(monitored_stats, "station_id", "left")


def compute_station_load_status(
    stations: DataFrame,
    sensors: DataFrame,
    parameters: DataFrame,
    measurement_pages: DataFrame,
) -> DataFrame:
    """Return each stored station's load status: `ok`, or the first failure reason that applies."""
    return compute_load_status_from_fetches(
        stations, sensors, parameters, get_latest_sensor_fetches(measurement_pages)
    )


def compute_load_status_from_fetches(
    stations: DataFrame, sensors: DataFrame, parameters: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Like `compute_station_load_status`, but with each sensor's latest fetch precomputed in `fetches`."""
    count_cols = ["sensors_found", "sensors_relevant", "sensors_failed"]
    per_station = _count_sensors_per_station(
        sensors, parameters, fetches, count_if("failed").alias("sensors_failed")
    )
    status = (
        when(col("sensors_found") == 0, "no_sensors")
        .when(lit(parameters.isEmpty()), "no_parameters")
        .when(col("sensors_relevant") == 0, "no_relevant_sensors")
        .when(col("sensors_failed") > 0, "fetch_failed")
        .otherwise("ok")
    )
    return (
        stations.join(per_station, "station_id", "left")
        .fillna(0, count_cols)
        .select(
            "station_sk",
            "station_id",
            *count_cols,
            status.alias("status"),
            (status == "ok").alias("succeeded"),
        )
    )


def coverage_counts(
    resolved_targets: DataFrame,
    current_stations: DataFrame,
    sensors: DataFrame,
    parameters: DataFrame,
    measurement_pages: DataFrame,
) -> DataFrame:
    """Count each target's stations, sensors and readings at each pipeline stage.

    Counts are aggregated per locality, so targets that share a locality add no extra work.
    """
    loaded_count_cols = ["sensors_found", "sensors_relevant", "readings_fetched"]
    record_counts = (
        summarise_fetches(_decode_page_metadata(measurement_pages))
        .filter("not failed")
        .groupBy("sensor_id")
        .agg(F.sum("record_count").alias("records"))
    )
    per_station = _count_sensors_per_station(
        sensors, parameters, record_counts, F.sum("records").alias("readings_fetched")
    )
    per_locality = (
        current_stations.join(per_station, "station_id", "left")
        .groupBy(LOCALITY_JOIN_KEYS)
        .agg(
            count("*").alias("stations_matched"),
            count_if("valid").alias("stations_loaded"),
            *[
                expr(f"sum({column}) filter (where valid) as {column}")
                for column in loaded_count_cols
            ],
        )
    )
    per_target = join_lookup(
        resolved_targets, per_locality, LOCALITY_JOIN_KEYS, ["target_id"], "left"
    )
    return per_target.select(
        "target_id", "stations_matched", "stations_loaded", *loaded_count_cols
    ).fillna(0)


def compute_parameter_coverage(parameters: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count sensors, stations and sensors with a unit mismatch for each monitored pollutant."""
    coverage = (
        monitored_sensors(sensors, parameters)
        .groupBy("parameter_sk")
        .agg(
            count("*").alias("sensors"),
            count_distinct("station_id").alias("stations"),
            count_if("unit_differs").alias("sensors_in_other_unit"),
        )
    )
    return (
        parameters.select(PARAMETERS.columns)
        .join(coverage, "parameter_sk", "left")
        .fillna(0)
    )


def refetch_plan(ranges: DataFrame, measurement_pages: DataFrame) -> DataFrame:
    """Return the pending ranges to retry because the sensor's latest fetch is missing, failed or unfinished."""
    latest = merge.last_row_per_key(
        summarise_fetches(_decode_page_metadata(measurement_pages)),
        ["sensor_id"],
        ["fetched_at"],
    )
    return (
        join_lookup(
            ranges.filter("range_start <= range_end"),
            latest,
            ["sensor_id"],
            ["station_sk"],
            "left",
        )
        .selectExpr(
            "station_sk",
            "sensor_id",
            "range_start",
            "range_end",
            "fetched_at as last_fetched_at",
            """case when fetched_at is null then 'never_fetched'
                    when failed then 'failed'
                    when unfinished then 'unfinished' end as reason""",
        )
        .filter("reason is not null")
    )


def late_readings_missed(
    valid_readings: DataFrame, ranges: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count each series' landed readings older than its watermark, and how many of them are new or revised."""
    enriched = readings.enrich_readings(valid_readings, ranges)
    skipped = readings.deduplicate_by_fact_key(
        enriched.filter("measurement_timestamp < range_start")
    )
    skipped = materialize(skipped.select(*FACTS.key, "value"), "skipped")
    return (
        merge.get_affected_rows(
            filter_to_batch_dates(facts, skipped), skipped, FACTS.key, ["value"]
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("skipped_readings"),
            expr("count_if(old_value is null) as missing_readings"),
            expr("count_if(old_value != value) as revised_readings"),
            expr("min(measurement_timestamp) filter (where changed) as oldest_missed"),
        )
    )


def compute_sensor_agreement(
    sensors: DataFrame, measurement_pages: DataFrame
) -> DataFrame:
    """Compute pairwise differences between sensors that measure the same pollutant at the same station.

    Pairs are built within each station's sensor list. Readings are joined on sensor and timestamp, so
    each has at most one match per pair. Only the pages of paired sensors are parsed.
    """
    sensors = materialize(sensors, "sensors")
    series_cols = ["station_id", "parameter_sk"]
    pair_cols = ["first_sensor_id", "second_sensor_id"]
    first_sensors = sensors.selectExpr(
        *series_cols,
        "parameter",
        "sensor_id as first_sensor_id",
        "list_index as first_index",
    )
    second_sensors = sensors.selectExpr(
        *series_cols, "sensor_id as second_sensor_id", "list_index as second_index"
    )
    pairs = tiled_join(first_sensors, second_sensors, series_cols).filter(
        "first_index < second_index"
    )
    pairs = materialize(pairs, "sensor-pairs")

    paired_ids = (
        pairs.selectExpr("first_sensor_id as sensor_id")
        .union(pairs.select("second_sensor_id"))
        .distinct()
    )
    paired_pages = join_lookup(
        measurement_pages,
        paired_ids,
        ["sensor_id"],
        ["fetched_at", "page"],
        "left_semi",
    )
    deduplicated = materialize(
        readings.deduplicate_by_sensor_time(
            readings.parse_readings(paired_pages).passing
        ),
        "readings",
    )
    first_readings, second_readings = (
        deduplicated.selectExpr(
            f"sensor_id as {side}_sensor_id",
            "measurement_timestamp",
            f"value as {side}_value",
        )
        for side in ("first", "second")
    )
    difference = col("second_value") - col("first_value")
    pair_stats = (
        tiled_join(
            first_readings, pairs.select(pair_cols).distinct(), ["first_sensor_id"]
        )
        .join(second_readings, ["second_sensor_id", "measurement_timestamp"])
        .groupBy(pair_cols)
        .agg(
            count("*").alias("shared_readings"),
            round_half_up(exact_mean(F.sum(difference), count("*")), 4, 12).alias(
                "mean_difference"
            ),
            round_half_up(
                exact_mean(F.sum(F.abs(difference)), count("*")), 4, 12
            ).alias("mean_abs_difference"),
        )
    )
    return (
        pairs.join(pair_stats, pair_cols, "left")
        .fillna(0, "shared_readings")
        .select(
            "station_id",
            *pair_cols,
            "parameter",
            "shared_readings",
            "mean_difference",
            "mean_abs_difference",
        )
    )
