"""Named queries that run a job on a scratch copy of a folder's tables and return its output."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hazemark.defaults import MICROGRAMS_PER_M3, RUN_TIME, Parameter
from hazemark.ingest.countries import COUNTRY_COLUMNS
from hazemark.ingest.feed import get_latest_records, filter_valid_records
from hazemark.ingest.stations import STATION_ATTRIBUTES
from hazemark.operators import merge
from hazemark.operators.joins import join_batch, join_lookup
from hazemark.plans import (
    daily_summary,
    dimensions,
    feed_merges,
    measurements,
    quarantine,
    runs,
    watermarks,
)
from hazemark.plans.intake import ingest_measurements
from hazemark.reports.scope import enrich_facts, filter_to_batch_dates
from hazemark.schema import FACTS, SERIES_KEY, VALUE_SUM_TYPE, WATERMARKS
from hazemark.session import materialize, side_steps
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sources.sql_views import publish_views, published_inventory

SULPHUR_DIOXIDE = Parameter(6, "so2", MICROGRAMS_PER_M3)


def _create_working_copy(spark: SparkSession, folder: str) -> tuple[Dataset, Warehouse]:
    data = Dataset(spark, folder)
    return data, Warehouse.copy_of(data)


def _with_match_flag(
    df: DataFrame, batch: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` to `df` that is true for rows whose key appears in `batch`."""
    joined = join_batch(df, batch.selectExpr(*key, f"true as {flag_column}"), key)
    return joined.selectExpr(*df.columns, f"{flag_column} is not null as {flag_column}")


def _with_action(dimension: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Add the merge `action` that the load applied to each row of a stored dimension."""
    is_new = col("is_new")
    action = (
        when(is_new, merge.INSERTED).when(~is_new, merge.UPDATED).otherwise(merge.KEPT)
    )
    return dimension.join(loaded.select(key, "is_new"), key, "left").select(
        *dimension.columns, action.alias("action")
    )


def _with_fact_totals(
    series: DataFrame, parameters: DataFrame, facts: DataFrame
) -> DataFrame:
    """Add `fact_count` and `value_sum` to rows that have a `station_sk` and a `parameter_sk`."""
    totals = facts.groupBy(*SERIES_KEY).agg(
        count("*").alias("fact_count"),
        F.sum("value").cast(VALUE_SUM_TYPE).alias("value_sum"),
    )
    return (
        watermarks.with_parameter_name(series, parameters)
        .join(totals, list(SERIES_KEY), "left")
        .fillna(0, "fact_count")
    )


def _compare_watermarks(data: Dataset, warehouse: Warehouse) -> DataFrame:
    previous_watermarks = data.watermarks.withColumnRenamed(
        "last_updated_at", "previous_watermark"
    )
    return warehouse.watermarks.join(previous_watermarks, list(WATERMARKS.key), "left")


def full_run(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full pipeline: load every target from the landed pages and return its three reports."""
    data, warehouse = _create_working_copy(spark, folder)
    return runs.full_run(warehouse, data, data.targets, run_time)


def first_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load into an empty warehouse and return the facts with their station and locality."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    runs.initialise(warehouse)
    runs.load_targets(warehouse, data, data.targets, run_time)
    return enrich_facts(
        warehouse.facts, warehouse.stations, warehouse.localities
    ).select(
        "station_id",
        "parameter",
        "measurement_timestamp",
        "value",
        "unit",
        "locality_name",
        "country_code",
    )


def insights_report(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the three reports for every target from the stored tables, flagging those without data."""
    data = Dataset(spark, folder)
    return runs.report(data, data.targets, run_time)


def resolve_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing countries and return each target's resolved country."""
    data, warehouse = _create_working_copy(spark, folder)
    resolved = dimensions.load_countries(warehouse, data.targets, data).select(
        "target_id", "status", "country_id"
    )
    enriched = join_lookup(
        resolved, warehouse.countries, ["country_id"], ["target_id"], "left"
    )
    return enriched.select("target_id", "status", "country_sk", *COUNTRY_COLUMNS)


def load_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the targets' localities and return the locality table."""
    data, warehouse = _create_working_copy(spark, folder)
    loaded = dimensions.load_localities(
        warehouse, dimensions.prepare_listing(warehouse, data.targets, data)
    )
    return _with_action(warehouse.localities, loaded, "locality_sk")


def load_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the targets' stations and return the station table with each station's locality."""
    data, warehouse = _create_working_copy(spark, folder)
    loaded = dimensions.load_stations(
        warehouse, dimensions.prepare_listing(warehouse, data.targets, data)
    )
    stations = _with_action(warehouse.stations, loaded, "station_sk")
    return join_lookup(
        stations, warehouse.localities, ["locality_sk"], ["station_sk"], "left"
    ).select(
        "station_id",
        "station_sk",
        *STATION_ATTRIBUTES,
        "locality_name",
        "country_code",
        "action",
    )


def merge_duplicate_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate localities stored under different spellings and return the outcome for each locality."""
    _, warehouse = _create_working_copy(spark, folder)
    return dimensions.merge_duplicate_localities(warehouse)


def incremental_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load every stored station incrementally from its watermarks and return the fact table."""
    data, warehouse = _create_working_copy(spark, folder)
    runs.incremental_load(warehouse, data, run_time)
    return warehouse.facts.select(FACTS.columns)


def load_restart(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a failure between the fact and watermark writes, rerun the load, and return each series' state."""
    data, interrupted = _create_working_copy(spark, folder)
    with side_steps(spark):
        ingested = ingest_measurements(interrupted, data, interrupted.parameters)
        batch = measurements.prepare_batch(
            interrupted, ingested, interrupted.stations, run_time
        )
        measurements.write_facts(interrupted, batch)

    warehouse = Warehouse(spark, interrupted.folder, origin=data)
    runs.incremental_load(warehouse, data, run_time)
    return _with_fact_totals(
        _compare_watermarks(data, warehouse), warehouse.parameters, warehouse.facts
    ).select(
        *WATERMARKS.key,
        "previous_watermark",
        "last_updated_at",
        "fact_count",
        "value_sum",
    )


def add_monitored_parameter(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    parameter: Parameter = SULPHUR_DIOXIDE,
) -> DataFrame:
    """Run the initial load of a newly monitored pollutant and return its fact totals and watermark per station."""
    data, warehouse = _create_working_copy(spark, folder)
    parameter_df = runs.start_monitoring(warehouse, data, parameter, run_time)
    watermarks_df = join_lookup(
        warehouse.watermarks,
        parameter_df,
        ["parameter_sk"],
        ["station_sk"],
        "left_semi",
    )
    parameter_names = [row.parameter_name for row in parameter_df.take(1)]
    totals = _with_fact_totals(
        watermarks_df,
        parameter_df,
        warehouse.facts.filter(col("parameter").isin(parameter_names)),
    )
    return (
        warehouse.stations.join(totals, "station_sk", "left")
        .fillna(0, "fact_count")
        .select("station_sk", "fact_count", "value_sum", "last_updated_at")
    )


def backfill_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill all landed readings, ignoring watermarks, and return the changed facts."""
    data, warehouse = _create_working_copy(spark, folder)
    return measurements.backfill_readings(warehouse, data, run_time)


def rejected_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined readings with their lineage and rejection reason."""
    data, warehouse = _create_working_copy(spark, folder)
    measurements.parse_and_quarantine_pages(warehouse, data.measurement_pages)
    return warehouse.read(quarantine.REJECTED_READINGS).select(
        *quarantine.REJECTED_READINGS.key, "reason"
    )


def seed_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Seed missing watermarks for every stored station and monitored pollutant, and return the watermark table."""
    _, warehouse = _create_working_copy(spark, folder)
    inserted = watermarks.seed_watermarks(
        warehouse, warehouse.stations, warehouse.parameters
    )
    return _with_match_flag(warehouse.watermarks, inserted, WATERMARKS.key, "inserted")


def advance_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Advance watermarks to the feed's latest valid readings and return all previous and current values."""
    data, warehouse = _create_working_copy(spark, folder)
    statistics = feed_merges.advance_watermarks_from_feed(warehouse, data.feed)
    return (
        _compare_watermarks(data, warehouse)
        .join(statistics, list(WATERMARKS.key), "left")
        .fillna(0, "batch_rows")
        .select(
            *WATERMARKS.key,
            "batch_rows",
            "batch_latest",
            "previous_watermark",
            "last_updated_at",
        )
    )


def rebuild_watermarks(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild watermarks from the stored facts and return all previous and current values."""
    data, warehouse = _create_working_copy(spark, folder)
    runs.repair_watermarks(warehouse, data, run_time)
    return _compare_watermarks(data, warehouse).select(
        *WATERMARKS.key, "previous_watermark", "last_updated_at"
    )


def check_feed_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed into accepted and rejected deliveries, and return the rejected ones with all their reasons."""
    data, warehouse = _create_working_copy(spark, folder)
    feed_merges.split_feed(warehouse, data.feed)
    return warehouse.read(quarantine.REJECTED_DELIVERIES).select(
        "delivery_id", "reason"
    )


def upsert_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed and return the fact table."""
    data, warehouse = _create_working_copy(spark, folder)
    feed_merges.upsert_feed(warehouse, data.feed)
    return warehouse.facts.select(FACTS.columns)


def upsert_affected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts that upserting the feed would affect, with old and new values. Nothing is stored."""
    data = Dataset(spark, folder)
    valid = filter_valid_records(data.feed, data.stations).drop("received_at")
    batch = materialize(get_latest_records(valid).select(FACTS.columns), "deliveries")
    return merge.get_affected_rows(
        filter_to_batch_dates(data.facts, batch), batch, FACTS.key, ["value", "unit"]
    )


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert feed readings with new keys, leaving existing facts unchanged, and return the inserted rows."""
    data, warehouse = _create_working_copy(spark, folder)
    return feed_merges.insert_absent_feed(warehouse, data.feed)


def update_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Update existing facts with the feed's values and return the fact table with matched rows flagged."""
    data, warehouse = _create_working_copy(spark, folder)
    updated = feed_merges.update_fact_values(warehouse, data.feed)
    return _with_match_flag(
        warehouse.facts.select(FACTS.columns), updated, FACTS.key, "matched"
    )


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's conflict-free daily batches and return each batch's outcome and key conflict count."""
    data, warehouse = _create_working_copy(spark, folder)
    return feed_merges.append_conflict_free_batches(warehouse, data.feed)


def publish_sql_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse as SQL views, upsert the feed, republish, and return the inventory of the views."""
    data, warehouse = _create_working_copy(spark, folder)
    database = f"hazemark_{uuid.uuid4().hex[:12]}"
    warehouse.create_tables()
    try:
        publish_views(warehouse, database)
        feed_merges.upsert_feed(warehouse, data.feed)
        publish_views(warehouse, database)
        return materialize(published_inventory(spark, database), "inventory")
    finally:
        spark.sql(f"drop database if exists {database} cascade")


def refresh_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed and return the daily summary with refreshed rows flagged."""
    data, warehouse = _create_working_copy(spark, folder)
    daily_summary.build_summary(warehouse)
    refreshed = daily_summary.refresh_summary(
        warehouse, feed_merges.upsert_feed(warehouse, data.feed)
    )
    summary = daily_summary.DAILY_SUMMARY
    return _with_match_flag(
        warehouse.read(summary), refreshed, summary.key, "refreshed"
    )
