"""Per-series watermarks for incremental loads. These are table rows, not Spark's streaming watermarks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, greatest

from hazemark.functions.times import as_utc
from hazemark.operators.joins import join_lookup
from hazemark.schema import SERIES_KEY, WATERMARKS
from hazemark.session import materialize
from hazemark.sources.dataset import Warehouse


def build_series_grid(stations: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return the cross product of `station_sk` and `parameter_sk`, including pairs with no matching sensor."""
    parameter_keys = parameters.agg(collect_list("parameter_sk")).scalar()
    return stations.withColumn("keys", parameter_keys).select(
        "station_sk", explode("keys").alias("parameter_sk")
    )


def with_parameter_name(series: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add the `parameter` name used by facts, looked up by the watermark's `parameter_sk`; null if unmatched."""
    parameter_names = parameters.selectExpr(
        "parameter_sk", "parameter_name as parameter"
    )
    return join_lookup(
        series, parameter_names, ["parameter_sk"], ["station_sk"], "left"
    )


def seed_watermarks(
    warehouse: Warehouse, stations: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Insert a null watermark for each station and parameter pair with no row, and return the inserted rows."""
    null_watermarks = build_series_grid(stations, parameters).selectExpr(
        "*", "timestamp(null) as last_updated_at"
    )
    return warehouse.table(WATERMARKS).append_absent(
        materialize(null_watermarks, "series")
    )


def compute_batch_statistics(readings: DataFrame) -> DataFrame:
    """Compute the `batch_rows` count and `batch_latest` timestamp per series. Expects one row per fact key."""
    return readings.groupBy(*WATERMARKS.key).agg(
        count("*").alias("batch_rows"),
        F.max("measurement_timestamp").alias("batch_latest"),
    )


def advance_watermarks(warehouse: Warehouse, statistics: DataFrame) -> None:
    """Advance each stored watermark to its series' `batch_latest`. Never moves a watermark back or inserts rows."""
    joined = warehouse.watermarks.join(statistics, list(WATERMARKS.key), "left")
    warehouse.table(WATERMARKS).replace(
        joined.withColumn(
            "last_updated_at", greatest("last_updated_at", "batch_latest")
        )
    )


def advance_watermarks_sparse(warehouse: Warehouse, statistics: DataFrame) -> None:
    """Like `advance_watermarks`, but upsert only the affected rows. Suits batches that cover few of the series."""
    joined = warehouse.watermarks.join(statistics, list(WATERMARKS.key))
    advanced = joined.select(
        *WATERMARKS.key,
        greatest("last_updated_at", "batch_latest").alias("last_updated_at"),
    )
    warehouse.table(WATERMARKS).upsert(advanced)


def rebuild_watermarks(
    warehouse: Warehouse, failed_series: DataFrame, run_time: datetime
) -> None:
    """Reset each monitored series' watermark to its latest fact up to `run_time`, or null if it has none.

    This repairs missing or incorrect load state, and is the only step that may move a watermark back.
    Future-dated facts are excluded, since a watermark in the future would stop a series from loading.
    Watermarks of `failed_series` never advance, because the failed sensor's readings still need to be loaded.
    """
    parameters = warehouse.parameters
    key = list(WATERMARKS.key)
    latest_timestamps = (
        warehouse.facts.filter(col("measurement_timestamp") <= as_utc(run_time))
        .groupBy(*SERIES_KEY)
        .agg(F.max("measurement_timestamp").alias("latest"))
    )
    rebuilt = (
        with_parameter_name(
            build_series_grid(warehouse.stations, parameters), parameters
        )
        .join(latest_timestamps, list(SERIES_KEY), "left")
        .join(warehouse.watermarks, key, "left")
        .join(failed_series.selectExpr(*key, "true as is_held").distinct(), key, "left")
        .selectExpr(
            *key,
            """case when is_held is null or latest is null or latest < last_updated_at then latest
                    else last_updated_at end as last_updated_at""",
        )
    )
    warehouse.table(WATERMARKS).upsert(materialize(rebuilt, "watermarks"))
