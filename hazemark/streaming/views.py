"""Materialized views maintained incrementally from the feed.

A correction can retract a value of any age, which streaming aggregations do not support. These jobs
store their state in date-partitioned tables instead. Each batch reads only the affected partitions
and recomputes only the affected groups.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    lag,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from hazemark.defaults import NO2_PERIOD, PM25_LIMIT
from hazemark.functions.numbers import exact_mean, round_half_up
from hazemark.functions.times import epoch_hour, hour_start, utc_date
from hazemark.ingest.feed import get_latest_records
from hazemark.operators.joins import join_lookup, tiled_join
from hazemark.reports import scope
from hazemark.schema import FACTS, FEED, VALUE_TYPE, Table
from hazemark.session import materialize
from hazemark.sources.stored import StoredTable
from hazemark.streaming.runner import Job, append_to_journal

ARCHIVE = Table(
    "feed_archive",
    FEED.types,
    FEED.key,
    dated_by="received_at",
    date_column="received_date",
)
HOURLY_MEANS = Table(
    "hourly_means",
    {
        "locality_sk": "bigint",
        "parameter": "string",
        "hour_start": "timestamp",
        "reading_count": "bigint",
        "mean_value": "decimal(10,2)",
        "max_value": VALUE_TYPE,
    },
    key=("locality_sk", "parameter", "hour_start"),
    dated_by="hour_start",
)
SLIDING_MEANS = Table(
    "sliding_means",
    {
        "station_sk": "bigint",
        "period_start": "timestamp",
        "period_end": "timestamp",
        "reading_count": "bigint",
        "mean_value": "decimal(10,2)",
    },
    key=("station_sk", "period_start"),
    dated_by="period_start",
)
HIGH_HOURS = Table(
    "high_hours",
    {
        "station_sk": "bigint",
        "hour_start": "timestamp",
        "first_reading": "timestamp",
        "last_reading": "timestamp",
        "reading_count": "bigint",
        "peak_value": VALUE_TYPE,
    },
    key=("station_sk", "hour_start"),
    dated_by="hour_start",
)
POLLUTANT_PAIRS = Table(
    "pollutant_pairs",
    {
        "pm25_delivery_id": "bigint",
        "no2_delivery_id": "bigint",
        "station_sk": "bigint",
        "measurement_timestamp": "timestamp",
        "pm25_value": VALUE_TYPE,
        "no2_value": VALUE_TYPE,
    },
    key=("pm25_delivery_id", "no2_delivery_id"),
    dated_by="measurement_timestamp",
)

_READING_COLUMNS = ["delivery_id", *FACTS.key, "value"]


def _get_journal_table(job: Job, batch_df: DataFrame) -> StoredTable:
    return job.state.table(
        Table(
            "journal",
            dict(batch_df.dtypes),
            ("station_sk", "delivery_id"),
            FACTS.dated_by,
        )
    )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", hour_start(epoch_hour()))


def _count_and_mean_exprs() -> list[Column]:
    return [
        count("*").alias("reading_count"),
        round_half_up(exact_mean(F.sum("value"), count("*"))).alias("mean_value"),
    ]


def archive_feed(feed: DataFrame, job: Job) -> StreamingQuery:
    """Append each delivery to `ARCHIVE` exactly once, regardless of how late a duplicate arrives.

    Duplicates share `received_at`, so deduplication needs no state beyond the archive's date partitions.
    """
    return job.for_each_batch(
        feed,
        lambda batch_df: job.state.table(ARCHIVE).append_absent(batch_df.distinct()),
    )


def maintain_hourly_means(
    feed: DataFrame, stations: DataFrame, job: Job
) -> StreamingQuery:
    """Incrementally update `HOURLY_MEANS` per locality and pollutant, applying corrections."""
    localities = stations.select("station_sk", "locality_sk")

    def process_batch(batch_df: DataFrame) -> None:
        enriched = join_lookup(
            get_latest_records(batch_df), localities, ["station_sk"], ["delivery_id"]
        )
        incoming = materialize(enriched, "arrived")
        latest = get_latest_records(
            append_to_journal(
                _get_journal_table(job, incoming), incoming, HOURLY_MEANS.key
            )
        )
        means = latest.groupBy(*HOURLY_MEANS.key).agg(
            *_count_and_mean_exprs(), F.max("value").alias("max_value")
        )
        job.state.table(HOURLY_MEANS).upsert(materialize(means, "means"))

    return job.for_each_batch(
        _with_hour(feed.dropna().select(_READING_COLUMNS)), process_batch
    )


def maintain_sliding_means(
    feed: DataFrame,
    job: Job,
    parameter: str = "no2",
    window_days: int = NO2_PERIOD.days,
) -> StreamingQuery:
    """Incrementally update `SLIDING_MEANS` per station, over windows of `window_days` starting at each UTC midnight."""

    def assign_windows(df: DataFrame) -> DataFrame:
        window = F.window(
            "measurement_timestamp", f"{window_days} days", "1 day"
        ).alias("period")
        return df.select("station_sk", "value", window).selectExpr(
            "station_sk",
            "value",
            "period.start as period_start",
            "period.end as period_end",
        )

    def process_batch(batch_df: DataFrame) -> None:
        incoming = materialize(get_latest_records(batch_df), "arrived")
        date_range = sequence(
            date_sub(utc_date(), window_days - 1), date_add(utc_date(), window_days - 1)
        )
        scan_dates = incoming.select(explode(date_range).alias(FACTS.dated_by))
        latest = get_latest_records(
            append_to_journal(
                _get_journal_table(job, incoming), incoming, ["station_sk"], scan_dates
            )
        )
        means = (
            assign_windows(latest)
            .groupBy(*SLIDING_MEANS.key, "period_end")
            .agg(*_count_and_mean_exprs())
        )
        affected_keys = assign_windows(incoming).select(*SLIDING_MEANS.key).distinct()
        job.state.table(SLIDING_MEANS).upsert(
            materialize(means.join(affected_keys, list(SLIDING_MEANS.key)), "means")
        )

    return job.for_each_batch(
        scope.filter_by_parameter(feed.dropna(), parameter).select(_READING_COLUMNS),
        process_batch,
    )


def track_high_hours(
    feed: DataFrame, job: Job, parameter: str = "pm25", limit: float = PM25_LIMIT
) -> StreamingQuery:
    """Incrementally update `HIGH_HOURS`, aggregating readings above the limit by station and clock hour.

    `spells` sessionizes these rows at read time, so a late reading that merges two sessions
    costs no more than any other.
    """

    def process_batch(batch_df: DataFrame) -> None:
        incoming = materialize(batch_df.distinct(), "arrived")
        hourly_stats = (
            append_to_journal(
                _get_journal_table(job, incoming), incoming, HIGH_HOURS.key
            )
            .groupBy(*HIGH_HOURS.key)
            .agg(
                F.min("measurement_timestamp").alias("first_reading"),
                F.max("measurement_timestamp").alias("last_reading"),
                count_distinct("measurement_timestamp").alias("reading_count"),
                F.max("value").alias("peak_value"),
            )
        )
        job.state.table(HIGH_HOURS).upsert(materialize(hourly_stats, "hours"))

    return job.for_each_batch(
        _with_hour(
            scope.filter_exceedances(feed, parameter, limit)
            .select(_READING_COLUMNS)
            .dropna()
        ),
        process_batch,
    )


def spells(
    hourly_exceedances: DataFrame, session_gap: timedelta = timedelta(minutes=150)
) -> DataFrame:
    """Sessionize each station's exceedances; a gap of at least `session_gap` between readings starts a new session."""
    if session_gap < timedelta(hours=1):
        raise ValueError("Hourly summaries cannot show a pause of less than an hour")
    window = Window.partitionBy("station_sk").orderBy("hour_start")
    return (
        hourly_exceedances.withColumn(
            "after_pause",
            col("first_reading") - lag("last_reading").over(window) >= session_gap,
        )
        .withColumn("spell", count_if("after_pause").over(window))
        .groupBy("station_sk", "spell")
        .agg(
            F.min("first_reading").alias("spell_start"),
            F.max("last_reading").alias("spell_end"),
            F.sum("reading_count").alias("reading_count"),
            F.max("peak_value").alias("peak_value"),
        )
        .drop("spell")
    )


def pair_pollutants(feed: DataFrame, job: Job) -> StreamingQuery:
    """Join PM2.5 and NO2 deliveries on station and timestamp, appending each pair to `POLLUTANT_PAIRS` once.

    Each batch computes only the pairs that include at least one of its deliveries.
    """
    join_keys = ["station_sk", "measurement_timestamp"]

    def join_pollutants(pm25: DataFrame, no2: DataFrame) -> DataFrame:
        join_inputs = [
            scope.filter_by_parameter(df, name).selectExpr(
                *join_keys,
                f"delivery_id as {name}_delivery_id",
                f"value as {name}_value",
            )
            for name, df in (("pm25", pm25), ("no2", no2))
        ]
        return tiled_join(*join_inputs, join_keys)

    def process_batch(batch_df: DataFrame) -> None:
        incoming = materialize(batch_df.distinct(), "arrived")
        candidates = append_to_journal(
            _get_journal_table(job, incoming), incoming, join_keys
        )
        new_pairs = join_pollutants(incoming, incoming)
        if candidates is not incoming:
            existing = materialize(
                candidates.distinct().join(
                    incoming.hint("merge"), "delivery_id", "left_anti"
                ),
                "partners",
            )
            new_pairs = join_pollutants(
                incoming, incoming.unionByName(existing)
            ).unionByName(join_pollutants(existing, incoming))
        job.state.table(POLLUTANT_PAIRS).append_absent(materialize(new_pairs, "pairs"))

    return job.for_each_batch(
        feed.dropna().filter("parameter in ('pm25', 'no2')").select(_READING_COLUMNS),
        process_batch,
    )
