"""Streaming monitors. Results are never retracted, so each batch writes only the rows it affects."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from hazemark.defaults import PM25_LIMIT
from hazemark.functions.times import utc_date
from hazemark.operators import merge
from hazemark.reports import scope
from hazemark.schema import SERIES_KEY, VALUE_TYPE, Table
from hazemark.session import materialize
from hazemark.streaming.runner import Job

ALERTS = Table(
    "exceedance_alerts",
    {
        "locality_sk": "bigint",
        "exceedance_date": "date",
        "locality_name": "string",
        "country_name": "string",
    },
    key=("locality_sk", "exceedance_date"),
    dated_by="exceedance_date",
    date_column="exceedance_date",
)
_SERIES_STATE = Table(
    "series_state",
    {
        "station_sk": "bigint",
        "parameter": "string",
        "latest": f"struct<measurement_timestamp: timestamp, delivery_id: bigint, value: {VALUE_TYPE}>",
        "deliveries": "bigint",
        "late_deliveries": "bigint",
        "batch_number": "bigint",
    },
    key=SERIES_KEY,
)
# The batch in which each delivery was first seen. Duplicates share `received_at`, and therefore a date partition.
_FIRST_SEEN = Table(
    "first_seen",
    {"delivery_id": "bigint", "received_at": "timestamp", "batch_number": "bigint"},
    key=("delivery_id",),
    dated_by="received_at",
    date_column="received_date",
)


def emit_alerts(
    feed: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    job: Job,
    parameter: str = "pm25",
    limit: float = PM25_LIMIT,
) -> StreamingQuery:
    """Append one alert per locality and date as soon as a reading above the limit arrives; see `read_alerts`."""

    def process_batch(station_days: DataFrame) -> None:
        alert_keys = scope.with_station(
            station_days.distinct(), stations, "locality_sk"
        ).select(*ALERTS.key)
        job.state.table(ALERTS).append_absent(
            materialize(alert_keys.distinct().join(localities, "locality_sk"), "alerts")
        )

    exceedances = scope.filter_exceedances(feed, parameter, limit)
    return job.for_each_batch(
        exceedances.select("station_sk", utc_date().alias("exceedance_date")).dropna(),
        process_batch,
    )


def read_alerts(job: Job) -> DataFrame:
    return job.state.read(ALERTS)


def track_series(
    feed: DataFrame, job: Job, late_threshold: timedelta = timedelta(hours=1)
) -> StreamingQuery:
    """Track each series' latest reading and its total and late delivery counts; see `read_series_state`.

    A delivery is counted only in the batch where it was first seen, and each series stores the last batch
    number applied to it. This prevents double counting of late duplicates and replayed batches.
    """
    first_seen = job.state.table(_FIRST_SEEN)
    state = job.state.table(_SERIES_STATE)

    def process_batch(batch_df: DataFrame) -> None:
        incoming = materialize(batch_df.distinct(), "arrived")
        affected = merge.get_affected_rows(
            first_seen.read_alongside(incoming),
            incoming,
            _FIRST_SEEN.key,
            ["batch_number"],
        )
        new_deliveries = materialize(
            affected.filter("coalesce(old_batch_number, batch_number) = batch_number"),
            "first-deliveries",
        )
        first_seen.append(new_deliveries.filter("old_batch_number is null"))

        batch_stats = new_deliveries.groupBy(*SERIES_KEY, "batch_number").agg(
            F.max(struct("measurement_timestamp", "delivery_id", "value")).alias(
                "latest"
            ),
            count("*").alias("deliveries"),
            count_if(
                col("received_at") - col("measurement_timestamp") > late_threshold
            ).alias("late_deliveries"),
        )
        count_columns = ["deliveries", "late_deliveries"]
        totals = (
            merge.get_affected_rows(
                state.read(),
                batch_stats,
                SERIES_KEY,
                ["latest", *count_columns, "batch_number"],
            )
            .filter("old_batch_number is distinct from batch_number")
            .selectExpr(
                *SERIES_KEY,
                "batch_number",
                "greatest(latest, old_latest) as latest",
                *[
                    f"{column} + zeroifnull(old_{column}) as {column}"
                    for column in count_columns
                ],
            )
        )
        state.upsert(materialize(totals, "series"))

    return job.for_each_batch(feed.dropna().drop("unit"), process_batch, numbered=True)


def read_series_state(job: Job) -> DataFrame:
    return job.state.read(_SERIES_STATE).selectExpr(
        *SERIES_KEY,
        "latest.measurement_timestamp as latest_timestamp",
        "latest.value as latest_value",
        "deliveries",
        "late_deliveries",
    )
