"""Streaming upserts into the fact table.

Facts do not record their source delivery, so each job appends its deduplicated batches to a journal.
Deduplicating against the journal stops an older, late-arriving delivery from overwriting a newer fact.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, now
from pyspark.sql.streaming import StreamingQuery

from hazemark.functions.times import as_utc
from hazemark.ingest import readings, sensors
from hazemark.ingest.feed import get_latest_records
from hazemark.operators import merge
from hazemark.plans import feed_merges, measurements, watermarks
from hazemark.plans.intake import PARSED_READINGS
from hazemark.schema import FACTS, Table
from hazemark.session import materialize, scratch_scope
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sources.pages import latest_fetches
from hazemark.sources.stored import StoredTable
from hazemark.streaming.runner import Job, append_to_journal

_DELIVERY_JOURNAL = Table(
    "delivery_journal",
    FACTS.types | {"delivery_id": "bigint"},
    (*FACTS.key, "delivery_id"),
    FACTS.dated_by,
)
_READING_JOURNAL = Table(
    "reading_journal",
    FACTS.types
    | {
        "parameter_sk": "bigint",
        "list_index": "int",
        "fetched_at": "timestamp",
        "page": "int",
        "record_index": "int",
    },
    (*FACTS.key, "list_index", "fetched_at"),
    FACTS.dated_by,
)
_SENSOR_RANGES = Table(
    "sensor_ranges",
    {
        "station_sk": "bigint",
        "sensor_id": "bigint",
        "list_index": "int",
        "parameter_sk": "bigint",
        "parameter": "string",
        "unit": "string",
        "range_start": "timestamp",
        "range_end": "timestamp",
    },
    key=("station_sk", "sensor_id"),
)
_LATEST_FETCHES = Table(
    "latest_fetches",
    {"sensor_id": "bigint", "fetched_at": "timestamp", "failed": "boolean"},
    key=("sensor_id",),
)
_DEFERRED_READINGS = Table(
    "readings_not_yet_due", PARSED_READINGS.types, PARSED_READINGS.key
)

_MAX_TIMESTAMP = as_utc(datetime.max)


def upsert_feed(feed: DataFrame, warehouse: Warehouse, job: Job) -> StreamingQuery:
    """Upsert streamed feed readings into the fact table, keeping the highest `delivery_id` per key."""

    def process_batch(batch_df: DataFrame) -> None:
        staged = feed_merges.stage_feed(warehouse, batch_df)
        candidates = append_to_journal(
            job.state.table(_DELIVERY_JOURNAL), staged, FACTS.key
        )
        warehouse.table(FACTS).upsert(
            materialize(get_latest_records(candidates), "winners")
        )

    return job.for_each_batch(feed, process_batch, also_writes=[warehouse])


def _widen_ranges(ranges_table: StoredTable, planned: DataFrame) -> None:
    """Overwrite the table with the `planned` ranges, widening each to cover its previously stored range."""
    join_keys = ["station_sk", "sensor_id", "parameter_sk"]
    existing = ranges_table.read().selectExpr(
        *join_keys, "range_start as earlier_start", "range_end as earlier_end"
    )
    widened_bounds = {
        "range_start": least("range_start", "earlier_start"),
        "range_end": greatest("range_end", "earlier_end"),
    }
    ranges_table.replace(
        planned.join(existing, join_keys, "left").withColumns(widened_bounds)
    )


def load_pages(
    pages: DataFrame,
    warehouse: Warehouse,
    landing: Dataset,
    run_time: datetime,
    job: Job,
) -> StreamingQuery:
    """Load readings from a stream of measurement pages. All pages of a fetch must arrive in one batch.

    A sensor's range never shrinks, so pages that arrive behind the watermark are still loaded.
    An `availableNow` job loads up to `run_time` and defers later readings to a future run.
    A job with an interval is long-running: its ranges are open-ended, it picks up new sensors
    as they appear, and only its watermarks are capped, at the later of now and `run_time`.
    """
    ranges, fetches, deferred = map(
        job.state.table, (_SENSOR_RANGES, _LATEST_FETCHES, _DEFERRED_READINGS)
    )
    range_end = _MAX_TIMESTAMP if job.interval else as_utc(run_time)
    is_due = col("measurement_timestamp") <= range_end

    def refresh_ranges() -> None:
        planned = sensors.plan_fetch_ranges(
            landing.sensor_pages,
            warehouse.parameters,
            warehouse.stations,
            warehouse.watermarks,
            run_time,
        )
        _widen_ranges(ranges, planned.withColumn("range_end", lit(range_end)))

    def load_readings(valid_readings: DataFrame) -> None:
        staged = materialize(
            readings.select_incremental_readings(valid_readings, ranges.read()),
            "readings",
        )
        candidates = append_to_journal(
            job.state.table(_READING_JOURNAL), staged, FACTS.key
        )
        deduplicated = materialize(
            readings.deduplicate_by_fact_key(candidates), "winners"
        )
        warehouse.table(FACTS).upsert(deduplicated)
        past_readings = deduplicated.filter(
            col("measurement_timestamp") <= greatest(now(), lit(as_utc(run_time)))
        )
        failed_series = measurements.find_failed_series(ranges.read(), fetches.read())
        watermarks.advance_watermarks_sparse(
            warehouse,
            materialize(
                measurements.MeasurementBatch(past_readings, failed_series).progress,
                "progress",
            ),
        )

    def process_batch(batch_df: DataFrame) -> None:
        parsed = measurements.parse_and_quarantine_pages(warehouse, batch_df)
        latest = latest_fetches(parsed.pages, "sensor_id")
        affected = materialize(
            merge.get_affected_rows(
                fetches.read(), latest, ["sensor_id"], ["fetched_at"]
            ),
            "fetches",
        )
        if (
            job.interval
            and not affected.join(ranges.read(), "sensor_id", "left_anti").isEmpty()
        ):
            refresh_ranges()
        fetches.upsert(
            affected.filter("old_fetched_at is null or old_fetched_at < fetched_at")
        )
        if not job.interval:
            deferred.append(parsed.passing.filter(~is_due))
        load_readings(parsed.passing)

    with scratch_scope(warehouse.spark):
        refresh_ranges()
        if deferred.is_written() and not deferred.read().filter(is_due).isEmpty():
            load_readings(deferred.read())
            deferred.replace(deferred.read().filter(~is_due))
    return job.for_each_batch(pages, process_batch, also_writes=[warehouse])
