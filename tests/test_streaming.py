"""Check that streaming jobs match their reference SQL after out-of-order batches and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from hazemark.defaults import RUN_TIME
from hazemark.schema import (
    FACTS,
    FEED,
    LOCALITIES,
    MEASUREMENT_PAGES,
    PARAMETERS,
    SENSOR_PAGES,
    STATIONS,
    WATERMARKS,
)
from hazemark.sources import stored
from hazemark.sources.dataset import Warehouse
from hazemark.sql import build_sql
from hazemark.streaming import loads, monitors, views
from hazemark.streaming.runner import Job, read_stream
from tests.builders import (
    MONITORED_PARAMETERS,
    UNIT,
    at,
    make_dataset,
    make_delivery,
    make_fact,
    make_df,
    land,
    page,
    make_reading_record,
    collect_sorted_rows,
    make_sensor_list,
    station,
)
from tests.comparison import assert_matches_sql


def make_state_table_reader(table):
    return lambda warehouse, job: job.state.read(table).select(table.columns)


# Job name -> (function that starts the job, function that reads its output).
FEED_JOBS = {
    "stream_upsert_measurements": (
        loads.upsert_feed,
        lambda warehouse, job: warehouse.facts.select(FACTS.columns),
    ),
    "stream_deduplicate": (
        lambda feed, _, job: views.archive_feed(feed, job),
        make_state_table_reader(views.ARCHIVE),
    ),
    "stream_hourly_means": (
        lambda feed, warehouse, job: views.maintain_hourly_means(
            feed, warehouse.stations, job
        ),
        make_state_table_reader(views.HOURLY_MEANS),
    ),
    "stream_sliding_no2_means": (
        lambda feed, _, job: views.maintain_sliding_means(feed, job),
        make_state_table_reader(views.SLIDING_MEANS),
    ),
    "stream_exceedance_sessions": (
        lambda feed, _, job: views.track_high_hours(feed, job),
        lambda _, job: views.spells(job.state.read(views.HIGH_HOURS)),
    ),
    "stream_pollutant_pairs": (
        lambda feed, _, job: views.pair_pollutants(feed, job),
        make_state_table_reader(views.POLLUTANT_PAIRS),
    ),
    "stream_exceedance_alerts": (
        lambda feed, warehouse, job: monitors.emit_alerts(
            feed, warehouse.stations, warehouse.localities, job
        ),
        lambda _, job: monitors.read_alerts(job),
    ),
    "stream_series_state": (
        lambda feed, _, job: monitors.track_series(feed, job),
        lambda _, job: monitors.read_series_state(job),
    ),
}


class CrashingJob(Job):
    """Simulate a crash after a micro-batch writes all its tables but before Spark commits it."""

    def for_each_batch(self, stream_df, process_batch, **options):
        def process_then_crash(batch_df):
            process_batch(batch_df)
            raise ConnectionError("made-up crash")

        return super().for_each_batch(stream_df, process_then_crash, **options)


def generate_dirty_feed() -> list[tuple]:
    """Generate six days of out-of-order deliveries with many corrections, duplicates and nulls."""
    rng = random.Random(11)

    def maybe_nullify(value):
        return None if rng.random() < 0.03 else value

    rows = []
    for delivery_id in range(700):
        event_time = at(
            "2024-01-25", days=rng.randrange(6), minutes=30 * rng.randrange(-8, 8)
        )
        station_sk = rng.choice([1, 2, 3, 4, 404])
        parameter = rng.choice(["pm25", "no2"])
        reading = (station_sk, event_time, rng.randint(-5, 60), parameter)
        received_at = at(
            event_time.isoformat(), minutes=rng.choice([-10, 60, 61, 3000])
        )
        rows.append(
            make_delivery(
                delivery_id,
                *map(maybe_nullify, (*reading, UNIT)),
                received_at=received_at,
            )
        )
    rows += rng.choices(rows, k=200)
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_jobs_match_sql_regardless_of_order_batching_or_crashes(
    spark, tmp_path: Path, name
):
    start_job, read_output = FEED_JOBS[name]
    rows = generate_dirty_feed()
    # Limit the last batch to one day to check that the other days are left unchanged.
    last_batch_rows = [row for row in rows[600:] if row[3] and row[3].day == 27]
    earlier_rows = rows[:600] + [
        row for row in rows[600:] if row not in last_batch_rows
    ]
    input_tables = {
        FEED: earlier_rows[:400],
        STATIONS: [station(1, 1), station(2, 1), station(3, 2), station(4, 99)],
        LOCALITIES: [(1, "Newport", "AV", "Avalon"), (2, "Glen", "BR", "Brigadoon")],
        FACTS: [make_fact(1, at("2024-01-20", hours=hour), 1) for hour in range(200)],
    }
    dataset = make_dataset(spark, tmp_path, input_tables)
    warehouse = Warehouse.copy_of(dataset)
    state = Warehouse.scratch(spark)

    def run_job(job: Job) -> None:
        start_job(read_stream(dataset, FEED), warehouse, job).awaitTermination()

    run_job(Job(state))
    land(tmp_path, FEED, earlier_rows[400:])
    with pytest.raises(Exception, match="made-up crash"):
        run_job(CrashingJob(state))
    land(tmp_path, FEED, last_batch_rows)
    run_job(Job(state))
    assert (
        assert_matches_sql(
            read_output(warehouse, Job(state)), build_sql(name), tmp_path
        )
        > 0
    )


def test_late_pages_load_without_overwriting_higher_priority_deliveries(
    spark, tmp_path
):
    def make_readings(values_by_day: dict[int, object]) -> list[dict]:
        return [
            make_reading_record(f"2024-01-{day}T00:00:00Z", value)
            for day, value in values_by_day.items()
        ]

    input_tables = {
        PARAMETERS: MONITORED_PARAMETERS,
        STATIONS: [station(1)],
        WATERMARKS: [(1, 1, "2024-01-26"), (1, 2, None)],
        FACTS: [make_fact(1, "2024-01-25", 1), make_fact(1, "2024-01-26", 1)],
        SENSOR_PAGES: [page(101, make_sensor_list((11, 2), (12, 2), (13, 5)))],
        MEASUREMENT_PAGES: [
            page(11, make_readings({29: 10, 30: 11}), "2024-01-31"),
            page(12, make_readings({28: 20}), "2024-01-31"),
            page(13, None, "2024-01-31", error="HTTP 503"),
        ],
    }
    dataset = make_dataset(spark, tmp_path, input_tables)
    warehouse = Warehouse.copy_of(dataset)
    job = Job(Warehouse.scratch(spark))

    def run_load(run_time: datetime) -> None:
        loads.load_pages(
            read_stream(dataset, MEASUREMENT_PAGES), warehouse, dataset, run_time, job
        ).awaitTermination()

    run_load(at("2024-01-30"))
    late_pages = [
        page(
            11, make_readings({25: 30, 26: 31, 27: "n/a", 28: 32, 29: 33}), "2024-01-30"
        ),
        page(12, make_readings({30: 40, 31: 41}), "2024-02-01"),
        page(13, make_readings({27: 50}), "2024-01-30"),
    ]
    land(tmp_path, MEASUREMENT_PAGES, [*late_pages, input_tables[MEASUREMENT_PAGES][1]])
    run_load(RUN_TIME)
    assert [value for (value,) in collect_sorted_rows(warehouse.facts, "value")] == [
        1,
        10,
        11,
        31,
        32,
        41,
        50,
    ]
    assert_matches_sql(
        warehouse.facts.select(FACTS.columns), build_sql("incremental_load"), tmp_path
    )
    assert collect_sorted_rows(warehouse.watermarks) == [(1, 1, RUN_TIME), (1, 2, None)]


def create_single_sensor_warehouse(spark, folder, reading_dates: list[str]):
    input_tables = {
        PARAMETERS: MONITORED_PARAMETERS,
        STATIONS: [station(1)],
        WATERMARKS: [(1, 1, None)],
        SENSOR_PAGES: [page(101, make_sensor_list((11, 2)))],
        MEASUREMENT_PAGES: [
            page(
                11,
                [make_reading_record(f"{day}T00:00:00Z", 1) for day in reading_dates],
            )
        ],
    }
    dataset = make_dataset(spark, folder, input_tables)
    return dataset, Warehouse.copy_of(dataset)


def test_running_page_stream_loads_readings_and_sensors_newer_than_start_time(
    spark, tmp_path
):
    dataset, warehouse = create_single_sensor_warehouse(
        spark, tmp_path, ["2024-02-02", "2999-01-01"]
    )
    job = Job(Warehouse.scratch(spark), interval="100 milliseconds")
    streaming_query = loads.load_pages(
        read_stream(dataset, MEASUREMENT_PAGES), warehouse, dataset, RUN_TIME, job
    )
    try:
        streaming_query.processAllAvailable()
        land(
            tmp_path,
            SENSOR_PAGES,
            [page(101, make_sensor_list((11, 2), (12, 5)), "2024-02-03")],
        )
        new_pages_df = make_df(
            spark,
            MEASUREMENT_PAGES,
            [page(12, [make_reading_record("2024-02-03T00:00:00Z", 2)], "2024-02-03")],
        )
        new_pages_df.write.mode("append").parquet(dataset.plain_path(MEASUREMENT_PAGES))
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_sorted_rows(warehouse.facts, "parameter") == [
        ("no2",),
        ("pm25",),
        ("pm25",),
    ]
    assert collect_sorted_rows(warehouse.watermarks) == [(1, 1, at("2024-02-02"))]


def test_readings_after_run_time_are_loaded_by_later_run(spark, tmp_path):
    dataset, warehouse = create_single_sensor_warehouse(
        spark, tmp_path, ["2024-01-30", "2024-02-02"]
    )
    job = Job(Warehouse.scratch(spark))
    for run_time, expected_count in ((RUN_TIME, 1), (at("2024-02-02"), 2)):
        loads.load_pages(
            read_stream(dataset, MEASUREMENT_PAGES), warehouse, dataset, run_time, job
        ).awaitTermination()
        assert warehouse.facts.count() == expected_count


def test_periodic_compaction_limits_input_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "SCATTERED", 2)
    dataset = make_dataset(spark, tmp_path, {})
    job = Job(Warehouse.scratch(spark), tidy_every=3)
    for delivery_id in range(10):
        land(tmp_path, FEED, [make_delivery(delivery_id, 1, "2024-01-29", 1)])
    views.archive_feed(
        read_stream(dataset, FEED, files_per_batch=1), job
    ).awaitTermination()
    archive_df = job.state.read(views.ARCHIVE)
    assert archive_df.count() == 10 and len(archive_df.inputFiles()) <= 4
