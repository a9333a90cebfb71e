"""Check that jobs avoid unnecessary shuffles. All stations and readings are synthetic."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from hazemark import schema
from hazemark.catalogue import discover_queries
from hazemark.ingest.readings import deduplicate_by_fact_key
from hazemark.operators import joins, merge
from hazemark.plans.intake import ingest_measurements
from hazemark.reports import bulletin, localities
from hazemark.series import outliers
from hazemark.sources.dataset import Warehouse
from hazemark.sources.stored import StoredTable
from tests import builders
from tests.builders import (
    at,
    make_dataset,
    make_delivery,
    make_fact,
    page,
    collect_sorted_rows,
    station,
)

KEY_COLUMNS = ["series", "time"]
HISTORY_ROW_COUNT = 10_000


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@pytest.fixture
def stored(spark):
    """Existing rows, two per key, including some with a null time."""
    time_expr = "timestamp_seconds(nullif(id div 2 % 100, 0) * 3600) as time"
    return spark.range(HISTORY_ROW_COUNT).selectExpr(
        "id div 200 as series", time_expr, "id as value"
    )


@pytest.fixture
def batch(spark):
    """Incoming rows with both existing and new keys, and a narrower type for `series`."""
    # Vary the series, since Spark would optimize a constant into a filter on the stored rows.
    series_expr = "int(id % 2) + 3 as series"
    return spark.range(90, 110).selectExpr(
        series_expr, "timestamp_seconds(id * 3600) as time", "-id as value"
    )


@pytest.fixture
def run_on_history(spark, tmp_path, monkeypatch, without_broadcasts):
    """Run a named query whose batch updates one fact and inserts one, on a date with many other stations' facts.

    The runner returns the result and the rows shuffled per stored fact, counting only steps that read facts.
    """
    readings = {"2024-01-30T00:01:00Z": 70, "2024-01-30T23:00:00Z": 80}
    input_tables = {
        schema.TARGETS: [(1, "Avalon", "Newport")],
        schema.PARAMETERS: builders.MONITORED_PARAMETERS,
        schema.LOCALITIES: [(1, "Newport", "AV", "Avalon")],
        schema.STATIONS: [station(1)],
        schema.WATERMARKS: [(1, 1, "2024-01-30")],
        schema.FACTS: [
            make_fact(n // 1000, at("2024-01-30", minutes=n % 1000), 1)
            for n in range(HISTORY_ROW_COUNT)
        ],
        schema.FEED: [
            make_delivery(delivery_id, 1, *reading)
            for delivery_id, reading in enumerate(readings.items())
        ],
        schema.COUNTRY_PAGES: [page(None, [{"id": 3, "code": "AV", "name": "Avalon"}])],
        schema.LOCATION_PAGES: [
            page(3, [builders.make_location_record(101, "Newport")])
        ],
        schema.SENSOR_PAGES: [page(101, builders.make_sensor_list((11, 2)))],
        schema.MEASUREMENT_PAGES: [
            page(
                11,
                [
                    builders.make_reading_record(*reading)
                    for reading in readings.items()
                ],
            )
        ],
    }
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def record_shuffles(df: DataFrame) -> None:
        if any(schema.FACTS.name in file for file in df.inputFiles()):
            shuffle_counts.append(count_shuffled_rows(df))

    def run_query(name: str) -> tuple[DataFrame, float]:
        result_df = discover_queries()[name](
            spark, make_dataset(spark, tmp_path, input_tables).folder
        )
        record_shuffles(result_df)
        return result_df, sum(shuffle_counts) / HISTORY_ROW_COUNT

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_shuffles(writer._df)
        or original_write(writer, path),
    )
    return run_query


@pytest.fixture
def intake_shuffles(spark, tmp_path, monkeypatch, without_broadcasts):
    """Ingest 300 single-reading pages each for a monitored and an unmonitored sensor, plus a failed fetch.

    The runner returns the valid readings and the rows shuffled by the write whose path contains `path_fragment`.
    """
    records = [builders.make_reading_record("2024-01-30T00:00:00Z", 1)]
    pages = [
        page(sensor_id, records, number=page_number)
        for sensor_id in (11, 13)
        for page_number in range(1, 301)
    ]
    input_tables = {
        schema.PARAMETERS: builders.MONITORED_PARAMETERS,
        schema.SENSOR_PAGES: [
            page(101, builders.make_sensor_list((11, 2), (12, 2), (13, 99)))
        ],
        schema.MEASUREMENT_PAGES: [
            *pages,
            page(12, records),
            page(12, None, number=2, error="HTTP 500"),
        ],
    }
    dataset = make_dataset(spark, tmp_path, input_tables)
    writes_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        writes_by_path[path] = writer._df
        original_write(writer, path)

    def run_ingestion(path_fragment: str) -> tuple[DataFrame, int]:
        valid_df = ingest_measurements(
            Warehouse.copy_of(dataset), dataset, dataset.parameters
        ).passing()
        (written_df,) = [
            df for path, df in writes_by_path.items() if path_fragment in path
        ]
        return valid_df, count_shuffled_rows(written_df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return run_ingestion


def test_large_batch_upsert_avoids_shuffling_unmatched_rows(
    stored, batch, without_broadcasts
):
    merged_df = merge.upsert_rows(stored, batch, KEY_COLUMNS)
    assert count_shuffled_rows(merged_df) < HISTORY_ROW_COUNT / 10
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        batch.unionByName(stored.join(batch, KEY_COLUMNS, "left_anti"))
    )


def test_saturated_prefilter_does_not_change_upsert_result(
    spark, stored, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_ROWS", 1)
    large_batch_df = spark.range(2000).selectExpr(
        "id * 2 as series", "timestamp_seconds(3600) as time", "-id as value"
    )
    expected_df = large_batch_df.unionByName(
        stored.join(large_batch_df, KEY_COLUMNS, "left_anti")
    )
    assert collect_sorted_rows(
        merge.upsert_rows(stored, large_batch_df, KEY_COLUMNS)
    ) == collect_sorted_rows(expected_df)


def test_feed_upsert_shuffles_facts_only_on_write(run_on_history):
    facts_df, shuffle_ratio = run_on_history("upsert_measurements")
    assert shuffle_ratio < 1.5 and facts_df.count() == HISTORY_ROW_COUNT + 1


def test_large_batch_is_compared_only_with_candidate_rows(
    stored, batch, without_broadcasts
):
    affected_df = merge.get_affected_rows(stored, batch, KEY_COLUMNS, ["value"])
    assert count_shuffled_rows(affected_df) < HISTORY_ROW_COUNT / 10
    expected_df = batch.join(
        stored.withColumnRenamed("value", "old_value"), KEY_COLUMNS, "left"
    )
    assert collect_sorted_rows(
        affected_df, *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_hourly_bands_shuffle_readings_at_most_once(spark):
    facts_df = builders.make_facts_df(
        spark, [(1, at("2024-01-01", hours=hour), hour % 90) for hour in range(1000)]
    )
    assert count_shuffled_rows(bulletin.compute_hourly_bands(facts_df)) <= 1000


@pytest.mark.parametrize("long_series", [0, 100])
def test_long_and_short_series_aggregate_over_same_window(spark, long_series):
    values = {0: 5, 0.5: 15, 23: "10.0001", 24: "29.9999", 47: 20, 48: 200}
    facts_df = builders.make_facts_df(
        spark,
        [(1, at("1970-01-01", hours=hour), value) for hour, value in values.items()],
    )
    bands_df = bulletin.compute_hourly_bands(facts_df, long_series=long_series)
    assert collect_sorted_rows(bands_df, "hour", "band") == [
        (0, 1),
        (23, 2),
        (24, 2),
        (47, 3),
        (48, 6),
    ]


def test_corrections_shuffle_facts_only_on_write(run_on_history):
    facts_df, shuffle_ratio = run_on_history("update_matching")
    assert shuffle_ratio < 1.5 and facts_df.count() == HISTORY_ROW_COUNT
    assert collect_sorted_rows(
        facts_df.filter("matched or value != 1"), "value", "matched"
    ) == [(70, True)]


def test_diurnal_profile_aggregates_to_two_rows_per_series(spark):
    week_rows = [
        (key, at("2024-01-01", hours=hour), hour % 24 + key)
        for key in range(10)
        for hour in range(7 * 24)
    ]
    stations_df = builders.make_stations_df(spark, [(key,) for key in range(10)])
    profile_df = localities.diurnal_profile(
        builders.make_facts_df(spark, week_rows), stations_df
    )
    assert count_shuffled_rows(profile_df) < 10 * 48 / 2
    assert collect_sorted_rows(
        profile_df, "is_weekend", "hour_of_day", "reading_count", "mean_value"
    ) == [
        (is_weekend, hour, 20 if is_weekend else 50, hour + 4.5)
        for is_weekend in (False, True)
        for hour in range(24)
    ]


def test_spike_detection_avoids_sort_merge_join_above_broadcast_threshold(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": 4000})
    values = [1, 2, 3, 4, 900]
    rows = [
        (key, at("2024-01-01", hours=hour), value)
        for key in range(200)
        for hour, value in enumerate(values)
    ]
    spikes_df = outliers.detect_spikes(builders.make_facts_df(spark, rows))
    assert "SortMergeJoin" not in builders.get_executed_plan(spikes_df)
    assert (
        collect_sorted_rows(spikes_df, "value", "median_value", "median_deviation")
        == [(900, 3, 1)] * 200
    )


def test_summary_refresh_shuffles_facts_only_on_write(run_on_history):
    summary_df, shuffle_ratio = run_on_history("refresh_daily_summary")
    assert shuffle_ratio < 1.5
    assert collect_sorted_rows(
        summary_df.filter("refreshed"), "station_sk", "reading_count", "value_sum"
    ) == [(1, 1001, 1149)]


def test_restarted_load_shuffles_facts_only_on_write(run_on_history):
    series_df, shuffle_ratio = run_on_history("load_restart")
    assert shuffle_ratio < 1.5
    assert collect_sorted_rows(
        series_df, "last_updated_at", "fact_count", "value_sum"
    ) == [(at("2024-01-30T23:00"), 1001, 1149)]


def test_streaming_load_shuffles_facts_only_on_write(run_on_history):
    facts_df, shuffle_ratio = run_on_history("incremental_load_stream")
    assert shuffle_ratio < 1.5 and collect_sorted_rows(facts_df, "value") == [(1,)] * (
        HISTORY_ROW_COUNT - 1
    ) + [(70,), (80,)]


def test_full_run_shuffles_facts_only_on_write(run_on_history):
    reports_df, shuffle_ratio = run_on_history("full_run")
    assert shuffle_ratio < 1.5
    assert collect_sorted_rows(
        reports_df.filter("report = 'pm25_exceedance_summary'"), "day_count"
    ) == [(1,)]


def test_backfill_shuffles_facts_only_on_write(run_on_history):
    changes_df, shuffle_ratio = run_on_history("backfill_load")
    assert shuffle_ratio < 1.5 and collect_sorted_rows(
        changes_df, "value", "action"
    ) == [(70, "revised"), (80, "inserted")]


def test_incremental_load_shuffles_facts_only_on_write(run_on_history):
    facts_df, shuffle_ratio = run_on_history("incremental_load")
    assert shuffle_ratio < 1.5 and collect_sorted_rows(facts_df, "value") == [(1,)] * (
        HISTORY_ROW_COUNT - 1
    ) + [(70,), (80,)]


def test_restarted_load_writes_unchanged_facts_without_shuffle(run_on_history):
    series_df, shuffle_ratio = run_on_history("load_restart")
    assert shuffle_ratio < 0.5 and collect_sorted_rows(
        series_df, "fact_count", "value_sum"
    ) == [(1001, 1149)]


def test_history_with_many_dates_per_task_is_repartitioned_by_date(spark, tmp_path):
    history_rows = [
        (key, at("2023-01-01", hours=24 * day), 1)
        for key in range(20)
        for day in range(70)
    ]
    table = StoredTable(
        spark,
        str(tmp_path),
        schema.FACTS,
        builders.make_facts_df(spark, history_rows).repartition(3),
    )
    table.upsert(builders.make_facts_df(spark, [(1, "2023-01-01", 2)]))
    assert len(table.read().inputFiles()) == 70
    assert collect_sorted_rows(table.read(), "value") == [(1,)] * 1399 + [(2,)]


@pytest.mark.parametrize(
    "join, how",
    [(joins.keep_matching, "left_semi"), (joins.drop_matching, "left_anti")],
)
def test_large_key_set_filters_exactly_without_shuffling_unmatched_rows(
    stored, batch, without_broadcasts, join, how
):
    keys_df = batch.select(KEY_COLUMNS).unionByName(
        stored.filter("time is null and series < 2").select(KEY_COLUMNS)
    )
    filtered_df = join(stored, keys_df, KEY_COLUMNS, ["value"])
    assert count_shuffled_rows(filtered_df) < HISTORY_ROW_COUNT / 10
    assert collect_sorted_rows(filtered_df, "value") == collect_sorted_rows(
        stored.join(keys_df, KEY_COLUMNS, how), "value"
    )


def test_deduplication_partitions_readings_by_series_and_day(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    facts_df = builders.make_facts_df(
        spark, [(1, at("2024-01-01", hours=hour), 1) for hour in range(240)]
    )
    delivery_columns = (
        "1L as parameter_sk",
        "timestamp'2024-02-01' as fetched_at",
        "1 as page",
        "0 as record_index",
    )
    readings_df = facts_df.selectExpr(
        "*", *delivery_columns, "explode(array(1, 0)) as list_index"
    )
    deduplicated_df = deduplicate_by_fact_key(readings_df).selectExpr(
        "date(measurement_timestamp)", "spark_partition_id()", "list_index"
    )
    rows = collect_sorted_rows(deduplicated_df)
    assert [list_index for *_, list_index in rows] == [0] * 240
    assert (
        len(set(rows)) == 10 and len({partition_id for _, partition_id, _ in rows}) > 1
    )


def test_monitored_sensor_pages_are_parsed_without_shuffle(intake_shuffles):
    valid_df, shuffled_row_count = intake_shuffles("reading-records")
    assert (
        shuffled_row_count < 30
        and collect_sorted_rows(valid_df, "sensor_id") == [(11,)] * 300
    )


def test_failed_fetches_are_dropped_without_shuffling_valid_readings(intake_shuffles):
    valid_df, _ = intake_shuffles("reading-records")
    assert (
        count_shuffled_rows(valid_df) < 30
        and collect_sorted_rows(valid_df, "sensor_id") == [(11,)] * 300
    )


def test_parsed_readings_are_archived_without_shuffle(intake_shuffles):
    valid_df, shuffled_row_count = intake_shuffles("parsed_readings/write=")
    assert shuffled_row_count < 30 and valid_df.count() == 300
