from datetime import date
from decimal import Decimal

from hazemark import schema
from hazemark.quality import queries
from tests.builders import (
    MONITORED_PARAMETERS,
    UNIT,
    at,
    make_dataset,
    make_delivery,
    make_fact,
    page,
    make_reading_record,
    collect_sorted_rows,
    make_sensor_list,
    station,
)

NOON = "2024-01-29T12:00:00Z"


def test_checks_column_and_uniqueness_constraints_on_all_stored_tables(spark, tmp_path):
    rows_by_table = {
        schema.COUNTRIES: [(1, 3, "AV", "Avalon"), (2, 4, "AV", "x" * 151)],
        schema.STATIONS: [
            station(1, 1, 90.0, 180.5),
            station(2),
            (3, 102, None, "p" * 200, None, None, 1),
        ],
        schema.FACTS: [
            make_fact(1, NOON, 1),
            make_fact(1, NOON, None),
            make_fact(1, NOON, 1, "no2"),
        ],
        schema.WATERMARKS: [(1, 1, None)],
    }
    checks_df = queries.check_table_constraints(
        spark, make_dataset(spark, tmp_path, rows_by_table).folder
    )
    rows = collect_sorted_rows(checks_df)
    assert {name for name, _, _ in rows} == {
        table.name for table in schema.STORED_TABLES
    }
    assert [(rule, count) for _, rule, count in rows if count] == [
        ("country_code_repeated", 2),
        ("country_name_too_long", 1),
        ("longitude_out_of_range", 1),
        ("station_id_repeated", 2),
        ("station_name_missing", 1),
        ("station_sk_parameter_measurement_timestamp_repeated", 2),
        ("value_missing", 1),
    ]


def test_checks_each_foreign_key_independently(spark, tmp_path):
    rows_by_table = {
        schema.PARAMETERS: MONITORED_PARAMETERS,
        schema.STATIONS: [station(1, 70)],
        schema.FACTS: [make_fact(1, NOON, 1), make_fact(71, NOON, 1)],
        schema.WATERMARKS: [(72, 73, None)],
        schema.FEED: [
            make_delivery(1, 74, NOON, 1),
            make_delivery(1, 74, NOON, 1),
            make_delivery(2, None, NOON, 1),
        ],
    }
    orphans_df = queries.find_orphans(
        spark, make_dataset(spark, tmp_path, rows_by_table).folder
    )
    assert collect_sorted_rows(orphans_df, "missing_key", "row_count") == [
        (70, 1),
        (71, 1),
        (72, 1),
        (73, 1),
        (74, 2),
    ]


def test_no_station_loads_without_monitored_pollutants(spark, tmp_path):
    rows_by_table = {
        schema.STATIONS: [station(1), station(2)],
        schema.SENSOR_PAGES: [page(101, make_sensor_list((11, 2)))],
    }
    status_df = queries.station_load_status(
        spark, make_dataset(spark, tmp_path, rows_by_table).folder
    )
    assert collect_sorted_rows(status_df, "station_sk", "status") == [
        (1, "no_parameters"),
        (2, "no_sensors"),
    ]


def test_sensors_are_compared_in_list_order_on_matching_timestamps(spark, tmp_path):
    next_hour = "2024-01-29T13:00:00Z"
    rows_by_table = {
        schema.PARAMETERS: MONITORED_PARAMETERS,
        schema.SENSOR_PAGES: [
            page(101, make_sensor_list((12, 2), (11, 2), (13, 2), (14, 5)))
        ],
        schema.MEASUREMENT_PAGES: [
            page(
                12, [make_reading_record(NOON, 10), make_reading_record(next_hour, 10)]
            ),
            page(
                11,
                [make_reading_record(NOON, 11), make_reading_record(next_hour, 6.9999)],
            ),
        ],
    }
    agreement_df = queries.sensor_agreement(
        spark, make_dataset(spark, tmp_path, rows_by_table).folder
    )
    assert collect_sorted_rows(agreement_df.drop("station_id", "parameter")) == [
        (11, 13, 0, None, None),
        (12, 11, 2, Decimal("-1.0001"), Decimal("2.0001")),
        (12, 13, 0, None, None),
    ]


def test_duplicate_series_require_all_readings_to_match(spark, tmp_path):
    values_by_station = {
        5: range(24),
        3: range(24),
        8: range(24),
        1: [1, 0, *range(2, 24)],
        2: range(25),
    }
    readings = [
        make_fact(key, at(NOON, hours=hour), value, unit="ppm" if key == 8 else UNIT)
        for key, values in values_by_station.items()
        for hour, value in enumerate(values)
    ]
    duplicates_df = queries.duplicate_series(
        spark, make_dataset(spark, tmp_path, {schema.FACTS: readings}).folder
    )
    assert collect_sorted_rows(duplicates_df) == [
        (5, "pm25", 3, 24),
        (8, "pm25", 3, 24),
    ]


def test_detects_duplicate_series_with_single_reading(spark, tmp_path):
    readings = [make_fact(1, NOON, 5), make_fact(2, NOON, 5), make_fact(3, NOON, 6)]
    duplicates_df = queries.duplicate_series(
        spark, make_dataset(spark, tmp_path, {schema.FACTS: readings}).folder
    )
    assert collect_sorted_rows(duplicates_df) == [(2, "pm25", 1, 1)]


def test_feed_latency_deduplicates_deliveries_and_counts_delays_over_one_hour_as_late(
    spark, tmp_path
):
    delays_s = {1: 3600, 2: 3601, 3: -1}
    rows = [
        make_delivery(delivery_id, 1, NOON, 1, received_at=at(NOON, seconds=delay))
        for delivery_id, delay in delays_s.items()
    ]
    incomplete_rows = [
        make_delivery(4, 1, None, 1),
        make_delivery(5, 404, NOON, 1),
        make_delivery(6, None, NOON, 1),
    ]
    rows_by_table = {
        schema.STATIONS: [station(1)],
        schema.FEED: [*rows, *rows, *incomplete_rows],
    }
    latency_df = queries.feed_latency(
        spark, make_dataset(spark, tmp_path, rows_by_table).folder
    )
    assert collect_sorted_rows(latency_df) == [
        (None, False, date(2024, 1, 30), 2, 2, 0, 43_200),
        (None, True, date(2024, 1, 29), 3, 1, 1, 3601),
        (None, True, date(2024, 1, 30), 1, 0, 0, None),
    ]
