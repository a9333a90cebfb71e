import json
from decimal import Decimal

import pytest

from hazemark.defaults import RUN_TIME
from hazemark.ingest import countries, feed, readings, sensors, stations
from hazemark.schema import (
    COUNTRIES,
    COUNTRY_PAGES,
    FEED,
    LOCATION_PAGES,
    MEASUREMENT_PAGES,
    PARAMETERS,
    SENSOR_PAGES,
    TARGETS,
    WATERMARKS,
)
from hazemark.sources.pages import decode_pages, summarise_fetches
from tests.builders import (
    MONITORED_PARAMETERS,
    at,
    make_delivery,
    make_df,
    make_location_record,
    page,
    make_reading_record,
    collect_sorted_rows,
    make_sensor_list,
    make_stations_df,
)

NOON = "2024-01-29T12:00:00Z"


def parse(spark, *pages) -> readings.ParsedReadings:
    return readings.parse_readings(make_df(spark, MEASUREMENT_PAGES, pages))


class TestPages:
    def test_body_must_be_exactly_one_json_object(self, spark):
        # Synthetic response bodies, intentionally malformed.
        invalid_bodies = [
            None,
            "",
            "null",
            "5",
            '"{}"',
            "[]",
            "[{}]",
            "{}{}",
            "{},{}",
            "{} x",
            "{}}",
            "<html></html>",
        ]
        invalid_bodies += [
            '{"results":[{"id":1}',
            '{"results":[{"id":NaN}]}',
            "{'results':[]}",
            '{"meta":oops,"results":[]}',
        ]
        invalid_bodies += [
            '{"results":[{"id":1}]}],"x":[1',
            '{"results":[]}],"closed":true}',
            '{"results":[5]}]}',
        ]
        valid_bodies = [
            "{}",
            ' {"results":null}\n',
            '{"results":"none"}',
            '{"results":{"id":1}}',
            '{"results":[]}',
        ]
        pages_df = make_df(
            spark,
            MEASUREMENT_PAGES,
            [
                page(sensor_id, body)
                for sensor_id, body in enumerate(invalid_bodies + valid_bodies)
            ],
        )
        decoded_df = decode_pages(pages_df, "struct<id: int>")
        outcomes = collect_sorted_rows(
            summarise_fetches(decoded_df), "sensor_id", "failed", "record_count"
        )
        assert [failed for _, failed, _ in outcomes] == [True] * len(invalid_bodies) + [
            False
        ] * len(valid_bodies)
        assert [record_count for _, failed, record_count in outcomes if not failed] == [
            0
        ] * len(valid_bodies)

    @pytest.mark.parametrize(
        "second_page", [{"records": [], "error": "HTTP 503"}, {"records": "{"}]
    )
    def test_failed_page_discards_only_its_own_fetch(self, spark, second_page):
        parsed = parse(
            spark,
            page(7, [make_reading_record(NOON, 1)], "2024-01-29"),
            page(7, [make_reading_record(NOON, 2)], "2024-01-30"),
            page(7, fetched_at="2024-01-30", number=2, **second_page),
            page(8, [make_reading_record(NOON, 3)], "2024-01-30"),
        )
        assert collect_sorted_rows(parsed.records, "sensor_id", "value") == [
            (7, 1),
            (8, 3),
        ]

    def test_malformed_record_does_not_affect_other_records(self, spark):
        records = [
            5,
            "text",
            [1],
            None,
            {"value": 1, "period": "noon"},
            make_reading_record(NOON, 2),
        ]
        assert collect_sorted_rows(
            parse(spark, page(7, records)).records, "record_index", "reason"
        ) == [
            *[(record_index, "value_missing") for record_index in range(4)],
            (4, "time_missing"),
            (5, None),
        ]

    def test_rejects_double_encoded_json_record(self, spark):
        records = [
            json.dumps(make_reading_record(NOON, 1)),
            make_reading_record(NOON, 2) | {'odd": "name': 'a\\"b": {'},
        ]
        assert collect_sorted_rows(
            parse(spark, page(7, records)).records, "record_index", "reason"
        ) == [(0, "value_missing"), (1, None)]

    def test_oversized_number_does_not_affect_other_records(self, spark):
        body = json.dumps(
            {
                "results": [
                    make_reading_record(NOON, value)
                    for value in ("huge", "fine", "7" * 1200, 3)
                ]
            }
        )
        body = body.replace('"huge"', "9" * 1200).replace('"fine"', "-1.5" + "0" * 1200)
        assert collect_sorted_rows(
            parse(spark, page(7, body)).records, "record_index", "value", "reason"
        ) == [
            (0, None, "value_out_of_range"),
            (1, Decimal("-1.5"), None),
            (2, None, "value_out_of_range"),
            (3, 3, None),
        ]

    def test_duplicate_page_is_counted_once(self, spark):
        full_page = page(7, [{}] * 200)
        outcomes_df = summarise_fetches(
            decode_pages(
                make_df(spark, MEASUREMENT_PAGES, [full_page, full_page]), "struct<>"
            )
        )
        assert collect_sorted_rows(
            outcomes_df, "page_count", "record_count", "unfinished"
        ) == [(1, 200, True)]


class TestReadings:
    def test_values_are_accepted_or_rejected_by_first_failed_check(self, spark):
        valid_values = {
            0: "0",
            -3.5: "-3.5",
            " 12.5 ": "12.5",
            12.34565: "12.3456",
            25.00005: "25.0001",
            "1e2": "100",
        }
        non_numeric_values = ["n/a", "", "NaN", "Infinity", "7d", True, [1], {"avg": 3}]
        values = [*valid_values, None, *non_numeric_values, 1000000, "-1e999", 10**30]
        parsed = parse(
            spark, page(7, [make_reading_record(NOON, value) for value in values])
        )
        assert [
            row[1:]
            for row in collect_sorted_rows(
                parsed.records, "record_index", "value", "reason"
            )
        ] == [
            *[(Decimal(expected), None) for expected in valid_values.values()],
            (None, "value_missing"),
            *[(None, "value_not_numeric")] * len(non_numeric_values),
            *[(None, "value_out_of_range")] * 3,
        ]

    def test_json_number_overflowing_double_is_out_of_range(self, spark):
        assert collect_sorted_rows(
            parse(spark, page(7, '{"results":[{"value":1e999}]}')).rejected, "reason"
        ) == [("value_out_of_range",)]

    def test_rejected_records_preserve_raw_text_and_are_deduplicated(self, spark):
        raw_page = page(
            7,
            [
                make_reading_record(None, 1),
                make_reading_record("", 2),
                make_reading_record("nope", 3),
            ],
        )
        assert collect_sorted_rows(
            parse(spark, raw_page, raw_page).rejected,
            "value_text",
            "time_text",
            "reason",
        ) == [
            ("1", None, "time_missing"),
            ("2", "", "time_missing"),
            ("3", "nope", "time_invalid"),
        ]

    def test_deduplication_keeps_latest_valid_record_per_timestamp(self, spark):
        same_instant = "2024-01-29T09:00:00-03:00"
        parsed = parse(
            spark,
            page(7, [make_reading_record(NOON, 1)], "2024-01-29", number=9),
            page(
                7,
                [
                    make_reading_record(NOON, 2),
                    make_reading_record(same_instant, 3),
                    make_reading_record(NOON, "n/a"),
                ],
            ),
        )
        assert collect_sorted_rows(
            readings.deduplicate_by_sensor_time(parsed.passing)
        ) == [(7, at(NOON), 3, at("2024-01-30"))]


def test_resolves_targets_against_stored_countries_before_fetched_countries(spark):
    country_records = [
        {"id": 3, "code": "AV", "name": "Avalon Renamed"},
        {"id": 9, "code": None, "name": None},
        {"id": 4, "code": "B1", "name": "Never Asked"},
        {"id": 4, "code": "B2", "name": "Brigadoon"},
        {"id": 4, "code": "B3", "name": "New Brigadoon"},
        {"id": 0, "code": "ZZ", "name": "Zero"},
        {"id": 8, "code": "ZZ", "name": "ZERO"},
        {"id": 5, "code": "", "name": "Codeless"},
    ]
    pages = [
        page(None, [], "2024-01-01"),
        page(None, country_records, "2024-01-20"),
        page(None, None, error="HTTP 408"),
    ]
    names = [
        "　aVALON ",
        "Avalon Renamed",
        "new brigadoon",
        "Brigadoon",
        "Zero",
        "Codeless",
        "Nowhere",
        " ",
    ]
    resolved_df = countries.resolve_targets(
        make_df(
            spark,
            TARGETS,
            [(target_id, name, "Town") for target_id, name in enumerate(names)],
        ),
        make_df(spark, COUNTRIES, [(1, 3, "AV", "Avalon"), (2, 30, "A2", "AVALON")]),
        countries.scan_countries(make_df(spark, COUNTRY_PAGES, pages)),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            resolved_df, "target_id", "status", "country_code", "country_name"
        )
    ] == [
        *[("stored", "AV", "Avalon")] * 2,
        *[("inserted", "B2", "Brigadoon")] * 2,
        *[("invalid", None, None)] * 2,
        *[("unknown", None, None)] * 2,
    ]


class TestStations:
    def records(self, spark, *pages):
        return stations.station_records(make_df(spark, LOCATION_PAGES, pages))

    def test_bounds_are_inclusive_and_lengths_count_code_points(self, spark):
        locations = [
            make_location_record(
                0,
                "Town",
                "🌿" * 300,
                provider=None,
                coordinates={"latitude": 90, "longitude": -180},
            ),
            make_location_record(2, "Town", "", coordinates=None),
            make_location_record(None, "Town", None),
            make_location_record(4, "Town", "x" * 301, provider={"name": "y" * 201}),
            make_location_record(
                5, "Town", coordinates={"latitude": 90.01, "longitude": -180.5}
            ),
        ]
        assert collect_sorted_rows(
            stations.rejected_stations(self.records(spark, page(3, locations))),
            "record_index",
            "reason",
        ) == [
            (2, "id_missing"),
            (2, "name_missing"),
            (3, "name_too_long"),
            (3, "provider_too_long"),
            (4, "latitude_out_of_range"),
            (4, "longitude_out_of_range"),
        ]

    def test_matches_only_latest_station_record_on_full_locality_name(self, spark):
        localities = [" MÜNDEN\t", "Munden", "Münden Centre", "", None]
        records_df = self.records(
            spark,
            page(
                3,
                [
                    make_location_record(20, "Münden"),
                    make_location_record(21, "Münden"),
                ],
                "2024-01-01",
            ),
            page(
                3,
                [
                    make_location_record(station_id, locality)
                    for station_id, locality in enumerate(localities)
                ],
            ),
            page(
                3,
                [
                    make_location_record(20, "Elsewhere"),
                    make_location_record(21, "Münden", name=None),
                ],
                number=2,
            ),
            page(4, [make_location_record(30, "Münden")]),
        )
        targets_df = make_df(
            spark,
            "target_id int, country_id bigint, locality string",
            [(1, 3, "münden "), (2, 3, "")],
        )
        matched_df = stations.match_targets(
            stations.get_current_stations(records_df),
            targets_df.withColumn("locality_key", stations.locality_key("locality")),
        )
        assert collect_sorted_rows(matched_df, "target_id", "station_id", "valid") == [
            (1, 0, True),
            (1, 21, False),
        ]

    def test_history_adds_version_for_every_change_including_reverts(self, spark):
        names = {
            "2024-01-01": "A",
            "2024-01-02": "A",
            "2024-01-02T06:00": None,
            "2024-01-02T09:00": "A",
        }
        pages = [
            page(3, [make_location_record(1, "Town", name)], fetched_at)
            for fetched_at, name in names.items()
        ]
        history_df = stations.station_history(self.records(spark, *pages))
        assert collect_sorted_rows(
            history_df, "version_number", "station_name", "valid_from", "valid_to"
        ) == [
            (1, "A", at("2024-01-01"), at("2024-01-02T06:00")),
            (2, None, at("2024-01-02T06:00"), at("2024-01-02T09:00")),
            (3, "A", at("2024-01-02T09:00"), None),
        ]


class TestSensors:
    def test_uses_latest_successful_sensor_list_even_if_empty(self, spark):
        pages = [
            page(
                1, make_sensor_list((11, 2)) + make_sensor_list((12, 2)), "2024-01-01"
            ),
            page(1, make_sensor_list((13, 2)), error="HTTP 500"),
            page(2, make_sensor_list((21, 2)), "2024-01-01"),
            page(2, []),
        ]
        assert collect_sorted_rows(
            sensors.scan_station_sensors(make_df(spark, SENSOR_PAGES, pages)),
            "sensor_id",
        ) == [(11,)]

    def test_malformed_entry_preserves_list_index(self, spark):
        pages_df = make_df(
            spark,
            SENSOR_PAGES,
            [page(1, [{"sensors": [7, None, {"id": 11, "parameter": "pm25"}]}])],
        )
        sensors_df = sensors.scan_station_sensors(pages_df)
        assert collect_sorted_rows(sensors_df, "list_index", "sensor_id") == [
            (0, None),
            (1, None),
            (2, 11),
        ]

    def test_keeps_last_monitored_entry_per_sensor(self, spark):
        entries = [
            (11, 2, ""),
            (12, 2, None),
            (12, 5, "ppm"),
            (11, 99, "x"),
            (0, 2, None),
            (None, 2, None),
        ]
        sensors_df = make_df(
            spark,
            "station_id bigint, list_index int, sensor_id bigint, parameter_id bigint, sensor_unit string",
            [(1, list_index, *entry) for list_index, entry in enumerate(entries)],
        )
        monitored_df = sensors.monitored_sensors(
            sensors_df, make_df(spark, PARAMETERS, MONITORED_PARAMETERS)
        )
        assert collect_sorted_rows(
            monitored_df, "sensor_id", "parameter", "sensor_unit", "unit_differs"
        ) == [
            (11, "pm25", None, False),
            (12, "no2", "ppm", True),
        ]

    def test_fetch_range_starts_at_watermark_of_any_age_or_defaults_to_week_lookback(
        self, spark
    ):
        ranges_df = sensors.plan_fetch_ranges(
            make_df(
                spark,
                SENSOR_PAGES,
                [
                    page(101, make_sensor_list((11, 2), (12, 5))),
                    page(102, make_sensor_list((21, 2))),
                ],
            ),
            make_df(spark, PARAMETERS, MONITORED_PARAMETERS),
            make_stations_df(spark, [(1,), (2,)]),
            make_df(spark, WATERMARKS, [(1, 1, "2019-05-01"), (1, 2, None)]),
            RUN_TIME,
        )
        assert collect_sorted_rows(
            ranges_df, "sensor_id", "range_start", "never_loaded"
        ) == [
            (11, at("2019-05-01"), False),
            (12, at("2024-01-24"), True),
            (21, at("2024-01-24"), True),
        ]


def test_every_delivery_is_valid_or_rejected_with_all_reasons(spark):
    rows = [
        make_delivery(1, 1, NOON, -4, "", "u" * 50),
        make_delivery(2, None, None, None, None, None),
        *[make_delivery(3, 9, NOON, 1, "p" * 51, "u" * 51)] * 2,
    ]
    feed_df = make_df(spark, FEED, rows)
    stations_df = make_stations_df(spark, [(1,)])
    assert collect_sorted_rows(
        feed.filter_valid_records(feed_df, stations_df), "delivery_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        feed.rejected_deliveries(feed_df, stations_df), "delivery_id", "reason"
    ) == [
        *[
            (2, f"{column}_missing")
            for column in ("parameter", "station", "time", "unit", "value")
        ],
        *[
            (3, reason)
            for reason in ("parameter_too_long", "station_unknown", "unit_too_long")
        ],
    ]
