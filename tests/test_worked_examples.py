"""Check named queries against hand-calculated results on a small synthetic warehouse."""

from datetime import date
from decimal import Decimal

import pytest

from hazemark import schema
from hazemark.catalogue import discover_queries
from hazemark.defaults import RUN_TIME
from tests.builders import (
    MONITORED_PARAMETERS,
    UNIT,
    at,
    make_dataset,
    make_delivery,
    make_fact,
    make_location_record,
    page,
    make_reading_record,
    collect_sorted_rows,
    make_sensor_list,
    station,
)

DECEMBER = at("2023-12-29T08:00")
WEEK_AGO = at("2024-01-24")
FETCHED = at("2024-01-30")
SATURDAY = at("2024-01-27T10:00")
MONDAY = at("2024-01-29T10:00")
QUARTER_PAST = at("2024-01-27T10:15")
HALF_PAST = at("2024-01-27T10:30")
MONDAY_LATER = at("2024-01-29T12:30")

# A reading missing from the facts, a revised reading, a null record and a new reading after the watermark.
SENSOR_11_READINGS = [
    make_reading_record("2024-01-27T09:00:00Z", 7),
    make_reading_record("2024-01-27T10:00:00Z", 31),
    None,
]
SENSOR_11_READINGS += [make_reading_record("2024-01-28T00:00:00Z", 8)]

INPUT_TABLES = {
    schema.COUNTRIES: [(1, 3, "AV", "Avalon")],
    schema.PARAMETERS: MONITORED_PARAMETERS,
    schema.LOCALITIES: [(1, "Newport", "AV", "Avalon"), (2, "Glen", "AV", "Avalon")],
    # Station 1 is at the centre of a grid cell; station 2 is 0.01 degrees (1,112 m) north of it.
    schema.STATIONS: [
        (1, 101, "Quay", "City", 0.0625, 0.0625, 1),
        (2, 102, "Mill", "City", 0.0725, 0.0625, 1),
        station(3, 2),
    ],
    schema.FACTS: [
        make_fact(1, SATURDAY, 30),
        make_fact(1, HALF_PAST, "10.01"),
        make_fact(1, QUARTER_PAST, -4, "no2"),
        make_fact(2, MONDAY, 50),
        make_fact(3, DECEMBER, 26),
        make_fact(3, WEEK_AGO, 5, unit="ug/m3"),
        make_fact(404, DECEMBER, 99),
    ],
    schema.WATERMARKS: [
        (1, 1, HALF_PAST),
        (1, 2, "2024-01-26"),
        (2, 1, None),
        (2, 2, DECEMBER),
        (3, 2, None),
    ],
    schema.TARGETS: [(1, " avalon", "NEWPORT"), (2, "Nowhere", "Newport")],
    schema.LOCATION_PAGES: [
        page(
            3,
            [
                make_location_record(101, "Newport"),
                make_location_record(102, "Newport", None),
                make_location_record(103, "Glen"),
            ],
        ),
        page(4, []),
    ],
    schema.SENSOR_PAGES: [
        page(101, make_sensor_list((11, 2), (12, 5), (13, 99))),
        page(102, make_sensor_list((21, 2))),
    ],
    schema.MEASUREMENT_PAGES: [
        *[page(11, SENSOR_11_READINGS, "2024-01-29")] * 2,
        page(12, None, error="HTTP 503"),
        page(13, [{}] * 200),
    ],
    schema.FEED: [
        *[make_delivery(1, 1, MONDAY, 30, received_at="2024-01-29T11:00")] * 2,
        make_delivery(2, 1, MONDAY, 20),
        make_delivery(3, 1, MONDAY, 7, "no2"),
        make_delivery(4, 2, MONDAY, 51),
        make_delivery(5, 1, MONDAY_LATER, 26),
        make_delivery(6, 1, None, 90),
    ],
}

EXPECTED_RESULTS = {
    "coverage_counts": [(1, 2, 1, 3, 2, 4), (2, 0, 0, 0, 0, 0)],
    "find_duplicate_keys": [
        (1, "pm25", MONDAY, 3, 2, False, 2),
        (2, "pm25", MONDAY, 1, 1, True, 2),
    ],
    "fetch_health": [
        ("location_pages", date(2024, 1, 30), 2, 2, 0, 0, 1, 3),
        ("measurement_pages", date(2024, 1, 29), 1, 1, 0, 0, 0, 4),
        ("measurement_pages", date(2024, 1, 30), 2, 2, 1, 1, 0, 200),
        ("sensor_pages", date(2024, 1, 30), 2, 2, 0, 0, 0, 2),
    ],
    "late_readings_missed": [(1, "pm25", 2, 1, 1, at("2024-01-27T09:00"))],
    "refetch_plan": [
        (1, 12, at("2024-01-26"), RUN_TIME, FETCHED, "failed"),
        (2, 21, WEEK_AGO, RUN_TIME, None, "never_fetched"),
    ],
    "watermark_audit": [
        (1, 1, HALF_PAST, HALF_PAST, "ok"),
        (1, 2, at("2024-01-26"), QUARTER_PAST, "behind"),
        (2, 1, None, MONDAY, "unset"),
        (2, 2, DECEMBER, None, "ahead"),
        (3, 1, None, WEEK_AGO, "row_missing"),
        (3, 2, None, None, "never_loaded"),
    ],
    "provider_scorecard": [
        (None, 1, 1, 1, 1, 2, 0, WEEK_AGO),
        ("City", 2, 1, 0, 2, 4, 1, MONDAY),
    ],
    "unit_audit": [(3, "pm25", "ug/m3", 1, WEEK_AGO, WEEK_AGO)],
    "monitored_parameters": [
        (1, 2, "pm25", UNIT, 2, 2, 0),
        (2, 5, "no2", UNIT, 1, 1, 0),
    ],
    "target_recent_readings": [
        (1, 1, "Quay", SATURDAY, 30, UNIT),
        (1, 1, "Quay", HALF_PAST, Decimal("10.01"), UNIT),
        (1, 2, "Mill", MONDAY, 50, UNIT),
    ],
    "latest_readings": [
        (1, QUARTER_PAST, "no2", -4, UNIT, False),
        (1, HALF_PAST, "pm25", Decimal("10.01"), UNIT, False),
        (2, MONDAY, "pm25", 50, UNIT, False),
        (3, WEEK_AGO, "pm25", 5, "ug/m3", False),
        (404, DECEMBER, "pm25", 99, UNIT, True),
    ],
    "worst_localities": [(1, "Newport", "AV", 1, 30, 2), (2, "Glen", "AV", 2, 5, 0)],
    "diurnal_profile": [
        (1, "no2", True, 10, 1, -4),
        (1, "pm25", False, 10, 1, 50),
        (1, "pm25", True, 10, 2, Decimal("20.01")),
        (2, "pm25", False, 0, 1, 5),
        (2, "pm25", False, 8, 1, 26),
    ],
    "hourly_pollutant_table": [
        (1, SATURDAY, Decimal("20.005"), -4, None, None),
        (2, MONDAY, 50, None, None, None),
        (3, DECEMBER, 26, None, None, None),
        (3, WEEK_AGO, 5, None, None, None),
        (404, DECEMBER, 99, None, None, None),
    ],
    "approx_frequent_exceeders": [(1, "AV", 3, 1), (2, "AV", 3, 1), (3, "AV", 3, 1)],
    "nearest_stations": [(1, 1, 2, 1112), (2, 1, 1, 1112)],
    "stream_deduplicate": [
        (1, at("2024-01-29T11:00"), *make_fact(1, MONDAY, 30)),
        (2, FETCHED, *make_fact(1, MONDAY, 20)),
        (3, FETCHED, *make_fact(1, MONDAY, 7, "no2")),
        (4, FETCHED, *make_fact(2, MONDAY, 51)),
        (5, FETCHED, *make_fact(1, MONDAY_LATER, 26)),
        (6, FETCHED, *make_fact(1, None, 90)),
    ],
    "stream_hourly_means": [
        (1, "no2", MONDAY, 1, 7, 7),
        (1, "pm25", MONDAY, 2, Decimal("35.5"), 51),
        (1, "pm25", at("2024-01-29T12:00"), 1, 26, 26),
    ],
    "stream_sliding_no2_means": [
        (1, at(f"2024-01-{day}"), at(f"2024-01-{day}", days=3), 1, 7)
        for day in (27, 28, 29)
    ],
    "stream_exceedance_sessions": [
        (1, MONDAY, MONDAY, 1, 30),
        (1, MONDAY_LATER, MONDAY_LATER, 1, 26),
        (2, MONDAY, MONDAY, 1, 51),
    ],
    "stream_pollutant_pairs": [(1, 3, 1, MONDAY, 30, 7), (2, 3, 1, MONDAY, 20, 7)],
    "stream_exceedance_alerts": [(1, date(2024, 1, 29), "Newport", "Avalon")],
    "stream_series_state": [
        (1, "no2", MONDAY, 7, 1, 1),
        (1, "pm25", MONDAY_LATER, 26, 3, 2),
        (2, "pm25", MONDAY, 51, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    folder = make_dataset(spark, tmp_path_factory.mktemp("world"), INPUT_TABLES).folder
    return lambda name: discover_queries()[name](spark, folder)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(query, name):
    assert collect_sorted_rows(query(name)) == EXPECTED_RESULTS[name]


def test_enrichment_returns_one_row_per_fact_with_known_station(query):
    rows = collect_sorted_rows(query("enrich_measurements"))
    assert [row[0] for row in rows] == [1, 1, 1, 2, 3, 3]
    assert rows[3] == (
        2,
        MONDAY,
        "pm25",
        50,
        UNIT,
        102,
        "Mill",
        "City",
        0.0725,
        0.0625,
        "Newport",
        "AV",
        "Avalon",
    )
    assert rows[5] == (
        3,
        WEEK_AGO,
        "pm25",
        5,
        "ug/m3",
        103,
        "Station 3",
        None,
        None,
        None,
        "Glen",
        "AV",
        "Avalon",
    )


def test_streaming_upsert_inserts_three_facts_and_updates_one(query):
    facts_df = query("stream_upsert_measurements")
    assert facts_df.count() == 10
    assert collect_sorted_rows(
        facts_df.filter(facts_df.measurement_timestamp >= MONDAY)
    ) == [
        make_fact(1, MONDAY, 7, "no2"),
        make_fact(1, MONDAY, 20),
        make_fact(1, MONDAY_LATER, 26),
        make_fact(2, MONDAY, 51),
    ]


def test_rollup_averages_raw_readings_at_every_level(query):
    january_df = query("monthly_rollup").filter(
        "parameter = 'pm25' and month_start = '2024-01-01'"
    )
    assert collect_sorted_rows(january_df.drop("parameter", "month_start")) == [
        ("country", "AV", None, None, 4, 3, Decimal("23.75"), 50),
        ("locality", "AV", 1, None, 3, 2, 30, 50),
        ("locality", "AV", 2, None, 1, 1, 5, 5),
        ("station", "AV", 1, 1, 2, 1, Decimal("20.01"), 30),
        ("station", "AV", 1, 2, 1, 1, 50, 50),
        ("station", "AV", 2, 3, 1, 1, 5, 5),
        ("world", None, None, None, 4, 3, Decimal("23.75"), 50),
    ]


def test_surface_uses_inverse_distance_weighting_within_radius(query):
    cells = collect_sorted_rows(query("pm25_surface"))
    assert [cell[:3] for cell in cells] == [
        (-1, 0, 1),
        (0, -1, 2),
        (0, 0, 2),
        (0, 1, 2),
        (1, 0, 2),
    ]
    assert cells[0][3] == pytest.approx(20.005)
    assert cells[2][3] == pytest.approx(
        (20.005 + 50 / 1.11195**2) / (1 + 1 / 1.11195**2)
    )


def test_regions_connect_diagonally_and_across_antimeridian_but_not_across_days(
    spark, tmp_path
):
    positions = [(0.01, 179.95), (0.2, 180.0), (0.2, -179.8), (0.2, -179.6)]
    input_tables = {
        schema.STATIONS: [
            station(key, 1, *position) for key, position in enumerate(positions)
        ],
        schema.FACTS: [
            *[make_fact(key, MONDAY, 26) for key in range(4)],
            make_fact(0, SATURDAY, 26),
            make_fact(1, SATURDAY, 25),
        ],
    }
    assert collect_sorted_rows(
        discover_queries()["hotspot_regions"](
            spark, make_dataset(spark, tmp_path, input_tables).folder
        )
    ) == [
        (date(2024, 1, 27), 0, 1439, 0, 1439, 1),
        (date(2024, 1, 29), 0, 1439, 0, 1439, 3),
        (date(2024, 1, 29), 1, -1440, 0, 1439, 3),
        (date(2024, 1, 29), 1, -1439, 0, 1439, 3),
        (date(2024, 1, 29), 1, -1437, 1, -1437, 1),
    ]
