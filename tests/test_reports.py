import random
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from hazemark.defaults import RUN_TIME
from hazemark.reports import bulletin, insights, localities, sketches
from hazemark.schema import FACTS, LOCALITIES, STATIONS, TARGETS
from hazemark.sources.dataset import Warehouse
from tests.builders import (
    UNIT,
    at,
    make_dataset,
    make_fact,
    make_facts_df,
    make_df,
    collect_sorted_rows,
    station,
    make_stations_df,
)


@pytest.fixture(scope="module")
def tables(spark):
    """Return facts, stations and localities covering the boundary conditions of all three reports."""
    station_names = {
        1: "North",
        2: "South",
        3: "Centre",
        4: "Centre",
        5: "East",
        6: "West",
        7: "Harbour",
        8: "Lost",
    }
    locality_by_station = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 3, 8: 99}
    readings = [
        (1, "2024-01-10T12:00", 40),
        (1, "2024-01-23T23:59:59", 100),
        (1, "2024-01-24", 10),
        (1, "2024-01-24T01:00", 20),
        (2, "2024-01-24T01:00", 25),
        (1, "2024-01-29T22:00-03:00", 30),
        (2, "2024-01-30T05:00", "25.0001"),
        (5, "2024-01-30", -1),
        (5, "2024-02-01", "3.01"),
        (8, "2024-01-30", 70),
        (404, "2024-01-30", 70),
        (1, "2024-01-27T23:59:59", 500, "no2"),
        (1, "2024-01-28", 50, "no2"),
        (2, "2024-01-29", 50, "no2"),
        (3, "2024-01-29", 80, "no2"),
        (4, "2024-01-29", 10, "no2"),
        (5, "2024-01-29", "30.004", "no2"),
        (6, "2024-01-29", "30.001", "no2"),
    ]
    locality_rows = [
        (1, "Newport", "AV", "Avalon"),
        (2, "Glen", "BR", "Brigadoon"),
        (3, "Quiet", "AV", "Avalon"),
    ]
    return (
        make_facts_df(spark, readings),
        make_df(
            spark,
            STATIONS,
            [
                station(key, locality_by_station[key], name=name)
                for key, name in station_names.items()
            ],
        ),
        make_df(spark, LOCALITIES, locality_rows),
    )


def test_trailing_mean_includes_window_start_and_future_readings(tables):
    means_df = insights.compute_trailing_mean(*tables, RUN_TIME)
    assert collect_sorted_rows(means_df, "locality_name", "mean_value") == [
        ("Glen", Decimal("1.01")),
        ("Newport", 22),
    ]


def test_single_reading_strictly_above_limit_flags_utc_date_as_exceedance(tables):
    summary_df = insights.summarise_exceedances(insights.exceedance_days(*tables))
    assert collect_sorted_rows(
        summary_df, "locality_name", "exceedance_dates", "day_count"
    ) == [("Newport", "2024-01-10, 2024-01-23, 2024-01-30", 3)]


def test_exceedance_pollutant_and_limit_are_configurable(tables):
    exceedances_df = insights.exceedance_days(*tables, parameter="no2", limit=79.9)
    assert collect_sorted_rows(exceedances_df, "exceedance_date", "max_value") == [
        (date(2024, 1, 27), 500),
        (date(2024, 1, 29), 80),
    ]


def test_stations_are_grouped_by_name_and_ranked_before_rounding(tables):
    means_df = insights.station_means(*tables, RUN_TIME)
    assert collect_sorted_rows(
        insights.get_top_stations(means_df), "station_name", "mean_value"
    ) == [
        ("East", 30),
        ("North", 50),
        ("South", 50),
    ]
    ranks = dict(
        collect_sorted_rows(
            insights.rank_stations(means_df), "station_name", "station_rank"
        )
    )
    assert ranks == {"North": 1, "South": 1, "Centre": 3, "East": 1, "West": 2}


def test_every_target_gets_all_three_reports_and_one_headline(spark, tables):
    targets_df = make_df(
        spark,
        TARGETS,
        [(1, " AVALON", "newport\n"), (2, "Avalon", "Quiet"), (3, "Avalon", "Glen")],
    )
    report_df = insights.insights(targets_df, *tables, RUN_TIME)
    assert collect_sorted_rows(report_df, "target_id", "has_data") == [
        *[(1, True)] * 4,
        *[(2, False)] * 3,
        *[(3, False)] * 3,
    ]
    empty_metrics = (None, None, 0, 0, None, None, None, None)
    headline_rows = collect_sorted_rows(
        insights.headlines(targets_df, *tables, RUN_TIME)
    )
    assert headline_rows == [
        (1, 22, UNIT, 5, 1, 3, "North", 50, UNIT),
        (2, *empty_metrics),
        (3, *empty_metrics),
    ]


def test_headline_uses_most_frequent_unit_for_mean_and_exceedance_days(spark, tables):
    minority_unit_rows = [
        (1, f"2024-01-{day}", 90, "pm25", "ug/m3") for day in (25, 26)
    ]
    facts_df = make_facts_df(
        spark,
        [
            *minority_unit_rows,
            (2, "2024-01-27", 10),
            (2, "2024-01-28", 20),
            (2, "2024-01-29", 30),
        ],
    )
    headline_df = insights.headlines(
        make_df(spark, TARGETS, [(1, "Avalon", "Newport")]),
        facts_df,
        *tables[1:],
        RUN_TIME,
    )
    assert collect_sorted_rows(
        headline_df, "pm25_mean", "pm25_unit", "pm25_groups", "exceedance_days"
    ) == [(20, UNIT, 2, 1)]


def test_daily_index_uses_24_hour_particulate_mean_and_breaks_ties_by_pollutant_order(
    spark, tables
):
    readings = [
        (2, "2024-01-01T23:00", 50),
        (1, "2024-01-01T23:30", 121, "no2"),
        (2, "2024-01-02T22:59", 0),
        (2, "2024-01-02T23:00", 20),
        (1, "2024-01-02T05:00", 9999),
        (4, "2024-01-03T05:00", "50.0001", "o3"),
        (3, "2024-01-03T06:00", 100, "o3"),
    ]
    assert collect_sorted_rows(
        bulletin.compute_daily_index(make_facts_df(spark, readings), tables[1])
    ) == [
        (1, date(2024, 1, 1), 4, "pm25", 2, 1, 1),
        (1, date(2024, 1, 2), 3, "pm25", 2, 2, 0),
        (1, date(2024, 1, 3), 2, "o3", 3, 2, 0),
    ]


def test_midnight_reading_is_included_at_both_window_boundaries(spark, tables):
    facts_df = make_facts_df(
        spark, [(1, "2024-01-10", 10), (1, at("2024-01-10", microseconds=1), 20)]
    )
    history_df = localities.compute_trailing_mean_history(
        facts_df, *tables[1:], date(2024, 1, 1), date(2024, 1, 31)
    )
    assert [
        (day.day, mean)
        for day, mean in collect_sorted_rows(history_df, "report_date", "mean_value")
    ] == [
        (10, 10),
        *[(day, 15) for day in range(11, 18)],
    ]


def test_missing_day_ends_episode_and_yields_null_day_over_day_change(spark, tables):
    facts_df = make_facts_df(
        spark, [(1, "2023-12-31", 30), (2, "2024-01-01", 41), (1, "2024-01-03", 26)]
    )
    assert collect_sorted_rows(
        localities.find_exceedance_episodes(facts_df, tables[1])
    ) == [
        (1, date(2023, 12, 31), date(2024, 1, 1), 2, 41),
        (1, date(2024, 1, 3), date(2024, 1, 3), 1, 26),
    ]
    changes = collect_sorted_rows(
        localities.compute_daily_means(facts_df, *tables[1:]),
        "measurement_date",
        "mean_change",
    )
    assert [change for _, change in changes] == [None, 11, None]


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(6)
    groups = {
        1: [Decimal(f"{rng.lognormvariate(3, 1):.4f}") for _ in range(20_000)],
        2: [Decimal(rng.choice([-999, 0, 0, 7, 9999])) for _ in range(500)],
        3: [Decimal("999999.9999")],
    }
    rows = [
        (key, at("2024-01-01", seconds=n), value)
        for key in groups
        for n, value in enumerate(groups[key])
    ]
    facts_df = make_facts_df(spark, [*rows, (404, "2024-01-01", 1)])
    result = collect_sorted_rows(
        sketches.estimate_locality_percentiles(
            facts_df, make_stations_df(spark, [(key, key) for key in groups])
        )
    )
    assert [(key, count) for key, _, count, *_ in result] == [
        (key, len(group)) for key, group in groups.items()
    ]
    for key, _, count, *estimates in result:
        sorted_values = sorted(groups[key])
        tolerance = 0.005 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.98), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_estimates_weekly_station_counts_from_compact_daily_sketches(spark, tmp_path):
    stations_by_day = {
        1: range(0, 6000),
        2: range(4000, 9000),
        8: range(8990, 9003),
        20: range(1),
    }
    rows_by_table = {
        FACTS: [
            make_fact(key, f"2024-01-{day:02}", 1)
            for day, keys in stations_by_day.items()
            for key in [*keys, -404]
        ],
        STATIONS: [station(key) for key in range(9003)],
        LOCALITIES: [(1, "Newport", "AV", "Avalon")],
    }
    warehouse = Warehouse.copy_of(make_dataset(spark, tmp_path, rows_by_table))
    sketches.store_station_sketches(warehouse)
    sketches_df = warehouse.read(sketches.STATION_SKETCHES)
    assert (
        max(len(sketch) for (sketch,) in collect_sorted_rows(sketches_df, "stations"))
        < 17_000
    )
    result = collect_sorted_rows(sketches.active_stations(sketches_df))
    assert [count for _, _, count, _, _ in result] == [
        len(keys) for keys in stations_by_day.values()
    ]
    assert [daily_count for *_, daily_count, _ in result] == pytest.approx(
        [6000, 5000, 13, 1], rel=0.05
    )
    assert [weekly_count for *_, weekly_count in result] == pytest.approx(
        [6000, 9000, 5003, 1], rel=0.05
    )
