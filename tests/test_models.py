"""Test the ML models on synthetic air quality data with known patterns and injected faults."""

import math
import random
from datetime import date

import numpy as np
import pytest

from hazemark.models import faults, forecasts, profiles, queries, regressions
from hazemark.sources.dataset import Dataset
from tests.builders import at, make_facts_df, collect_sorted_rows, make_stations_df
from tests.comparison import connect_duckdb

START, SPLIT = "2024-01-01", date(2024, 1, 22)
DAYS, LOCALITIES, STATIONS_EACH = 30, 25, 3


@pytest.fixture(scope="module")
def climate() -> dict[tuple[int, int], float]:
    """Generate a reading per station every three hours from a mean-reverting process for each locality."""
    rng, readings = random.Random(9), {}
    for locality in range(LOCALITIES):
        baseline = rng.uniform(1.8, 3.2)
        weather_effect = 0.0
        for hour in range(0, DAYS * 24, 3):
            weather_effect = 0.94 * weather_effect + rng.gauss(0, 0.15)
            for key in range(locality * STATIONS_EACH, (locality + 1) * STATIONS_EACH):
                readings[key, hour] = round(
                    math.exp(baseline + weather_effect + rng.gauss(0, 0.1)), 2
                )
    return readings


@pytest.fixture(scope="module")
def stations(spark):
    return make_stations_df(
        spark,
        [(key, key // STATIONS_EACH) for key in range(LOCALITIES * STATIONS_EACH)],
    )


def make_hourly_facts_df(spark, readings: dict[tuple[int, int], float]):
    edge_cases = [
        (404, START, 5),
        (0, at(START, minutes=1), -999),
        (0, at(START, minutes=2), 9999),
        (0, START, 70, "no2"),
    ]
    return make_facts_df(
        spark,
        [
            *edge_cases,
            *[
                (key, at(START, hours=hour), value)
                for (key, hour), value in readings.items()
            ],
        ],
    )


def scale_future_readings(readings: dict) -> dict:
    """Return a copy of the readings with values tripled on and after the split date."""
    return {
        (key, hour): round(value * 3, 2) if hour >= 21 * 24 else value
        for (key, hour), value in readings.items()
    }


def get_split_date_values(result, key: str, column: str) -> list[float]:
    return result[result.forecast_date == SPLIT].sort_values(key)[column].tolist()


class TestForecasts:
    def test_next_day_forecast_beats_persistence_without_data_leakage(
        self, spark, climate
    ):
        result = forecasts.forecast_next_day_means(
            make_hourly_facts_df(spark, climate), SPLIT
        ).toPandas()
        assert len(result) == LOCALITIES * STATIONS_EACH * (DAYS - 21)
        mae = (result.predicted_mean - result.actual_mean).abs().mean()
        assert mae < 0.9 * (result.previous_mean - result.actual_mean).abs().mean()

        scaled_result = forecasts.forecast_next_day_means(
            make_hourly_facts_df(spark, scale_future_readings(climate)), SPLIT
        ).toPandas()
        expected = get_split_date_values(result, "station_sk", "predicted_mean")
        assert get_split_date_values(
            scaled_result, "station_sk", "predicted_mean"
        ) == pytest.approx(expected)

    def test_exceedance_risk_beats_base_rate_without_data_leakage(
        self, spark, climate, stations
    ):
        result = forecasts.exceedance_risk(
            make_hourly_facts_df(spark, climate), stations, SPLIT
        ).toPandas()
        assert (
            len(result) == LOCALITIES * (DAYS - 21)
            and result.probability.between(0, 1).all()
        )
        assert (
            (result.probability - result.exceeded) ** 2
        ).mean() < 0.7 * result.exceeded.var(ddof=0)

        scaled_result = forecasts.exceedance_risk(
            make_hourly_facts_df(spark, scale_future_readings(climate)), stations, SPLIT
        ).toPandas()
        expected = get_split_date_values(result, "locality_sk", "probability")
        assert get_split_date_values(
            scaled_result, "locality_sk", "probability"
        ) == pytest.approx(expected, abs=1e-6)

    @pytest.mark.parametrize("first_day", [21, 20])
    def test_forecasts_with_zero_or_one_training_example(
        self, spark, stations, first_day
    ):
        facts_df = make_facts_df(
            spark, [(1, f"2024-01-{day}", 30) for day in (*range(first_day, 23), 24)]
        )
        (forecast,) = collect_sorted_rows(
            forecasts.forecast_next_day_means(facts_df, SPLIT)
        )
        assert forecast == (1, SPLIT, 30, 30, pytest.approx(30))
        assert collect_sorted_rows(
            forecasts.exceedance_risk(facts_df, stations, SPLIT)
        ) == [(0, SPLIT, True, 1)]


class TestClusters:
    def test_clusters_stations_by_local_peak_hour_across_time_zones(self, spark):
        rng = random.Random(10)
        peak_hours = (2, 8, 14, 20)
        utc_offsets = {key: rng.randint(-11, 12) for key in range(80)}
        readings = [
            (
                key,
                at(START, hours=hour),
                f"{(key + 1) * (3 + math.cos(angle) + rng.gauss(0, 0.1)):.4f}",
            )
            for key, utc_offset in utc_offsets.items()
            for hour in range(24)
            for angle in [(hour + utc_offset - peak_hours[key % 4]) * math.pi / 12]
        ]
        constant_sk = 100
        incomplete_sk = 101
        no_coords_sk = 102
        readings += [(constant_sk, at(START, hours=hour), 5) for hour in range(24)]
        readings += [
            (incomplete_sk, at(START, hours=hour), hour or -999) for hour in range(24)
        ]
        readings += [(no_coords_sk, at(START, hours=hour), hour) for hour in range(24)]
        stations_with_coords = [
            (key, 1, 0.0, utc_offset * 15 - 7.5)
            for key, utc_offset in (
                utc_offsets | {constant_sk: 0, incomplete_sk: 0}
            ).items()
        ]

        profiles_df = profiles.build_daily_profiles(
            make_facts_df(spark, readings),
            make_stations_df(spark, [*stations_with_coords, (no_coords_sk,)]),
        )
        keys, clusters, distances = map(
            np.array, zip(*collect_sorted_rows(profiles.cluster_profiles(profiles_df)))
        )
        assert keys.tolist() == list(utc_offsets)
        assert len(set(zip(keys % 4, clusters))) == len(set(clusters)) == 4
        vectors = np.array([profile for _, profile in collect_sorted_rows(profiles_df)])
        centroids = np.array(
            [vectors[clusters == cluster].mean(axis=0) for cluster in clusters]
        )
        assert distances == pytest.approx(np.linalg.norm(vectors - centroids, axis=1))

    @pytest.mark.parametrize("hours", [0, 24])
    def test_fewer_profiles_than_clusters(self, spark, hours):
        facts_df = make_facts_df(
            spark, [(1, at(START, hours=hour), hour) for hour in range(hours)]
        )
        profiles_df = profiles.build_daily_profiles(
            facts_df, make_stations_df(spark, [(1, 1, 0.0, 0.0)])
        )
        assert collect_sorted_rows(profiles.cluster_profiles(profiles_df)) == (
            [(1, 0, 0)] if hours else []
        )


def test_flags_sensor_faults_but_not_locality_wide_pollution(spark, climate, stations):
    readings = dict(climate)
    anomaly_hours = range(10 * 24, 11 * 24, 3)
    for hour in anomaly_hours:
        readings[3, hour] = 12
        readings[6, hour] = round(climate[6, hour] * 4, 2)
        for key in (12, 13, 14):
            readings[key, hour] = round(climate[key, hour] * 4, 2)
    readings[9, anomaly_hours[2]] = 950

    scores_df = faults.score_faults(make_hourly_facts_df(spark, readings), stations)
    assert (
        scores_df.where("fault_score between 0 and 1").count()
        == LOCALITIES * STATIONS_EACH * DAYS + 1
    )
    assert collect_sorted_rows(
        scores_df.where("fault_score >= 0.5"),
        "station_sk",
        "measurement_date",
        "likely_fault",
    ) == [
        (0, date(2024, 1, 1), "error_code"),
        (3, date(2024, 1, 11), "stuck"),
        (6, date(2024, 1, 11), "offset"),
        (9, date(2024, 1, 11), "spike"),
    ]


def test_detects_faults_in_permanently_stuck_and_sparse_sensors(
    spark, climate, stations
):
    sampling_interval_hours = {9: 6, 15: 24, 18: 24}
    stuck_days = {
        3: range(DAYS),
        6: range(12, DAYS),
        9: range(10, 20),
        15: range(5, 15),
    }
    readings = {
        (key, hour): 12 if hour // 24 in stuck_days.get(key, ()) else value
        for (key, hour), value in climate.items()
        if hour % sampling_interval_hours.get(key, 3) == 0
    }
    readings[18, 20 * 24] = 950
    scores_df = faults.score_faults(
        make_hourly_facts_df(spark, readings), stations
    ).where("station_sk > 0")
    flagged = {
        (key, day.day - 1): fault
        for key, day, fault in collect_sorted_rows(
            scores_df.dropna(), "station_sk", "measurement_date", "likely_fault"
        )
    }
    assert flagged.pop((18, 20)) in ("spike", "offset")
    assert flagged == {
        (key, day): "stuck" for key, days in stuck_days.items() for day in days
    }


class TestQualityOnTheSampleTables:
    def test_forecast_beats_persistence_baseline(self, spark, sample_folder):
        result = queries.pm25_next_day_forecast(spark, sample_folder).toPandas()
        mae = (
            result[["predicted_mean", "previous_mean"]]
            .sub(result.actual_mean, axis=0)
            .abs()
            .mean()
        )
        assert len(result) >= 500 and mae.predicted_mean <= 0.98 * mae.previous_mean

    def test_exceedance_risk_beats_training_base_rate(self, spark, sample_folder):
        with connect_duckdb(sample_folder) as connection:
            (base_rate,) = connection.sql(f"""WITH days AS (
                        SELECT locality_sk, measurement_timestamp::DATE AS day, max(value) > 25 AS exceeded
                        FROM fact_air_quality_measurement JOIN dim_station USING (station_sk)
                        WHERE parameter = 'pm25' GROUP BY ALL)
                    SELECT avg(exceeded::INT) FROM days
                    SEMI JOIN (SELECT locality_sk, day + 1 AS day FROM days) USING (locality_sk, day)
                    WHERE day < '{SPLIT}'""").fetchall()[0]
        result = queries.exceedance_risk(spark, sample_folder).toPandas()
        assert len(result) >= 200
        model_brier, baseline_brier = (
            ((probability - result.exceeded) ** 2).mean()
            for probability in (result.probability, base_rate)
        )
        assert model_brier <= 0.85 * baseline_brier

    def test_clusters_meet_minimum_explained_variance(self, spark, sample_folder):
        dataset = Dataset(spark, sample_folder)
        vectors = np.array(
            [
                profile
                for _, profile in collect_sorted_rows(
                    profiles.build_daily_profiles(dataset.facts, dataset.stations)
                )
            ]
        )
        result = queries.station_profile_clusters(spark, sample_folder).toPandas()
        assert result.cluster_id.nunique() == 4
        assert (result.centre_distance**2).sum() <= 0.6 * (
            (vectors - vectors.mean(axis=0)) ** 2
        ).sum()


def test_trend_accounts_for_date_gaps_and_ignores_error_codes(spark):
    rising_rows = [
        (1, at(START, days=day), 10 + 2 * day) for day in (0, 1, 2, 3, 4, 5, 20)
    ]
    constant_rows = [(2, at(START, days=day), "0.1") for day in range(7)]
    insufficient_rows = [
        (3, at(START, days=day), 9999 if day == 6 else 1) for day in range(7)
    ]
    trends_df = regressions.series_trend(
        make_facts_df(
            spark,
            [
                *rising_rows,
                *constant_rows,
                *insufficient_rows,
                (1, at(START, hours=1), -999),
            ],
        )
    )
    assert collect_sorted_rows(trends_df, "station_sk", "slope_per_day") == [
        (1, pytest.approx(2)),
        (2, 0),
    ]


def test_calibration_detects_bias_and_returns_null_for_constant_series(spark):
    value_fns = {
        1: lambda hour: hour,
        2: lambda hour: 2 * hour + 1,
        3: lambda hour: hour,
        4: lambda hour: "0.1",
    }
    readings = [
        (key, at(START, hours=hour), value_fn(hour))
        for key, value_fn in value_fns.items()
        for hour in range(24)
    ]
    stations_df = make_stations_df(spark, [(1, 1), (2, 1), (3, 2), (4, 2)])
    calibration_df = regressions.station_calibration(
        make_facts_df(spark, readings), stations_df
    )
    assert collect_sorted_rows(
        calibration_df, "station_sk", "slope", "correlation"
    ) == [
        (1, pytest.approx(2), pytest.approx(1)),
        (2, pytest.approx(0.5), pytest.approx(1)),
        (3, None, None),
        (4, None, None),
    ]
