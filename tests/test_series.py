import random
import statistics
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from hazemark.series import hourly, outliers, sequences
from tests.builders import at, make_facts_df, collect_sorted_rows

START_DATE = "2024-01-10"


def create_hourly_facts(spark, values_by_hour: dict[float, object]):
    return make_facts_df(
        spark,
        [
            (1, at(START_DATE, hours=hour), value)
            for hour, value in values_by_hour.items()
        ],
    )


def test_rolling_mean_averages_all_readings_in_time_based_window(spark):
    means_df = hourly.compute_rolling_mean(
        create_hourly_facts(spark, {0: 10, 0.5: 20, 23.9: 60, 24: "-60.01", 60: 7})
    )
    assert [row[3:] for row in collect_sorted_rows(means_df)] == [
        (2, 1, 15),
        (3, 2, 30),
        (2, 2, Decimal("-0.01")),
        (1, 1, 7),
    ]


def test_only_gaps_of_up_to_six_hours_are_filled(spark):
    filled_df = hourly.fill_gaps(
        create_hourly_facts(spark, {0: 0, 2: "-0.0001", 9: "6.9999", 17: 1})
    )
    assert [
        (start.hour, value, is_filled)
        for *_, start, value, is_filled in collect_sorted_rows(filled_df)
    ] == [
        (0, 0, False),
        (1, Decimal("-0.0001"), True),
        *[(2 + step, step - Decimal("0.0001"), 0 < step < 7) for step in range(8)],
        (17, 1, False),
    ]


def test_daily_compliance_requires_eighteen_hours_of_coverage(spark):
    at_limit = {hour: 25 for hour in range(18)}
    above_limit = {24 + hour: "25.0001" if hour == 23 else 25 for hour in range(6, 24)}
    too_few_hours = {48 + half_hour / 2: 90 for half_hour in range(34)}
    compliance_df = hourly.compute_daily_compliance(
        create_hourly_facts(spark, at_limit | above_limit | too_few_hours)
    )
    assert collect_sorted_rows(compliance_df) == [(1, 3, 2, 1, 25)]


def test_gap_must_exceed_three_times_smallest_modal_interval(spark):
    gaps_df = sequences.find_gaps(
        create_hourly_facts(spark, dict.fromkeys([20, 21, 22, 25, 28, 100], 1))
    )
    assert collect_sorted_rows(gaps_df) == [
        (1, "pm25", at(START_DATE, hours=28), at(START_DATE, hours=100), 3_600_000_000)
    ]


def test_no2_asof_join_has_inclusive_three_hour_lookback(spark):
    no2_time = at("2024-01-10T23:00")
    offsets = [{"microseconds": -1}, {}, {"hours": 3}, {"hours": 3, "microseconds": 1}]
    rows = [(1, at("2024-01-10T23:00", **offset), 30) for offset in offsets]
    joined_df = sequences.join_no2_to_exceedances(
        make_facts_df(spark, [*rows, (1, no2_time, 8, "no2"), (2, no2_time, 30)])
    )
    assert [value for *_, value in collect_sorted_rows(joined_df)] == [
        None,
        8,
        8,
        None,
        None,
    ]


class TestOutliers:
    @pytest.fixture
    def series(self) -> dict[int, list[Decimal]]:
        rng = random.Random(7)
        noisy_values = [f"{rng.lognormvariate(3, 0.5):.4f}" for _ in range(400)]
        groups = {
            1: [*noisy_values, -999, 9999, "999999.9999", "-999999.9999"],
            2: [5],
            3: [4] * 30 + [900],
            # The extremes are exactly three standard deviations from the mean, so they are not clipped.
            4: [0] * 17 + [1, -1],
            # Each iteration clips one more value, so clipping stops at the iteration limit.
            5: [0, 0.0001] * 20
            + [Decimal(4**power) / 10_000 for power in range(2, 16)],
        }
        return {
            key: [Decimal(str(value)) for value in values]
            for key, values in groups.items()
        }

    @pytest.fixture
    def facts(self, spark, series):
        return make_facts_df(
            spark,
            [
                (key, at(START_DATE, hours=hour), value)
                for key in series
                for hour, value in enumerate(series[key])
            ],
        )

    @pytest.mark.parametrize("short_series", [outliers.MAX_SHORT_SERIES_ROWS, 0])
    def test_spikes_match_reference_implementation(self, facts, series, short_series):
        expected = []
        for key, values in series.items():
            median = statistics.median_low(values)
            median_abs_deviation = statistics.median_low(
                abs(value - median) for value in values
            )
            spike_values = [
                value
                for value in values
                if 0 < median_abs_deviation * 10 < abs(value - median)
            ]
            expected += [
                (key, value, median, median_abs_deviation) for value in spike_values
            ]
        spikes_df = outliers.detect_spikes(facts, short_series=short_series)
        assert collect_sorted_rows(
            spikes_df, "station_sk", "value", "median_value", "median_deviation"
        ) == sorted(expected)

    @pytest.mark.parametrize("short_series", [outliers.MAX_SHORT_SERIES_ROWS, 1])
    def test_baselines_match_reference_implementation(
        self, facts, series, short_series
    ):
        def sigma_clip(values: list[Decimal]) -> tuple:
            retained, iterations = values, 0
            while iterations < 10 and len(retained) > 1:
                exact_values = [Fraction(value) for value in retained]
                mean, variance = statistics.mean(exact_values), statistics.variance(
                    exact_values
                )
                inliers = [
                    value
                    for value in retained
                    if (Fraction(value) - mean) ** 2 <= 9 * variance
                ]
                if len(inliers) == len(retained):
                    break
                retained, iterations = inliers, iterations + 1
            baseline = (sum(retained) / len(retained)).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
            return iterations, len(retained), len(values) - len(retained), baseline

        expected = [
            (key, "pm25", *sigma_clip(values)) for key, values in series.items()
        ]
        assert [iterations for _, _, iterations, *_ in expected][1:] == [0, 1, 0, 10]
        assert (
            collect_sorted_rows(
                outliers.compute_clipped_baseline(facts, short_series=short_series)
            )
            == expected
        )
