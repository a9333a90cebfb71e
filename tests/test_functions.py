import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from hazemark.functions import geo, numbers, text, times
from tests.builders import at, make_df


def evaluate(spark, data_type: str, values: list, column_fn) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()


def test_name_key_trims_and_lowercases_but_preserves_accents(spark):
    raw_names = [" SANTIAGO\t", " Concepción　\r\n", "La  Serena", " \n", None]
    assert evaluate(spark, "string", raw_names, text.name_key) == [
        "santiago",
        "concepción",
        "la  serena",
        "",
        None,
    ]


def test_to_stored_value_matches_python_float_rounding(spark):
    rng = random.Random(1)
    ties = [
        float(f"{rng.randint(-(10**10) + 1, 10**10 - 2) / 10**4:.4f}5")
        for _ in range(3000)
    ]
    values = [25.00005, 12.34565, 0.00015, 0.03125, -0.03125, 0.0, 1e-300, *ties]
    values += [rng.uniform(-50, 50) for _ in range(1000)]
    assert evaluate(spark, "double", values, numbers.to_stored_value) == [
        Decimal(f"{value:.4f}") for value in values
    ]


def test_to_stored_value_returns_null_for_overflow_and_nan(spark):
    values = [999999.99994, 999999.99996, -1e6, 1e308, math.inf, math.nan]
    assert evaluate(spark, "double", values, numbers.to_stored_value) == [
        Decimal("999999.9999"),
        *[None] * 5,
    ]


def test_parse_number_accepts_only_decimal_notation(spark):
    valid = {"12.5": 12.5, " -3 ": -3.0, "+.5": 0.5, "7.": 7.0, "1.5E2": 150.0}
    invalid = ["7d", "0x1p3", "NaN", "Infinity", "true", "", "17,4", "1 2", "[1]", None]
    assert evaluate(spark, "string", [*valid, *invalid], numbers.parse_number) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_mean_avoids_double_rounding(spark):
    readings_df = spark.range(30_000).selectExpr(
        "cast(if(id = 0, 10.0049, 10.0050) as decimal(10,4)) as value"
    )
    mean_df = readings_df.agg(*numbers.sum_and_count()).select(
        numbers.round_half_up(numbers.exact_mean())
    )
    assert mean_df.first()[0] == Decimal("10.00")


@pytest.mark.parametrize("divisor", [1, 2, 3, 10])
def test_divide_half_up_rounds_ties_away_from_zero(spark, divisor):
    totals = list(range(-25, 26))
    expected = [
        int((Decimal(total) / divisor).quantize(1, ROUND_HALF_UP)) for total in totals
    ]
    assert (
        evaluate(
            spark, "bigint", totals, lambda x: numbers.divide_half_up(x, lit(divisor))
        )
        == expected
    )


def test_fixed_point_round_trips_at_decimal_limits(spark):
    values = [
        Decimal(value)
        for value in ("999999.9999", "-999999.9999", "0.0001", "1.1", "0")
    ]
    assert (
        evaluate(
            spark,
            "decimal(10,4)",
            values,
            lambda x: numbers.from_fixed_point(numbers.to_fixed_point(x)),
        )
        == values
    )


def test_parse_instant_accepts_only_complete_valid_timestamps(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Santiago"})
    valid = {
        "2024-01-30T01:00:00Z": at("2024-01-30T01:00"),
        "2024-01-29T22:00:00-03:00": at("2024-01-30T01:00"),
        "2024-01-30T01:00:00.000005": at("2024-01-30T01:00", microseconds=5),
    }
    invalid = [
        "2024",
        "2024-01-30",
        "2024-02-30T00:00:00Z",
        "2024-01-30T24:00:00Z",
        "2024-01-30 01:00:00",
        "",
    ]
    invalid += [
        "2024-01-30T01:00:00.1234567Z",
        "2024-01-30T01:00:00Z\n",
        "0000-01-01T00:00:00Z",
        None,
    ]
    assert evaluate(spark, "string", [*valid, *invalid], times.parse_instant) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_dates_and_weekends_use_utc_regardless_of_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        "2024-01-26T23:59:59.999999",
        "2024-01-27",
        "2024-01-28T23:00",
        "1969-12-31T23:59:59.5",
    ]
    expected_dates = [
        date(2024, 1, 26),
        date(2024, 1, 27),
        date(2024, 1, 28),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, "timestamp", timestamps, times.utc_date) == expected_dates
    weekend_flags = evaluate(
        spark, "timestamp", timestamps, lambda x: times.is_weekend(times.epoch_day(x))
    )
    assert weekend_flags == [False, True, True, False]


def test_haversine_distance_wraps_across_antimeridian(spark):
    def compute_distance_to(longitude):
        return geo.haversine_distance_m(lit(0.0), lit(179.999), lit(0.0), longitude)

    assert evaluate(
        spark, "double", [-179.999, 179.999], compute_distance_to
    ) == pytest.approx([222.39, 0], abs=0.01)
