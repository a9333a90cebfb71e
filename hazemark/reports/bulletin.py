"""The daily bulletin: one six-band air-quality index per locality, across pollutants."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from hazemark.functions.numbers import to_fixed_point
from hazemark.functions.times import epoch_hour
from hazemark.operators.joins import join_lookup
from hazemark.reports import scope
from hazemark.schema import SERIES_KEY
from hazemark.session import materialize


class IndexScale(NamedTuple):
    """A pollutant's averaging window in clock `hours` and its band `limits`. Each limit the mean exceeds adds a band."""

    hours: int
    limits: tuple[int, ...]


# Band limits in micrograms per cubic metre. If pollutants tie on band, the first one listed is reported.
SCALES = {
    "pm25": IndexScale(24, (10, 20, 25, 50, 75)),
    "pm10": IndexScale(24, (20, 40, 50, 100, 150)),
    "no2": IndexScale(1, (40, 90, 120, 230, 340)),
    "o3": IndexScale(1, (50, 100, 130, 240, 380)),
}
POOR_BAND = 4

# Series with more readings than this are pre-aggregated by hour to limit skew, as each goes to a single task.
LONG_SERIES_THRESHOLD = 20_000

# Lower than the epoch hour of any timestamp.
_SENTINEL_HOUR = -(2**62)


def _compute_partial_sums(facts: DataFrame, long_series: int) -> DataFrame:
    """Return partial sums and counts of plausible readings, with one or more rows per series and `hour`.

    Most series have about one reading an hour, so pre-aggregating them would add a shuffle for no benefit.
    """
    readings = scope.filter_plausible(facts).select(
        *SERIES_KEY,
        epoch_hour().alias("hour"),
        to_fixed_point(col("value")).alias("total"),
        expr("1L as readings"),
    )
    skewed_keys = materialize(
        facts.groupBy(*SERIES_KEY).count().filter(col("count") > long_series),
        "long-series",
    )
    if skewed_keys.isEmpty():
        return readings
    hourly_sums = (
        join_lookup(readings, skewed_keys, SERIES_KEY, ["hour"], "left_semi")
        .groupBy(*SERIES_KEY, "hour")
        .agg(F.sum("total").alias("total"), count("*").alias("readings"))
    )
    return join_lookup(
        readings, skewed_keys, SERIES_KEY, ["hour"], "left_anti"
    ).unionByName(hourly_sums)


def compute_hourly_bands(
    facts: DataFrame,
    scales: Mapping[str, IndexScale] = SCALES,
    long_series: int = LONG_SERIES_THRESHOLD,
) -> DataFrame:
    """Compute each series' `band` for every `hour` with a plausible reading, comparing levels as fixed-point integers.

    Rolling sums are the difference of two cumulative sums, which avoids re-summing readings for every window.
    """
    partial_sums = _compute_partial_sums(
        facts.filter(col("parameter").isin(list(scales))), long_series
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    cumulative_sums = {
        f"{column}_{offset}": F.sum(column).over(
            series_window.rangeBetween(Window.unboundedPreceding, -offset)
        )
        for offset in sorted({0, *(scale.hours for scale in scales.values())})
        for column in ("total", "readings")
    }
    windowed = partial_sums.withColumns(
        cumulative_sums
        | {"previous": lag("hour", default=_SENTINEL_HOUR).over(series_window)}
    )

    def case_by_pollutant(build_expr: Callable[[IndexScale], Column]) -> Column:
        return coalesce(
            *[
                when(col("parameter") == name, build_expr(scale))
                for name, scale in scales.items()
            ]
        )

    def rolling_sum_expr(column: str) -> Column:
        sum_before_window = case_by_pollutant(
            lambda scale: col(f"{column}_{scale.hours}")
        )
        return (
            col(f"{column}_0")
            - coalesce(when(isnotnull("hour"), sum_before_window), lit(0))
        ).alias(column)

    def band_expr(scale: IndexScale) -> Column:
        bands = [
            when(col("level") <= to_fixed_point(lit(limit)), band)
            for band, limit in enumerate(sorted(scale.limits), 1)
        ]
        return coalesce(*bands, lit(len(bands) + 1))

    # Ceiling division is safe: a mean exceeds an integer fixed-point limit if and only if its ceiling does.
    return (
        windowed.filter("not (previous <=> hour)")
        .select(
            *SERIES_KEY, "hour", rolling_sum_expr("total"), rolling_sum_expr("readings")
        )
        .selectExpr("*", "(total + readings - 1) div readings as level")
        .select(*SERIES_KEY, "hour", case_by_pollutant(band_expr).alias("band"))
    )


def compute_daily_index(
    facts: DataFrame, stations: DataFrame, scales: Mapping[str, IndexScale] = SCALES
) -> DataFrame:
    """Compute the highest band per locality and UTC date, its pollutant and station, and rated and poor hour counts.

    Each day's hours are encoded as a bitmask, so an hour reported by several stations is counted only once.
    """
    pollutants = lit(list(scales))
    hour_bit = expr("shiftleft(1, int(pmod(hour, 24)))")
    daily_bands = (
        compute_hourly_bands(facts, scales)
        .groupBy(
            *SERIES_KEY,
            expr("date_from_unix_date(int(floor(hour / 24)))").alias(
                "measurement_date"
            ),
        )
        .agg(
            F.max("band").alias("band"),
            bit_or(hour_bit).alias("rated"),
            bit_or(when(col("band") >= POOR_BAND, hour_bit).otherwise(0)).alias("poor"),
        )
    )
    sort_key = struct(
        -col("band"), array_position(pollutants, col("parameter")), "station_sk"
    )
    return (
        scope.with_station(daily_bands, stations, "locality_sk")
        .groupBy("locality_sk", "measurement_date")
        .agg(
            F.max("band").alias("index_band"),
            min_by("parameter", sort_key).alias("main_pollutant"),
            min_by("station_sk", sort_key).alias("worst_station_sk"),
            bit_count(bit_or("rated")).alias("hours_rated"),
            bit_count(bit_or("poor")).alias("poor_hours"),
        )
    )
