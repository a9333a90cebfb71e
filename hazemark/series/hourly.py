"""Time series resampled to UTC clock hours.

Readings are aggregated by hour before any window function runs. A window partition for a whole
series then holds one row per hour, regardless of the station's reporting frequency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    nullifzero,
    pmod,
    when,
    zeroifnull,
)

from hazemark.defaults import PM25_LIMIT
from hazemark.functions.numbers import (
    exact_mean,
    from_fixed_point,
    round_half_up,
    divide_half_up,
    sum_and_count,
    to_fixed_point,
)
from hazemark.functions.times import epoch_day, epoch_hour, hour_start
from hazemark.reports import scope
from hazemark.schema import SERIES_KEY

POLLUTANTS = ("pm25", "no2", "pm10", "o3")


def compute_hourly_totals(facts: DataFrame) -> DataFrame:
    """Compute the count (`readings`) and sum (`total`, in ten-thousandths) per series and epoch `hour`."""
    return facts.groupBy(*SERIES_KEY, epoch_hour().alias("hour")).agg(
        F.sum(to_fixed_point(col("value"))).alias("total"), count("*").alias("readings")
    )


def compute_rolling_mean(facts: DataFrame, hours: int = 24) -> DataFrame:
    """For each hour with readings, compute the mean of all readings in the trailing `hours`, including that hour.

    Rolling sums are the difference of two cumulative sums, so the cost is independent of the window length.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    cumulative_window, lagged_window = (
        series_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -hours)
    )

    def rolling_sum(value: Column | str) -> Column:
        return F.sum(value).over(cumulative_window) - zeroifnull(
            F.sum(value).over(lagged_window)
        )

    mean_hundredths = divide_half_up(col("total"), col("reading_count") * 100)
    return (
        compute_hourly_totals(facts)
        .select(
            *SERIES_KEY,
            hour_start(col("hour")).alias("hour_start"),
            rolling_sum("readings").alias("reading_count"),
            rolling_sum(lit(1)).cast("int").alias("hours_covered"),
            rolling_sum("total").alias("total"),
        )
        .withColumn(
            "mean_value", from_fixed_point(mean_hundredths * 100, "decimal(10,2)")
        )
        .drop("total")
    )


def fill_gaps(facts: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly means, filling gaps of up to `max_gap_hours` by linear interpolation."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    hours_to_next = lead("hour").over(series_window) - col("hour")
    interpolated = divide_half_up(
        expr("mean * (span - step) + next_mean * step"), col("span")
    )
    return (
        compute_hourly_totals(facts)
        .select(
            *SERIES_KEY,
            "hour",
            divide_half_up(col("total"), col("readings")).alias("mean"),
        )
        .withColumns(
            {
                "next_mean": lead("mean", default=0).over(series_window),
                "span": when(
                    hours_to_next <= max_gap_hours + 1, hours_to_next
                ).otherwise(1),
            }
        )
        .withColumn("step", expr("explode(sequence(0, span - 1))"))
        .select(
            *SERIES_KEY,
            hour_start(expr("hour + step")).alias("hour_start"),
            from_fixed_point(interpolated).alias("value"),
            expr("step > 0 as is_filled"),
        )
    )


def pivot_pollutants(
    facts: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Pivot hourly means to one row per station and hour, with one column per pollutant."""

    def pollutant_mean(pollutant: str) -> Column:
        scaled_value = when(col("parameter") == pollutant, col("steps"))
        return from_fixed_point(
            divide_half_up(F.sum(scaled_value), nullifzero(count(scaled_value)))
        ).alias(pollutant)

    return (
        facts.filter(col("parameter").isin(*pollutants))
        .withColumn("steps", to_fixed_point(col("value")))
        .groupBy("station_sk", hour_start(epoch_hour()).alias("hour_start"))
        .agg(*map(pollutant_mean, pollutants))
    )


def compute_daily_compliance(
    facts: DataFrame,
    parameter: str = "pm25",
    limit: float = PM25_LIMIT,
    min_hours: int = 18,
) -> DataFrame:
    """Check each station's daily means against `limit`, for days with readings in at least `min_hours` clock hours."""
    hour_bit = call_function(
        "shiftleft", lit(1), pmod(epoch_hour(), lit(24)).cast("int")
    )
    daily_stats = (
        scope.filter_by_parameter(facts, parameter)
        .groupBy("station_sk", epoch_day())
        .agg(
            *sum_and_count(),
            (bit_count(bit_or(hour_bit)) >= min_hours).alias("complete"),
        )
        .withColumn("daily_mean", when(col("complete"), exact_mean()))
    )
    return daily_stats.groupBy("station_sk").agg(
        count("*").alias("days_with_data"),
        count_if("complete").alias("complete_days"),
        count_if(col("daily_mean") > scope.stored_value(limit)).alias("days_above"),
        round_half_up(F.max("daily_mean")).alias("worst_daily_mean"),
    )
