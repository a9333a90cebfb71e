"""Daily, weekly and monthly locality statistics."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    expr,
    grouping,
    lag,
    lit,
    pmod,
    rank,
    row_number,
    trunc,
    when,
)

from hazemark.defaults import PM25_LIMIT, PM25_PERIOD
from hazemark.functions.numbers import (
    exact_mean,
    merge_sum_and_count,
    round_half_up,
    sum_and_count,
    to_fixed_point,
)
from hazemark.functions.times import (
    DAY_US,
    epoch_day,
    epoch_hour,
    is_weekend,
    midnight,
    utc_date,
)
from hazemark.reports import scope
from hazemark.reports.scope import PLACE_NAME_COLUMNS
from hazemark.schema import SERIES_KEY


def _mean_value_expr() -> Column:
    return round_half_up(exact_mean()).alias("mean_value")


def compute_daily_means(
    facts: DataFrame, stations: DataFrame, localities: DataFrame
) -> DataFrame:
    """Compute daily statistics per locality, pollutant and unit, with the change from the previous calendar day."""
    min_max_aggs = [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    group_cols = ["locality_sk", *PLACE_NAME_COLUMNS, "parameter", "unit"]
    per_station = facts.groupBy(
        *SERIES_KEY, "unit", utc_date().alias("measurement_date")
    ).agg(
        *sum_and_count(),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    daily_stats = (
        scope.with_place(per_station, stations, localities)
        .groupBy(*group_cols, "measurement_date")
        .agg(*merge_sum_and_count(), *min_max_aggs)
        .select(
            *group_cols,
            "measurement_date",
            "reading_count",
            _mean_value_expr(),
            "min_value",
            "max_value",
        )
    )
    date_window = Window.partitionBy("locality_sk", "parameter", "unit").orderBy(
        "measurement_date"
    )
    is_consecutive = (
        datediff("measurement_date", lag("measurement_date").over(date_window)) == 1
    )
    change = when(
        is_consecutive, col("mean_value") - lag("mean_value").over(date_window)
    )
    return daily_stats.withColumn("mean_change", round_half_up(change))


def compute_trailing_mean_history(
    facts: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    first_date: date,
    last_date: date,
    parameter: str = "pm25",
    days: int = PM25_PERIOD.days,
) -> DataFrame:
    """Compute each locality's trailing mean as of every midnight from `first_date` to `last_date`.

    Both window bounds are inclusive: a day's readings count towards the next `days` midnights, and a
    reading at exactly midnight also counts towards that one. Only daily aggregates are exploded.
    """
    readings = scope.filter_recent(
        facts, parameter, midnight(first_date), timedelta(days=days)
    )
    per_station = (
        readings.filter(col("measurement_timestamp") <= midnight(last_date))
        .groupBy(
            "station_sk",
            "unit",
            utc_date().alias("day"),
            expr(f"unix_micros(measurement_timestamp) % {DAY_US} = 0").alias(
                "at_midnight"
            ),
        )
        .agg(*sum_and_count())
    )
    report_dates = expr(
        f"sequence(date_add(day, if(at_midnight, 0, 1)), date_add(day, {days}))"
    )
    return (
        scope.with_place(per_station, stations, localities)
        .withColumn("report_date", explode(report_dates))
        .filter(col("report_date").between(first_date, last_date))
        .groupBy("report_date", *PLACE_NAME_COLUMNS, "unit")
        .agg(*merge_sum_and_count())
        .select(
            "report_date",
            *PLACE_NAME_COLUMNS,
            "unit",
            "reading_count",
            _mean_value_expr(),
        )
    )


def worst_localities(
    facts: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    run_time: datetime,
    top_n: int = 5,
    parameter: str = "pm25",
    period: timedelta = PM25_PERIOD,
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Return each country's `top_n` localities by recent mean, including ties, with their exceedance day counts."""
    per_station = (
        scope.filter_recent(facts, parameter, run_time, period)
        .groupBy("station_sk", epoch_day().alias("day"))
        .agg(*sum_and_count(), F.max("value").alias("max_value"))
    )
    exceedance_day = when(col("max_value") > scope.stored_value(limit), col("day"))
    rank_window = Window.partitionBy("country_code").orderBy(exact_mean().desc())
    return (
        scope.with_place(per_station, stations, localities)
        .groupBy("locality_sk", "locality_name", "country_code")
        .agg(*merge_sum_and_count(), count_distinct(exceedance_day).alias("days_above"))
        .withColumn("locality_rank", rank().over(rank_window))
        .filter(col("locality_rank") <= top_n)
        .select(
            "locality_sk",
            "locality_name",
            "country_code",
            "locality_rank",
            _mean_value_expr(),
            "days_above",
        )
    )


def find_exceedance_episodes(
    facts: DataFrame,
    stations: DataFrame,
    parameter: str = "pm25",
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Find each locality's runs of consecutive days with a reading above the limit."""
    per_station = (
        scope.filter_exceedances(facts, parameter, limit)
        .groupBy("station_sk", utc_date().alias("day"))
        .agg(F.max("value").alias("peak_value"))
    )
    peak = F.max("peak_value").alias("peak_value")
    daily_peaks = (
        scope.with_station(per_station, stations, "locality_sk")
        .groupBy("locality_sk", "day")
        .agg(peak)
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the episode.
    episode_key = date_sub(
        "day", row_number().over(Window.partitionBy("locality_sk").orderBy("day"))
    )
    return (
        daily_peaks.withColumn("episode", episode_key)
        .groupBy("locality_sk", "episode")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("day_count"),
            peak,
        )
        .drop("episode")
    )


def diurnal_profile(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each pollutant's mean per locality and UTC hour of day, separately for weekdays and weekends.

    Hours are pivoted into columns and unpivoted at the end, so tasks hold two rows per series instead of 48.
    """
    group_cols = ["parameter", "is_weekend"]
    hours = range(24)
    # Readings with a null timestamp get their own row (null `is_weekend`) and use its hour 0 columns.
    readings = facts.select(
        *SERIES_KEY,
        is_weekend(epoch_day()).alias("is_weekend"),
        coalesce(pmod(epoch_hour(), lit(24)), lit(0)).alias("hour"),
        to_fixed_point(col("value")).alias("steps"),
    )
    hourly_aggs = {
        f"steps_{hour}": f"sum(if(hour = {hour}, steps, null))" for hour in hours
    }
    hourly_aggs |= {f"count_{hour}": f"count_if(hour = {hour})" for hour in hours}
    per_station = readings.groupBy("station_sk", *group_cols).agg(
        *[expr(sql).alias(name) for name, sql in hourly_aggs.items()]
    )
    stack_args = ", ".join(f"{hour}, steps_{hour}, count_{hour}" for hour in hours)
    return (
        scope.with_station(per_station, stations, "locality_sk")
        .groupBy("locality_sk", *group_cols)
        .agg(*[F.sum(name).alias(name) for name in hourly_aggs])
        .selectExpr(
            "locality_sk",
            *group_cols,
            f"stack({len(hours)}, {stack_args}) as (hour, steps, reading_count)",
        )
        .filter("reading_count > 0")
        .selectExpr(
            "*",
            "nvl2(is_weekend, hour, null) as hour_of_day",
            "cast(steps as decimal(19,0)) * 0.0001 as value_sum",
        )
        .select(
            "locality_sk",
            *group_cols,
            "hour_of_day",
            "reading_count",
            _mean_value_expr(),
        )
    )


def monthly_rollup(
    facts: DataFrame, stations: DataFrame, localities: DataFrame
) -> DataFrame:
    """Compute monthly statistics per pollutant at station, locality, country and world level."""
    group_cols = ["parameter", "month_start"]
    hierarchy = ["country_code", "locality_sk", "station_sk"]
    per_station = facts.groupBy(
        *SERIES_KEY, trunc(utc_date(), "month").alias("month_start")
    ).agg(*sum_and_count(), F.max("value").alias("max_value"))
    rollup_level = sum(grouping(column).cast("int") for column in hierarchy)
    return (
        scope.with_place(per_station, stations, localities)
        .groupingSets(
            [group_cols + hierarchy[:depth] for depth in range(4)],
            *group_cols,
            *hierarchy,
        )
        .agg(
            lit(["station", "locality", "country", "world"])[rollup_level].alias(
                "group_level"
            ),
            *merge_sum_and_count(),
            count("*").alias("station_count"),
            F.max("max_value").alias("max_value"),
        )
        .select(
            "group_level",
            *group_cols,
            *hierarchy,
            "reading_count",
            "station_count",
            _mean_value_expr(),
            "max_value",
        )
    )
