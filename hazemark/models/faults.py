"""Distinguish sensor faults from real pollution.

Real pollution raises readings at all stations in a locality and varies over the day. A fault
affects a single station or produces physically implausible values. Baselines are computed per
series as medians over its days, so they are robust to a minority of faulty days.
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log1p,
    median,
    nullifzero,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from hazemark.defaults import PLAUSIBLE_RANGE
from hazemark.functions.times import utc_date
from hazemark.operators.joins import join_lookup
from hazemark.reports import scope
from hazemark.schema import SERIES_KEY
from hazemark.session import materialize

_FAULT_SIGNALS = ("error_code", "stuck", "spike", "offset")

# A day whose spread is at least this fraction of the baseline gets a low-variance score of 0.
_ACTIVE_FRACTION = 0.25

# A healthy sensor can read slightly below zero in clean air.
_MIN_HEALTHY_VALUE = -10

# Run length of identical values at which the stuck score reaches 0.5, regardless of the series' baseline.
_REPEAT_THRESHOLD = 5.5

# A neighbour this far from its locality's median (log scale) has a quarter of the weight of one at the median.
_NEIGHBOUR_TOLERANCE = 0.25

# The anomaly score is 0.5 at this many robust standard deviations. The deviation is floored at 0.1 (log scale).
_DEVIATION_THRESHOLD = 5
_MIN_DEVIATION = 0.1
_MAD_TO_STDDEV = 1.4826


def score_faults(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute a fault score from 0 to 1 per series and day, setting `likely_fault` for scores of at least 0.5.

    The signals are 'error_code', 'stuck' (no variation, or far less than usual), 'spike' and 'offset'
    (a peak, or a whole day's level, that neither the series' history nor its neighbours explain).
    The same rules apply at any sampling frequency, since runs and peaks are tracked across days.
    """
    daily_df = _with_neighbour_signals(
        materialize(_compute_daily_signals(facts, stations), "series-days")
    )
    score = 1 - reduce(mul, [1 - col(signal) for signal in _FAULT_SIGNALS])
    strongest_signal = array_max(
        array(
            *[
                expr(f"struct({signal} as weight, '{signal}' as name)")
                for signal in _FAULT_SIGNALS
            ]
        )
    )
    return daily_df.select(
        *SERIES_KEY,
        "measurement_date",
        "reading_count",
        "neighbour_count",
        score.alias("fault_score"),
        when(score >= 0.5, strongest_signal["name"]).alias("likely_fault"),
    )


def _series_median(value: Column | str) -> Column:
    """Return the median over a series' days. One row per day keeps the window partition size bounded."""
    return median(value).over(Window.partitionBy(*SERIES_KEY))


def _anomaly_score(deviation: Column, median_abs_deviation: Column) -> Column:
    z_score = deviation / greatest(
        median_abs_deviation * _MAD_TO_STDDEV, lit(_MIN_DEVIATION)
    )
    return zeroifnull(1 / (1 + exp(2 * (_DEVIATION_THRESHOLD - z_score))))


def _compute_daily_signals(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the level `anomaly`, `excess_peak` and neighbour-independent fault signals per series and day."""
    value = col("value").cast("double")
    is_healthy = value.between(_MIN_HEALTHY_VALUE, PLAUSIBLE_RANGE[1])
    log_value = when(is_healthy, log1p(greatest(value, lit(0.0))))
    daily_df = facts.groupBy(*SERIES_KEY, utc_date().alias("measurement_date")).agg(
        count("*").alias("reading_count"),
        count_if(is_healthy).alias("healthy_count"),
        avg(log_value).alias("level"),
        stddev_samp(log_value).alias("spread"),
        F.max(log_value).alias("highest"),
        when(F.min("value") == F.max("value"), F.min(when(is_healthy, value))).alias(
            "only_value"
        ),
    )
    prev_level = lag("level").over(_by_date())
    next_level = lead("level").over(_by_date())
    adjacent_level = coalesce(
        (prev_level + next_level) / 2, prev_level, next_level, "level"
    )
    # Compare the peak to the daily mean, with the peak reading itself replaced by the adjacent days' level.
    background = col("level") + (adjacent_level - col("highest")) / nullifzero(
        "healthy_count"
    )
    daily_df = _with_stuck_signal(daily_df).withColumn(
        "peak", col("highest") - background
    )
    return scope.with_station(daily_df, stations, "locality_sk").select(
        *SERIES_KEY,
        "measurement_date",
        "locality_sk",
        "reading_count",
        (_null_if_stuck("level") - _series_median(_null_if_stuck("level"))).alias(
            "anomaly"
        ),
        (_null_if_stuck("peak") - _series_median(_null_if_stuck("peak"))).alias(
            "excess_peak"
        ),
        expr("1 - pow(0.2, reading_count - healthy_count) as error_code"),
        "stuck",
    )


def _by_date() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("measurement_date")


def _null_if_stuck(column: str) -> Column:
    """Return null on stuck days to exclude them from both the series' baseline and the neighbour means."""
    return when(col("stuck") < 0.5, col(column))


def _with_stuck_signal(daily_df: DataFrame) -> DataFrame:
    """Add a `stuck` score from the run length of a constant value and the spread relative to non-constant days."""
    is_new_run = coalesce(
        col("only_value") != lag("only_value").over(_by_date()), lit(True)
    )
    runs = daily_df.withColumn("changes", is_new_run).withColumn(
        "run", count_if("changes").over(_by_date())
    )
    run_length = when(
        isnotnull("only_value"),
        F.sum("reading_count").over(Window.partitionBy(*SERIES_KEY, "run")),
    )
    flatline_score = 1 / (1 + exp(2 * (_REPEAT_THRESHOLD - run_length)))

    spread_ratio = try_divide(
        col("spread"), _series_median(when(isnull("only_value"), col("spread")))
    )
    # A small sample can have a low spread by chance, so the number of readings caps the score.
    confidence = 1 / (1 + exp(2 * (_REPEAT_THRESHOLD - col("healthy_count"))))
    low_variance_score = confidence * (
        1 - least(spread_ratio / _ACTIVE_FRACTION, lit(1.0))
    )
    return runs.withColumn("stuck", greatest(flatline_score, low_variance_score))


def _with_neighbour_signals(daily_df: DataFrame) -> DataFrame:
    """Add `spike` and `offset` scores for peak and level deviations not shared by the locality's other stations."""
    daily_df = _with_neighbour_means(daily_df, ["excess_peak", "anomaly"]).withColumn(
        "residual", expr("anomaly - shared_anomaly")
    )
    peak_deviation = expr("excess_peak - greatest(shared_excess_peak, 0)")
    # Take the smaller deviation: the level must differ from both the series' history and its neighbours.
    level_deviation = least(F.abs("anomaly"), F.abs("residual"))
    level_mad = when(isnull("residual"), _series_median(F.abs("anomaly"))).otherwise(
        _series_median(F.abs("residual"))
    )
    return daily_df.withColumns(
        {
            "spike": _anomaly_score(
                peak_deviation, _series_median(F.abs("excess_peak"))
            ),
            "offset": _anomaly_score(level_deviation, level_mad),
        }
    )


def _with_neighbour_means(daily_df: DataFrame, columns: list[str]) -> DataFrame:
    """Add `shared_<column>`, the weighted mean over the locality's other stations on the same day.

    Stations far from the locality's median are down-weighted, so one faulty station does not get the rest flagged.
    """
    group_keys = ["locality_sk", "parameter", "measurement_date"]
    medians = daily_df.groupBy(group_keys).agg(
        *[
            percentile_approx(column, 0.5, 1000).alias(f"median_{column}")
            for column in columns
        ]
    )
    weights = {
        f"weight_{column}": expr(
            f"pow(1 + pow(({column} - median_{column}) / {_NEIGHBOUR_TOLERANCE}, 2), -2)"
        )
        for column in columns
    }
    weighted_df = join_lookup(
        daily_df, medians, group_keys, ["station_sk"]
    ).withColumns(weights)
    totals = weighted_df.groupBy(group_keys).agg(
        count("anomaly").alias("stations"),
        *[expr(f"sum(weight_{column}) as weights_{column}") for column in columns],
        *[
            expr(f"sum(weight_{column} * {column}) as total_{column}")
            for column in columns
        ],
    )
    neighbour_count_expr = "stations - int(anomaly is not null)"
    neighbour_mean_exprs = [
        f"""if({neighbour_count_expr} > 0, try_divide(total_{column} - zeroifnull(weight_{column} * {column}),
                                        weights_{column} - zeroifnull(weight_{column})), null) as shared_{column}"""
        for column in columns
    ]
    return join_lookup(weighted_df, totals, group_keys, ["station_sk"]).selectExpr(
        *daily_df.columns,
        f"{neighbour_count_expr} as neighbour_count",
        *neighbour_mean_exprs,
    )
