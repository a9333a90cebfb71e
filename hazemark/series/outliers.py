"""Per-series outlier detection and sigma-clipped baselines.

Values are fixed-point integers (ten-thousandths), so every comparison is exact. Series are first
split by row count. A short series is processed in one task after a single shuffle; a long one stays
distributed as a histogram of its values and takes several aggregations. Both paths give the same result.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, lit, struct

from hazemark.functions.numbers import from_fixed_point, divide_half_up, to_fixed_point
from hazemark.operators.joins import join_lookup
from hazemark.operators.medians import lower_median
from hazemark.schema import FACTS, SERIES_KEY
from hazemark.session import materialize

# Series with at most this many readings count as short and are processed in a single task.
MAX_SHORT_SERIES_ROWS = 100_000

_SERIES_DDL = "station_sk bigint, parameter string"


def _find_long_series(facts: DataFrame, short_series: int) -> DataFrame:
    return materialize(
        facts.groupBy(*SERIES_KEY).count().where(col("count") > short_series),
        "long-series",
    )


def _build_histogram(values: DataFrame) -> DataFrame:
    return materialize(
        values.groupBy(*SERIES_KEY, "steps").agg(F.count("*").alias("readings")),
        "histogram",
    )


def _summarise_by_series_length(
    facts: DataFrame,
    short_series: int,
    summarise_arrays: Callable[[DataFrame], DataFrame],
    summarise_histogram: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Summarise short series from an array of `steps`, and long series from a (`steps`, `readings`) histogram."""
    values = facts.select(*SERIES_KEY, to_fixed_point(col("value")).alias("steps"))
    long_series = _find_long_series(facts, short_series)
    short_values = join_lookup(values, long_series, SERIES_KEY, ["steps"], "left_anti")
    summaries = summarise_arrays(
        short_values.groupBy(*SERIES_KEY).agg(collect_list("steps").alias("steps"))
    )
    if long_series.isEmpty():
        return summaries
    long_values = join_lookup(values, long_series, SERIES_KEY, ["steps"], "left_semi")
    return summaries.unionByName(summarise_histogram(_build_histogram(long_values)))


def detect_spikes(
    facts: DataFrame, factor: int = 10, short_series: int = MAX_SHORT_SERIES_ROWS
) -> DataFrame:
    """Return readings more than `factor` median absolute deviations (MAD) from their series' median.

    A short series' median and spikes are computed in the same task. Only the few long series need a join to their stats.
    """

    def is_spike(value: Column) -> Column:
        return (col("deviation") > 0) & (
            F.abs(value - col("median")) > col("deviation") * factor
        )

    values = facts.dropna(subset=[*SERIES_KEY, "value"]).select(
        *FACTS.key, to_fixed_point(col("value")).alias("steps")
    )
    long_series = _find_long_series(facts, short_series)
    short_values = join_lookup(values, long_series, SERIES_KEY, ["steps"], "left_anti")
    # Collecting into arrays does not shrink the data, so repartition first to avoid a sort before the shuffle.
    by_series = short_values.repartition(*SERIES_KEY).groupBy(*SERIES_KEY)
    series_arrays = by_series.agg(
        collect_list(struct("measurement_timestamp", "steps")).alias("readings")
    )
    spikes = _with_median_and_mad(
        series_arrays.withColumn("steps", col("readings.steps"))
    ).select(
        *SERIES_KEY,
        "median",
        "deviation",
        inline(F.filter("readings", lambda reading: is_spike(reading.steps))),
    )
    if not long_series.isEmpty():
        long_values = join_lookup(
            values, long_series, SERIES_KEY, ["steps"], "left_semi"
        )
        series_stats = materialize(
            _compute_histogram_median_and_mad(_build_histogram(long_values)), "levels"
        )
        values_with_stats = join_lookup(
            long_values, series_stats, SERIES_KEY, ["measurement_timestamp"]
        )
        spikes = spikes.unionByName(values_with_stats.where(is_spike(col("steps"))))
    return spikes.select(
        *FACTS.key,
        from_fixed_point(col("steps")).alias("value"),
        from_fixed_point(col("median")).alias("median_value"),
        from_fixed_point(col("deviation"), "decimal(12,4)").alias("median_deviation"),
    )


def _with_median_and_mad(series_arrays: DataFrame) -> DataFrame:
    median_index = "int((size(steps) - 1) / 2)"
    return series_arrays.selectExpr(
        "*", f"sort_array(steps)[{median_index}] as median"
    ).selectExpr(
        "*",
        f"sort_array(transform(steps, step -> abs(step - median)))[{median_index}] as deviation",
    )


def _compute_histogram_median_and_mad(histogram: DataFrame) -> DataFrame:
    medians = materialize(
        lower_median(histogram, SERIES_KEY, "steps", "readings", "median"), "medians"
    )
    abs_deviations = join_lookup(histogram, medians, SERIES_KEY, ["steps"]).selectExpr(
        "*", "abs(steps - median) as distance"
    )
    return lower_median(
        abs_deviations, [*SERIES_KEY, "median"], "distance", "readings", "deviation"
    )


def compute_clipped_baseline(
    facts: DataFrame,
    deviations: int = 3,
    max_rounds: int = 10,
    short_series: int = MAX_SHORT_SERIES_ROWS,
) -> DataFrame:
    """Compute each series' sigma-clipped mean, iteratively dropping readings beyond `deviations` standard deviations."""

    def summarise_arrays(series_arrays: DataFrame) -> DataFrame:
        sigma_clip = partial(
            _sigma_clip_arrays, deviations=deviations, max_rounds=max_rounds
        )
        return series_arrays.mapInPandas(
            sigma_clip,
            f"{_SERIES_DDL}, rounds int, readings bigint, kept_count bigint, total bigint",
        )

    summarise_histogram = partial(
        _sigma_clip_histogram, deviations=deviations, max_rounds=max_rounds
    )
    return _summarise_by_series_length(
        facts, short_series, summarise_arrays, summarise_histogram
    ).select(
        *SERIES_KEY,
        "rounds",
        "kept_count",
        expr("readings - kept_count as dropped_count"),
        from_fixed_point(divide_half_up(col("total"), col("kept_count"))).alias(
            "baseline"
        ),
    )


def _compute_clip_bounds(
    count: int, total: int, sum_squares: int, deviations: int
) -> tuple[int, int]:
    """Return the smallest and largest integers within `deviations` sample standard deviations of the mean."""
    scaled_margin = math.isqrt(
        deviations**2 * count * (count * sum_squares - total**2) // max(count - 1, 1)
    )
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _sigma_clip_arrays(
    batches: Iterator[pd.DataFrame], deviations: int, max_rounds: int
) -> Iterator[pd.DataFrame]:
    def compute_sum_squares(values: np.ndarray) -> int:
        # A square needs up to 68 bits, so split values into 17-bit halves whose products can be summed in int64.
        high, low = np.divmod(values, 1 << 17)
        return (int(high @ high) << 34) + (int(high @ low) << 18) + int(low @ low)

    def sigma_clip(values: np.ndarray) -> tuple[int, int, int, int]:
        inliers = values
        sum_squares = compute_sum_squares(values)
        rounds = 0
        while rounds < max_rounds:
            low, high = _compute_clip_bounds(
                len(inliers), int(inliers.sum()), sum_squares, deviations
            )
            is_outlier = (inliers < low) | (inliers > high)
            if not is_outlier.any():
                break
            inliers, sum_squares, rounds = (
                inliers[~is_outlier],
                sum_squares - compute_sum_squares(inliers[is_outlier]),
                rounds + 1,
            )
        return rounds, len(values), len(inliers), inliers.sum()

    for batch in batches:
        clipped = pd.DataFrame(
            map(sigma_clip, batch.steps),
            columns=["rounds", "readings", "kept_count", "total"],
        )
        yield pd.concat([batch[list(SERIES_KEY)], clipped], axis=1)


def _sigma_clip_histogram(
    histogram: DataFrame, deviations: int, max_rounds: int
) -> DataFrame:
    """Sigma-clip each series' histogram. Inliers always form an interval, so each round updates only its bounds."""
    active_bounds = histogram.groupBy(*SERIES_KEY).agg(
        lit(0).alias("rounds"),
        F.min("steps").alias("low"),
        F.max("steps").alias("high"),
    )
    converged_bounds = active_bounds.where("false")
    for completed_rounds in range(max_rounds):
        moments = (
            join_lookup(histogram, active_bounds, SERIES_KEY, ["steps"])
            .where("steps between low and high")
            .groupBy(*SERIES_KEY, "rounds")
            .agg(
                F.sum("readings").alias("kept_count"),
                expr("sum(cast(steps as decimal(11,0)) * readings) as total"),
                expr("sum(cast(steps as decimal(11,0)) * steps * readings) as squares"),
                F.min("steps").alias("least"),
                F.max("steps").alias("greatest"),
            )
        )
        bounds = moments.mapInPandas(
            partial(_update_clip_bounds, deviations=deviations),
            f"{_SERIES_DDL}, rounds int, low bigint, high bigint",
        )
        bounds = materialize(bounds, "limits")
        converged_bounds = converged_bounds.unionByName(
            bounds.where(col("rounds") == completed_rounds)
        )
        active_bounds = bounds.where(col("rounds") > completed_rounds)
        if active_bounds.isEmpty():
            break
    return (
        join_lookup(
            histogram,
            converged_bounds.unionByName(active_bounds),
            SERIES_KEY,
            ["steps"],
        )
        .withColumn("kept", expr("if(steps between low and high, readings, 0)"))
        .groupBy(*SERIES_KEY, "rounds")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("kept").alias("kept_count"),
            expr("sum(cast(steps as decimal(11,0)) * kept) as total"),
        )
    )


def _update_clip_bounds(
    batches: Iterator[pd.DataFrame], deviations: int
) -> Iterator[pd.DataFrame]:
    def tighten_bounds(row) -> tuple:
        low, high = _compute_clip_bounds(
            row.kept_count, int(row.total), int(row.squares), deviations
        )
        has_outliers = low > row.least or high < row.greatest
        return (
            row.station_sk,
            row.parameter,
            row.rounds + has_outliers,
            max(low, row.least),
            min(high, row.greatest),
        )

    for batch in batches:
        yield pd.DataFrame(
            map(tighten_bounds, batch.itertuples()),
            columns=[*SERIES_KEY, "rounds", "low", "high"],
        )
