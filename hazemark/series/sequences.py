"""Analyses of time-ordered readings: latest readings, gaps, stuck values and as-of joins."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from hazemark.defaults import PM25_LIMIT, PM25_PERIOD
from hazemark.functions.times import as_utc
from hazemark.operators import ordered
from hazemark.operators.joins import join_lookup
from hazemark.operators.merge import last_row_per_key
from hazemark.reports import scope
from hazemark.schema import FACTS, SERIES_KEY
from hazemark.session import materialize

_TIME_COLUMN = "measurement_timestamp"


def latest_readings(
    facts: DataFrame, run_time: datetime, stale_after: timedelta = PM25_PERIOD
) -> DataFrame:
    """Return each series' latest reading, flagged as stale if it is more than `stale_after` before `run_time`."""
    # Grouping by unit keeps all aggregation buffers fixed-width, which avoids sorting the facts.
    latest_per_unit = facts.groupBy(*SERIES_KEY, "unit").agg(
        F.max(_TIME_COLUMN).alias(_TIME_COLUMN),
        max_by("value", _TIME_COLUMN).alias("value"),
    )
    latest = last_row_per_key(
        latest_per_unit.select(FACTS.columns), SERIES_KEY, [_TIME_COLUMN]
    )
    return latest.withColumn(
        "is_stale", col(_TIME_COLUMN) < as_utc(run_time) - stale_after
    )


def find_gaps(facts: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps longer than `factor` times the series' most frequent sampling interval."""
    blocks = ordered.assign_time_blocks(
        facts.select(*FACTS.key), SERIES_KEY, _TIME_COLUMN
    )
    spacings = materialize(
        ordered.spacings(blocks, SERIES_KEY, _TIME_COLUMN), "spacings"
    )
    modal_spacings = (
        spacings.groupBy(*SERIES_KEY, "spacing_us")
        .count()
        .groupBy(*SERIES_KEY)
        .agg(expr("min_by(spacing_us, struct(-count, spacing_us)) as usual_spacing_us"))
    )
    return (
        join_lookup(spacings, modal_spacings, SERIES_KEY, ["since"])
        .filter(col("spacing_us") > col("usual_spacing_us") * factor)
        .selectExpr(
            *SERIES_KEY,
            "since as gap_start",
            "timestamp_micros(unix_micros(since) + spacing_us) as gap_end",
            "usual_spacing_us",
        )
    )


def find_stuck_runs(facts: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least `min_readings` consecutive readings with the same value."""
    blocks = ordered.assign_time_blocks(
        facts.select(*FACTS.key, "value"), SERIES_KEY, _TIME_COLUMN
    )
    return ordered.find_constant_runs(
        blocks, SERIES_KEY, _TIME_COLUMN, "value", min_readings
    ).selectExpr(
        *SERIES_KEY, "run_start", "run_end", "value", "row_count as reading_count"
    )


def join_no2_to_exceedances(
    facts: DataFrame,
    limit: float = PM25_LIMIT,
    tolerance: timedelta = timedelta(hours=3),
) -> DataFrame:
    """As-of join each PM2.5 exceedance to its station's latest NO2 reading, if that is at most `tolerance` older.

    Both pollutants are merged into one timeline and NO2 is forward-filled, which avoids a range join.
    NO2 sorts first on equal timestamps, so a simultaneous reading matches.
    """
    parameter = col("parameter")
    no2_and_exceedances = facts.filter(
        (parameter == "no2")
        | ((parameter == "pm25") & (col("value") > scope.stored_value(limit)))
    )
    timeline = no2_and_exceedances.selectExpr(
        "station_sk", _TIME_COLUMN, "value", "parameter = 'pm25' as is_exceedance"
    )
    no2 = when(~col("is_exceedance"), struct(col(_TIME_COLUMN).alias("time"), "value"))
    blocks = ordered.assign_time_blocks(timeline, ["station_sk"], _TIME_COLUMN)
    return (
        ordered.add_preceding_max(
            blocks, ["station_sk"], [_TIME_COLUMN, "is_exceedance"], no2, "no2"
        )
        .filter("is_exceedance")
        .withColumn(
            "no2", when(col(_TIME_COLUMN) - col("no2.time") <= tolerance, col("no2"))
        )
        .selectExpr(
            "station_sk",
            _TIME_COLUMN,
            "value as pm25_value",
            "no2.time as no2_timestamp",
            "no2.value as no2_value",
        )
    )
