"""Approximate statistics over the full history, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from hazemark.defaults import PM25_LIMIT
from hazemark.functions.numbers import from_fixed_point, to_fixed_point
from hazemark.functions.times import utc_date
from hazemark.operators.joins import join_lookup
from hazemark.reports import scope
from hazemark.schema import Table
from hazemark.session import materialize
from hazemark.sources.dataset import Warehouse

PERCENTILES = (50, 90, 98)

# 2**14 buckets take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

STATION_SKETCHES = Table(
    "daily_station_sketches",
    {
        "country_code": "string",
        "measurement_date": "date",
        "reading_count": "bigint",
        "stations": "binary",
    },
    key=("country_code", "measurement_date"),
)


def estimate_locality_percentiles(
    facts: DataFrame, stations: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the `PERCENTILES` per locality and pollutant, with a relative rank error of at most `rank_error`."""
    facts_with_locality = join_lookup(
        facts,
        stations.select("station_sk", "locality_sk"),
        ["station_sk"],
        ["measurement_timestamp"],
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx(
        to_fixed_point(col("value")), probabilities, round(1 / rank_error)
    )
    return (
        facts_with_locality.groupBy("locality_sk", "parameter")
        .agg(count("*").alias("reading_count"), estimates.alias("steps"))
        .withColumns(
            {
                f"p{percentile}": from_fixed_point(col("steps")[i])
                for i, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("steps")
    )


def store_station_sketches(warehouse: Warehouse) -> None:
    """Write the reading count and a HyperLogLog sketch of the reporting stations per country and date."""
    daily_station_counts = warehouse.facts.groupBy(
        "station_sk", utc_date().alias("measurement_date")
    ).count()
    warehouse.table(STATION_SKETCHES).replace(
        scope.with_place(daily_station_counts, warehouse.stations, warehouse.localities)
        .groupBy(*STATION_SKETCHES.key)
        .agg(
            F.sum("count").alias("reading_count"),
            hll_sketch_agg("station_sk", _HLL_LG_CONFIG_K).alias("stations"),
        )
    )


def active_stations(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct station counts per country, using only the sketches."""
    week_window = (
        Window.partitionBy("country_code")
        .orderBy(unix_date("measurement_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        *STATION_SKETCHES.key,
        "reading_count",
        hll_sketch_estimate("stations").alias("day_stations"),
        hll_sketch_estimate(hll_union_agg("stations").over(week_window)).alias(
            "week_stations"
        ),
    )


def find_exceedance_heavy_hitters(
    facts: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    min_percent: float = 2,
    parameter: str = "pm25",
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Return the stations that account for at least `min_percent` of their country's exceedances.

    The country lookup needs a per-station count anyway, which is cheaper than a frequent-items
    sketch over the joined readings. `estimated_count` is therefore exact.
    """
    station_counts = (
        scope.filter_exceedances(facts, parameter, limit).groupBy("station_sk").count()
    )
    counts = materialize(
        scope.with_place(station_counts, stations, localities).selectExpr(
            "station_sk", "country_code", "count as estimated_count"
        ),
        "exceedance-counts",
    )
    country_totals = counts.groupBy("country_code").agg(
        F.sum("estimated_count").alias("country_total")
    )
    return (
        join_lookup(counts, country_totals, ["country_code"], ["station_sk"])
        .filter(col("estimated_count") * 100 >= col("country_total") * min_percent)
        .select("station_sk", "country_code", "country_total", "estimated_count")
    )
