"""The three standard reports: the trailing mean, the exceedance days and the most polluted stations."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    min_by,
    rank,
    struct,
)

from hazemark.defaults import NO2_PERIOD, PM25_LIMIT, PM25_PERIOD
from hazemark.functions.numbers import (
    exact_mean,
    merge_sum_and_count,
    round_half_up,
    sum_and_count,
)
from hazemark.functions.times import utc_date
from hazemark.operators.joins import salted_join
from hazemark.operators.merge import first_row_per_key
from hazemark.operators.ordered import rank_descending
from hazemark.reports import scope
from hazemark.reports.scope import PLACE_NAME_COLUMNS, PLACE_KEY
from hazemark.session import materialize

_REPORT_KEY = [*PLACE_NAME_COLUMNS, "parameter", "unit"]
_REPORT_COLUMNS = [
    *PLACE_NAME_COLUMNS,
    "station_name",
    "parameter",
    "unit",
    "mean_value",
    "exceedance_dates",
    "day_count",
]


def _compute_pooled_means(
    facts: DataFrame, stations: DataFrame, localities: DataFrame, group_cols: list[str]
) -> DataFrame:
    per_station = facts.groupBy("station_sk", "parameter", "unit").agg(*sum_and_count())
    totals = (
        scope.with_place(per_station, stations, localities)
        .groupBy(group_cols)
        .agg(*merge_sum_and_count())
    )
    return totals.withColumn("exact_mean", exact_mean()).withColumn(
        "mean_value", round_half_up("exact_mean")
    )


def compute_trailing_mean(
    facts: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    run_time: datetime,
    parameter: str = "pm25",
    period: timedelta = PM25_PERIOD,
) -> DataFrame:
    """Compute the mean of all recent readings per locality and unit (not a mean of daily or station means)."""
    recent = scope.filter_recent(facts, parameter, run_time, period)
    return _compute_pooled_means(recent, stations, localities, _REPORT_KEY).select(
        *_REPORT_KEY, "mean_value"
    )


def exceedance_days(
    facts: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    parameter: str = "pm25",
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Return each locality's UTC dates with a reading above the limit, with reading and station counts and the peak."""
    per_station = (
        scope.filter_exceedances(facts, parameter, limit)
        .groupBy("station_sk", "parameter", "unit", utc_date().alias("exceedance_date"))
        .agg(count("*").alias("readings_above"), F.max("value").alias("max_value"))
    )
    return (
        scope.with_place(per_station, stations, localities)
        .groupBy(*_REPORT_KEY, "exceedance_date")
        .agg(
            F.sum("readings_above").alias("readings_above"),
            count("*").alias("stations_above"),
            F.max("max_value").alias("max_value"),
        )
    )


def summarise_exceedances(daily_exceedances: DataFrame) -> DataFrame:
    """List and count the sorted `exceedance_days` per locality and unit. Lists are bounded at one entry per date."""
    dates = array_sort(collect_list("exceedance_date")).cast("array<string>")
    return daily_exceedances.groupBy(_REPORT_KEY).agg(
        array_join(dates, ", ").alias("exceedance_dates"), count("*").alias("day_count")
    )


def station_means(
    facts: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    run_time: datetime,
    parameter: str = "no2",
    period: timedelta = NO2_PERIOD,
) -> DataFrame:
    """Compute the recent mean per locality, station name and unit. Stations with the same name are grouped together."""
    recent = scope.filter_recent(facts, parameter, run_time, period)
    return _compute_pooled_means(
        recent, stations, localities, [*_REPORT_KEY, "station_name"]
    )


def get_top_stations(means: DataFrame) -> DataFrame:
    """Return the `station_means` rows with the highest unrounded mean per locality, including exact ties.

    Spark applies the rank limit in every task before the shuffle, so a large locality does not cause skew.
    """
    rank_window = Window.partitionBy(PLACE_NAME_COLUMNS).orderBy(desc("exact_mean"))
    top_stations = means.withColumn("place", rank().over(rank_window)).filter(
        "place = 1"
    )
    return top_stations.select(
        *PLACE_NAME_COLUMNS, "station_name", "parameter", "unit", "mean_value"
    )


def rank_stations(means: DataFrame) -> DataFrame:
    """Rank all `station_means` rows within each locality, across units."""
    ranked = rank_descending(
        materialize(means, "station-means"),
        PLACE_NAME_COLUMNS,
        "exact_mean",
        "station_rank",
    )
    return ranked.select(
        *PLACE_NAME_COLUMNS,
        "station_name",
        "unit",
        "reading_count",
        "mean_value",
        "station_rank"
    )


def insights(
    targets: DataFrame,
    facts: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return the rows of all three reports for each target. An empty report yields one row with `has_data` false."""
    facts = scope.prefilter_by_targets(facts, targets, stations, localities)
    reports = {
        "pm25_trailing_mean": compute_trailing_mean(
            facts, stations, localities, run_time
        ),
        "pm25_exceedance_summary": summarise_exceedances(
            exceedance_days(facts, stations, localities)
        ),
        "no2_top_stations": get_top_stations(
            station_means(facts, stations, localities, run_time)
        ),
    }
    labelled_reports = [
        df.withColumn("report", lit(name)) for name, df in reports.items()
    ]
    report_rows = scope.with_place_key(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_reports
        )
    )
    target_reports = scope.get_target_place_keys(targets).withColumn(
        "report", explode(lit(list(reports)))
    )
    return salted_join(
        target_reports, report_rows, [*PLACE_KEY, "report"], ["target_id"], "left"
    ).selectExpr(
        "target_id", "report", "parameter is not null as has_data", *_REPORT_COLUMNS
    )


def headlines(
    targets: DataFrame,
    facts: DataFrame,
    stations: DataFrame,
    localities: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Summarise the three reports in one row per target.

    Spelling variants of the locality and unit split the PM2.5 data into `pm25_groups`. The mean, unit and
    exceedance days all come from the group with the highest recent reading count, falling back to the
    most exceedance days. The NO2 station is the one with the highest mean, with ties broken by name.
    """
    facts = scope.prefilter_by_targets(facts, targets, stations, localities)
    means = _compute_pooled_means(
        scope.filter_recent(facts, "pm25", run_time, PM25_PERIOD),
        stations,
        localities,
        _REPORT_KEY,
    )
    day_counts = (
        exceedance_days(facts, stations, localities)
        .groupBy(_REPORT_KEY)
        .agg(count("*").alias("day_count"))
    )
    groups = scope.with_place_key(
        means.join(day_counts, _REPORT_KEY, "full").fillna(
            0, ["reading_count", "day_count"]
        )
    )
    sort_key = struct(
        -col("reading_count"), -col("day_count"), *PLACE_NAME_COLUMNS, "unit"
    )
    pm25 = groups.groupBy(PLACE_KEY).agg(
        min_by(
            struct("mean_value", "unit", "reading_count", "day_count"), sort_key
        ).alias("main"),
        count("*").alias("groups"),
    )
    per_station = scope.with_place_key(
        station_means(facts, stations, localities, run_time)
    )
    no2 = first_row_per_key(
        per_station, PLACE_KEY, [-col("exact_mean"), "station_name", "unit"]
    )
    summaries = pm25.join(no2, PLACE_KEY, "full")
    return salted_join(
        scope.get_target_place_keys(targets),
        summaries,
        PLACE_KEY,
        ["target_id"],
        "left",
    ).selectExpr(
        "target_id",
        "main.mean_value as pm25_mean",
        "main.unit as pm25_unit",
        "coalesce(main.reading_count, 0) as pm25_readings",
        "coalesce(groups, 0) as pm25_groups",
        "main.day_count as exceedance_days",
        "station_name as top_no2_station",
        "mean_value as top_no2_mean",
        "unit as no2_unit",
    )
