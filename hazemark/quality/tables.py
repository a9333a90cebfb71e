"""Key, constraint and watermark checks for the stored tables and incoming batches."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
)

from hazemark import schema
from hazemark.defaults import PM25_PERIOD
from hazemark.functions.times import as_utc
from hazemark.operators import constraints
from hazemark.plans.watermarks import build_series_grid, with_parameter_name
from hazemark.reports.scope import filter_to_batch_dates
from hazemark.schema import (
    FACTS,
    FEED,
    LOCALITIES,
    PARAMETERS,
    SERIES_KEY,
    STATIONS,
    WATERMARKS,
    Table,
)

# (child, parent) table pairs. The foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    (STATIONS, LOCALITIES),
    (FACTS, STATIONS),
    (WATERMARKS, STATIONS),
    (WATERMARKS, PARAMETERS),
    (FEED, STATIONS),
)


def find_orphans(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Return the orphaned key values and their row counts for each relationship in `FOREIGN_KEYS`."""
    orphans = [
        constraints.find_orphan_keys(
            read_table(child), read_table(parent), *parent.key
        ).select(
            lit(f"{child.name}.{parent.key[0]}").alias("relation"),
            "missing_key",
            "row_count",
        )
        for child, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, orphans)


def check_constraints(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Count the rows that violate each column constraint and unique key in the six stored tables.

    Parquet does not enforce constraints, so validate externally produced tables before loading into them.
    """
    violation_counts = [
        constraints.count_violations(
            read_table(table),
            _build_column_constraints(table),
            [table.key, *schema.BUSINESS_KEYS.get(table, [])],
        ).select(lit(table.name).alias("table_name"), "rule", "row_count")
        for table in schema.STORED_TABLES
    ]
    return reduce(DataFrame.unionByName, violation_counts)


def _build_column_constraints(table: Table) -> dict[str, Column]:
    rules = {}
    for column in table.columns:
        if column not in schema.NULLABLE_COLUMNS:
            rules[f"{column}_missing"] = constraints.is_missing(column)
        if column in schema.MAX_LENGTH:
            rules[f"{column}_too_long"] = constraints.exceeds_length(
                column, schema.MAX_LENGTH[column]
            )
        if column in schema.BOUNDS:
            rules[f"{column}_out_of_range"] = constraints.is_out_of_range(
                column, *schema.BOUNDS[column]
            )
    return rules


def find_duplicate_keys(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Find fact keys in the feed that are duplicated or already stored, with a distinct value count for each."""
    feed_rows = feed.select(*FACTS.key, "delivery_id", "value").dropna(subset=FACTS.key)
    stored_rows = filter_to_batch_dates(facts, feed_rows).join(
        feed_rows.select(*FACTS.key).distinct(), list(FACTS.key), "left_semi"
    )
    return (
        feed_rows.unionByName(
            stored_rows.select(*FACTS.key, "value"), allowMissingColumns=True
        )
        .groupBy(*FACTS.key)
        .agg(
            count("delivery_id").alias("feed_rows"),
            count_distinct("delivery_id").alias("deliveries"),
            bool_or(isnull("delivery_id")).alias("is_stored"),
            count_distinct("value").alias("distinct_values"),
        )
        .filter("feed_rows > 1 or is_stored")
    )


def audit_watermarks(
    stations: DataFrame, parameters: DataFrame, watermarks: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare each series' watermark with its latest fact. A watermark that is ahead makes loads skip readings."""
    latest = facts.groupBy(*SERIES_KEY).agg(
        F.max("measurement_timestamp").alias("latest_fact")
    )
    return (
        with_parameter_name(build_series_grid(stations, parameters), parameters)
        .join(
            watermarks.selectExpr("*", "true as has_row"), list(WATERMARKS.key), "left"
        )
        .join(latest, list(SERIES_KEY), "left")
        .selectExpr(
            *WATERMARKS.columns,
            "latest_fact",
            """case when has_row is null then 'row_missing'
                    when last_updated_at is null then if(latest_fact is null, 'never_loaded', 'unset')
                    when latest_fact is null or last_updated_at > latest_fact then 'ahead'
                    when last_updated_at < latest_fact then 'behind'
                    else 'ok' end as status""",
        )
    )


def provider_scorecard(
    stations: DataFrame,
    facts: DataFrame,
    run_time: datetime,
    active_period: timedelta = PM25_PERIOD,
) -> DataFrame:
    """Summarise station coverage, activity and data quality per provider. Null providers share one row."""
    activity = facts.groupBy("station_sk").agg(
        count("*").alias("readings"),
        count_if(col("value") < 0).alias("negatives"),
        F.max("measurement_timestamp").alias("latest"),
    )
    return (
        stations.join(activity, "station_sk", "left")
        .fillna(0, ["readings", "negatives"])
        .groupBy("provider_name")
        .agg(
            count("*").alias("stations"),
            count_distinct("locality_sk").alias("localities"),
            expr(
                "count_if(latitude is null or longitude is null) as unplaced_stations"
            ),
            count_if(col("latest") >= as_utc(run_time) - active_period).alias(
                "active_stations"
            ),
            F.sum("readings").alias("reading_count"),
            F.sum("negatives").alias("negative_readings"),
            F.max("latest").alias("latest_reading"),
        )
    )
