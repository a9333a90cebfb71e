"""Daily summary table per series, refreshed incrementally after merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemark.functions.numbers import sum_and_count
from hazemark.functions.times import utc_date
from hazemark.operators.joins import join_lookup, split_by_bloom_filter
from hazemark.schema import FACTS, SERIES_KEY, VALUE_TYPE, VALUE_SUM_TYPE, Table
from hazemark.session import materialize
from hazemark.sources.dataset import Warehouse

DAILY_SUMMARY = Table(
    "daily_summary",
    {
        "station_sk": "bigint",
        "parameter": "string",
        "measurement_date": "date",
        "reading_count": "bigint",
        "value_sum": VALUE_SUM_TYPE,
        "min_value": VALUE_TYPE,
        "max_value": VALUE_TYPE,
    },
    key=(*SERIES_KEY, "measurement_date"),
    dated_by="measurement_date",
)


def compute_daily_summary(facts_df: DataFrame) -> DataFrame:
    return facts_df.groupBy(*SERIES_KEY, utc_date().alias("measurement_date")).agg(
        *sum_and_count(),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value")
    )


def build_summary(warehouse: Warehouse) -> None:
    warehouse.table(DAILY_SUMMARY).replace(compute_daily_summary(warehouse.facts))


def refresh_summary(warehouse: Warehouse, merged_df: DataFrame) -> DataFrame:
    """Refresh the summary for each series and day in `merged_df`, and return the refreshed rows.

    Each row is recomputed from the fact table, since a correction can lower a maximum.
    """
    days_df = materialize(
        merged_df.select(*SERIES_KEY, utc_date().alias("measurement_date")).distinct(),
        "merged-days",
    )
    candidates_df, _ = split_by_bloom_filter(
        warehouse.table(FACTS).read_alongside(merged_df), days_df, DAILY_SUMMARY.key
    )
    affected_df = join_lookup(
        candidates_df,
        days_df,
        DAILY_SUMMARY.key,
        ["measurement_timestamp"],
        "left_semi",
    )
    refreshed_df = materialize(compute_daily_summary(affected_df), "refreshed-days")
    warehouse.table(DAILY_SUMMARY).upsert(refreshed_df)
    return refreshed_df
