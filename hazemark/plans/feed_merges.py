"""Merge a batch of flat readings into the fact table, with a choice of strategies for key conflicts.

Each strategy reads only the dates covered by the batch and writes only the affected data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from hazemark.functions.times import utc_date
from hazemark.ingest.feed import get_latest_records, filter_valid_records
from hazemark.operators import merge
from hazemark.operators.joins import join_lookup
from hazemark.plans import quarantine, watermarks
from hazemark.schema import FACTS, FEED, SERIES_KEY, Table
from hazemark.session import run_concurrently, materialize
from hazemark.sources.dataset import Warehouse

ACCEPTED_DELIVERIES = Table(
    "accepted_deliveries",
    FEED.types,
    FEED.key,
    dated_by="received_at",
    date_column="received_date",
)


def split_feed(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Write each feed record once, either to the accepted table or to quarantine with all rejection reasons."""
    accepted_df = filter_valid_records(feed_df, warehouse.stations).distinct()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(ACCEPTED_DELIVERIES).append_absent(accepted_df),
        lambda: quarantine.quarantine_deliveries(warehouse, feed_df),
    )


def stage_feed(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each fact key, and quarantine invalid records."""
    valid_df = filter_valid_records(feed_df, warehouse.stations).drop("received_at")
    latest_df, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(get_latest_records(valid_df), "deliveries"),
        lambda: quarantine.quarantine_deliveries(warehouse, feed_df),
    )
    return latest_df


def upsert_feed(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Upsert the feed into the fact table and return the merged rows."""
    staged_df = stage_feed(warehouse, feed_df)
    warehouse.table(FACTS).upsert(staged_df)
    return staged_df


def insert_absent_feed(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Insert the first valid record for each new key, leaving existing facts unchanged. Returns the inserted rows."""
    valid_df = filter_valid_records(feed_df, warehouse.stations).drop("received_at")
    earliest_df = materialize(
        merge.first_row_per_key(valid_df, FACTS.key, ["delivery_id"]).select(
            FACTS.columns
        ),
        "deliveries",
    )
    fact_table = warehouse.table(FACTS)
    inserted_df = materialize(
        merge.find_new_rows(
            fact_table.read_alongside(earliest_df), earliest_df, FACTS.key
        ),
        "inserted",
    )
    fact_table.append(inserted_df)
    return inserted_df


def update_fact_values(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Update the value of existing facts, without changing units or inserting rows.

    Returns the deduplicated corrections, whether or not they matched a fact.
    """
    non_null_df = feed_df.select("delivery_id", *FACTS.key, "value").dropna()
    corrections_df = materialize(get_latest_records(non_null_df), "corrections")
    fact_table = warehouse.table(FACTS)
    merged_df = merge.update_matching(
        fact_table.read_alongside(corrections_df), corrections_df, FACTS.key, ["value"]
    )
    fact_table.upsert(
        materialize(merged_df.filter(col("action") == merge.UPDATED), "corrected")
    )
    return corrections_df


def append_conflict_free_batches(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Append valid records in batches of one series and day, skipping any batch that has a key conflict.

    Returns one row per batch with its `row_count`, `clashing_keys` count and `appended` flag.
    """
    batch_key = [*SERIES_KEY, "measurement_date"]
    valid_df = materialize(
        filter_valid_records(feed_df, warehouse.stations).distinct(), "deliveries"
    )
    fact_table = warehouse.table(FACTS)
    batch_status_df = materialize(
        merge.clashing_keys(fact_table.read_alongside(valid_df), valid_df, FACTS.key)
        .groupBy(*SERIES_KEY, utc_date().alias("measurement_date"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count_if("clashes").alias("clashing_keys"),
        )
        .selectExpr("*", "clashing_keys = 0 as appended"),
        "batches",
    )
    with_date_df = valid_df.withColumn("measurement_date", utc_date())
    fact_table.append(
        join_lookup(
            with_date_df,
            batch_status_df.filter("appended"),
            batch_key,
            ["delivery_id"],
            "left_semi",
        )
    )
    return batch_status_df


def advance_watermarks_from_feed(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Advance the watermarks from the feed's valid readings, and return the batch statistics for each series."""
    keys_df = (
        filter_valid_records(feed_df, warehouse.stations).select(*FACTS.key).distinct()
    )
    parameters_df = warehouse.parameters.selectExpr(
        "parameter_name as parameter", "parameter_sk"
    )
    readings_df = join_lookup(
        keys_df, parameters_df, ["parameter"], ["station_sk", "measurement_timestamp"]
    )
    statistics_df = materialize(
        watermarks.compute_batch_statistics(readings_df), "statistics"
    )
    watermarks.advance_watermarks(warehouse, statistics_df)
    return statistics_df
