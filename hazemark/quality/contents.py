"""Data quality checks on readings: inconsistent units, duplicate series and late deliveries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, isnotnull, xxhash64

from hazemark.functions.times import utc_date
from hazemark.operators.joins import join_lookup
from hazemark.schema import SERIES_KEY
from hazemark.session import materialize


def audit_units(facts: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return the count and time range, per series and unit, of readings that are not in the configured unit.

    Reports group by unit, so each variant spelling splits a locality's aggregates.
    """
    per_unit = facts.groupBy(*SERIES_KEY, "unit").agg(
        count("*").alias("reading_count"),
        F.min("measurement_timestamp").alias("first_reading"),
        F.max("measurement_timestamp").alias("last_reading"),
    )
    expected_units = parameters.selectExpr("parameter_name as parameter", "unit")
    mismatched = join_lookup(
        per_unit, expected_units, ["parameter", "unit"], ["station_sk"], "left_anti"
    )
    return mismatched.select(per_unit.columns)


def find_duplicate_series(facts: DataFrame) -> DataFrame:
    """Find series that exactly duplicate one with a lower `station_sk` and are double-counted in reports.

    To avoid pairwise comparison, each series is hashed to an order-independent 128-bit fingerprint
    and grouped by it. Very short series can match by chance; check `reading_count` to spot these
    false positives.
    """
    hash_columns = ["measurement_timestamp", "value"]
    fingerprint_columns = ["parameter", "reading_count", "forward", "backward"]
    fingerprints = materialize(
        facts.groupBy(*SERIES_KEY).agg(
            count("*").alias("reading_count"),
            bit_xor(xxhash64(*hash_columns)).alias("forward"),
            bit_xor(xxhash64(*reversed(hash_columns))).alias("backward"),
        ),
        "fingerprints",
    )
    duplicate_groups = (
        fingerprints.groupBy(fingerprint_columns)
        .agg(F.min("station_sk").alias("original_sk"), count("*").alias("stations"))
        .filter("stations > 1")
    )
    return (
        join_lookup(fingerprints, duplicate_groups, fingerprint_columns, ["station_sk"])
        .filter("station_sk != original_sk")
        .select(*SERIES_KEY, "original_sk", "reading_count")
    )


def compute_feed_latency(
    feed: DataFrame, stations: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count late and future-dated deliveries per provider and received date.

    All deliveries are included. Those with an unknown or null station have a null provider and `station_known` false.
    """
    delay = col("received_at") - col("measurement_timestamp")
    count_columns = ["deliveries", "late_deliveries", "future_deliveries"]
    per_station = (
        feed.select("delivery_id", "station_sk", "received_at", "measurement_timestamp")
        .distinct()
        .groupBy("station_sk", utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("deliveries"),
            count_if(delay > late_after).alias("late_deliveries"),
            count_if(delay < timedelta(0)).alias("future_deliveries"),
            F.max(delay).cast("bigint").alias("longest_delay_s"),
        )
    )
    return (
        per_station.join(
            stations.select("station_sk", "station_id", "provider_name"),
            "station_sk",
            "left",
        )
        .groupBy(
            "provider_name",
            isnotnull("station_id").alias("station_known"),
            "received_date",
        )
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.max("longest_delay_s").alias("longest_delay_s")
        )
    )
