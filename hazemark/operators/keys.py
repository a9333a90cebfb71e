"""Consecutive row numbers and surrogate keys without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from hazemark.session import run_concurrently, materialize

# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

# Up to this many new dimension members are numbered in a single task, avoiding a range-partitioned sort.
SMALL_DIMENSION_THRESHOLD = 100_000


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`, ordered by `order_by`, which must identify rows uniquely.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition row
    counts are collected to the driver, to compute the offsets that make those numbers global.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        ),
        "numbered",
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = [start]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return partitioned_df.selectExpr(
        *df.columns, f"array({offsets_sql})[_range] + _position as {output_col}"
    )


def assign_keys(
    members_df: DataFrame,
    existing_df: DataFrame,
    business_key: Sequence[str],
    surrogate_key: str,
    max_single_task_rows: int = SMALL_DIMENSION_THRESHOLD,
) -> DataFrame:
    """Add a stable `surrogate_key` and an `is_new` flag to `members_df`, which has one row per `business_key`.

    Existing members keep their surrogate key (the lowest, if duplicated). New members are numbered in
    business key order, starting after the highest existing key. Gaps are never reused.
    """
    key_map_df = existing_df.groupBy(*business_key).agg(
        F.min(surrogate_key).alias(surrogate_key)
    )
    joined_df, max_key = run_concurrently(
        members_df.sparkSession,
        lambda: materialize(
            members_df.join(key_map_df, list(business_key), "left"), "members"
        ),
        lambda: existing_df.agg(F.max(surrogate_key)).first()[0],
    )
    new_df = joined_df.filter(isnull(surrogate_key)).drop(surrogate_key)
    start = (max_key or 0) + 1
    if new_df.count() <= max_single_task_rows:
        new_df = (
            new_df.coalesce(1)
            .sortWithinPartitions(*business_key)
            .withColumn(surrogate_key, monotonically_increasing_id() + start)
        )
    else:
        new_df = add_row_numbers(new_df, business_key, surrogate_key, start)
    matched_df = joined_df.filter(isnotnull(surrogate_key))
    return matched_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
