"""Key-based select, insert, update and upsert as DataFrame transformations.

Each returns the resulting table without writing it. Key columns must be non-null, and the source
must have one row per key; deduplicate it with `first_row_per_key` or `last_row_per_key`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    count,
    first,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from hazemark.operators.joins import fits_broadcast, join_batch, split_by_bloom_filter

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


class KeyClashError(ValueError):
    """Raised when a strict append finds a key that is duplicated in the source or already in the target."""


def select_where(df: DataFrame, criteria: Mapping[str, object]) -> DataFrame:
    """Return the rows where every column in `criteria` equals its value. `None` matches only null."""
    for column, value in criteria.items():
        df = df.filter(
            col(column).isNull() if value is None else col(column) == lit(value)
        )
    return df


def first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`, using partial aggregation before the shuffle."""
    return _select_row_per_key(min_by, df, key_cols, order_by)


def last_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order_by`."""
    return _select_row_per_key(max_by, df, key_cols, order_by)


def _select_row_per_key(
    agg_fn: Callable,
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    non_key_cols = [column for column in df.columns if column not in key_cols]
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_fn(struct(*non_key_cols), struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.select(
        *[
            column if column in key_cols else f"_picked.{column}"
            for column in df.columns
        ]
    )


def _join_existing(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Join the source to the target, which holds the full history and is therefore never broadcast.

    The target is pre-filtered by the source keys as it is scanned, so only matching rows are shuffled
    (or, for a large source, the Bloom filter candidates).
    """
    keys_df = source_df.select(*key_cols)
    if fits_broadcast(keys_df):
        target_df = target_df.join(broadcast(keys_df), list(key_cols), "left_semi")
    else:
        target_df, _ = split_by_bloom_filter(target_df, keys_df, key_cols)
    return source_df.join(target_df.hint("merge"), list(key_cols), how)


def find_new_rows(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return _join_existing(
        source_df, target_df.select(*key_cols), key_cols, "left_anti"
    ).select(*source_df.columns)


def insert_if_absent(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all target rows unchanged plus the source rows with new keys. `action` is 'kept' or 'inserted'."""
    inserted_df = find_new_rows(target_df, source_df, key_cols).withColumn(
        "action", lit(INSERTED)
    )
    return target_df.withColumn("action", lit(KEPT)).unionByName(inserted_df)


def clashing_keys(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each source key with its `row_count` and a `clashes` flag, set if duplicated or already in the target."""
    key_counts_df = source_df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    joined_df = _join_existing(
        key_counts_df,
        target_df.selectExpr(*key_cols, "true as _stored"),
        key_cols,
        "left",
    )
    return joined_df.selectExpr(
        *key_cols, "row_count", "row_count > 1 or _stored is not null as clashes"
    )


def append_strict(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Append the source to the target. Raises `KeyClashError` if that would create a duplicate key."""
    conflict = (
        clashing_keys(target_df, source_df, key_cols)
        .filter("clashes")
        .select(*key_cols)
        .first()
    )
    if conflict:
        raise KeyClashError(f"Key {conflict.asDict()} is repeated or already stored")
    return target_df.unionByName(source_df)


def upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    layout_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert whole rows. Target rows are shuffled only if they may match and the source keys cannot be broadcast.

    `layout_fn` sets the physical layout of the source rows and any shuffled target rows. All other rows
    stay in their input partitions.
    """
    keys_df = source_df.select(*key_cols)
    if fits_broadcast(keys_df):
        return layout_fn(source_df).unionByName(
            target_df.join(broadcast(keys_df), list(key_cols), "left_anti")
        )
    candidates_df, unmatched_df = split_by_bloom_filter(target_df, keys_df, key_cols)
    return layout_fn(
        source_df.unionByName(
            candidates_df.join(keys_df.hint("merge"), list(key_cols), "left_anti")
        )
    ).unionByName(unmatched_df)


def update_matching(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Overwrite `update_cols` in the target rows that match a source key, without inserting new rows.

    Columns missing from `source_df` are skipped. `action` is 'updated' or 'kept'.
    """
    update_cols = [column for column in update_cols if column in source_df.columns]
    return _merge(
        target_df,
        source_df.select(*key_cols, *update_cols),
        key_cols,
        update_cols,
        join_batch,
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Insert rows with new keys and overwrite only `update_cols` in matching rows, even with nulls.

    `action` is 'inserted', 'updated' (even if no value changed) or 'kept'. A duplicate source key
    fails the job, since it would create duplicates in the target.
    """
    is_unique = assert_true(
        count("*") == 1, "An upsert got several rows for one key"
    ).isNull()
    validated_df = source_df.groupBy(*key_cols).agg(
        when(is_unique, first(struct(*source_df.columns))).alias("_only")
    )
    non_key_cols = [
        f"_only.{column}" for column in source_df.columns if column not in key_cols
    ]
    return _merge(
        target_df,
        validated_df.select(*key_cols, *non_key_cols),
        key_cols,
        update_cols,
        lambda left, right, on: left.join(right, on, "full"),
    )


def _merge(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    source_struct_df = source_df.select(
        *key_cols, struct(*source_df.columns).alias("_new")
    )
    joined_df = join_fn(
        target_df.withColumn("_stored", lit(True)), source_struct_df, list(key_cols)
    )
    is_new = col("_stored").isNull()
    in_source = col("_new").isNotNull()

    def merge_column(column: str) -> Column:
        if column in key_cols or column not in source_df.columns:
            return col(column)
        use_source = in_source if column in update_cols else is_new
        return (
            when(use_source, col(f"_new.{column}")).otherwise(col(column)).alias(column)
        )

    action = when(is_new, INSERTED).when(in_source, UPDATED).otherwise(KEPT)
    return joined_df.select(
        *map(merge_column, target_df.columns), action.alias("action")
    )


def get_affected_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Return the rows an upsert would affect, with `old_<column>` per updated column, `action` and `changed`."""
    old_values_df = target_df.selectExpr(
        *key_cols,
        *[f"{column} as old_{column}" for column in update_cols],
        "true as _stored",
    )
    unchanged_sql = " and ".join(
        [
            "_stored is not null",
            *[f"{column} <=> old_{column}" for column in update_cols],
        ]
    )
    return _join_existing(source_df, old_values_df, key_cols, "left").selectExpr(
        *source_df.columns,
        *[f"old_{column}" for column in update_cols],
        f"if(_stored is null, '{INSERTED}', '{UPDATED}') as action",
        f"not ({unchanged_sql}) as changed",
    )
