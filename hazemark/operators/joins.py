"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from hazemark.functions.times import epoch_day
from hazemark.session import materialize

ROWS_PER_SALT = 250_000
TILE_ROWS = 500

# A key is salted only if it holds more than 1 / _MAX_SALTED_KEYS of all rows. This caps the number
# of salted keys, and therefore the size of the broadcast list of skewed keys.
_MAX_SALTED_KEYS = 10_000

# Per-row overhead in a broadcast hash table, excluding the row's fields.
_ROW_OVERHEAD_BYTES = 16

# Bloom filter dimensions (max rows, 64-bit words per row): at most 8 MB of bits for any number of keys.
_SIEVE_ROWS = 1 << 16
_BLOOM_FILTER_WORDS = 16


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_small_scan(rows: DataFrame) -> bool:
    """Return whether `rows` is cheap to recompute, based on Spark's estimate from compressed file sizes."""
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(rows)


def _estimate_decoded_bytes(rows: DataFrame) -> Column:
    """Build an aggregate expression that estimates the in-memory size of `rows`.

    Nested values use an upper bound of eight bytes per byte of their JSON representation.
    """
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns))]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"8L * coalesce(octet_length(to_json(`{field.name}`)), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").alias("bytes")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the decoded size of `rows` is within the session's broadcast threshold.

    File size alone is unreliable: millions of regular keys compress into a few megabytes.
    """
    return _is_small_scan(rows) and _decoded_size_fits_broadcast(rows)


def _decoded_size_fits_broadcast(rows: DataFrame) -> bool:
    """Check the decoded size in a single task, stopping early once there are too many rows to fit."""
    threshold = _get_broadcast_threshold(rows)
    limited_df = rows.coalesce(1).limit(threshold // _ROW_OVERHEAD_BYTES + 1)
    return (
        limited_df.agg(_estimate_decoded_bytes(rows)).collect()[0]["bytes"] <= threshold
    )


def prepare_and_check_broadcast(
    rows: DataFrame, label: str = "lookup"
) -> tuple[DataFrame, bool]:
    """Return `rows` in a form that is cheap to reread, and whether it is small enough to broadcast.

    The input is materialized first if computing it requires a large scan.
    """
    if _is_small_scan(rows):
        return rows, fits_broadcast(rows)
    materialized_df = materialize(rows, label)
    return materialized_df, fits_broadcast(materialized_df)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key, broadcasting if it fits and salting otherwise."""
    lookup_df, can_broadcast = prepare_and_check_broadcast(lookup_df)
    if can_broadcast:
        return rows.join(broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, spread_by, how, tasks=tasks)


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key so that the list of skewed keys has a fixed width and can include the null key.

    Key columns are cast to their types in `rows`, because equal keys only hash alike if their types match.
    """
    return xxhash64(
        *[col(column).try_cast(rows.schema[column].dataType) for column in on]
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidate matches for `keys` and definite non-matches, without shuffling `rows`.

    The keys are broadcast as a Bloom filter of bounded size, so only the candidates need a shuffle join.
    Timestamps are hashed by day, so a series' readings from one day share the same bits. False positives
    increase as the filter fills up, but there are no false negatives. Each output scans `rows` separately.
    """
    key_types = {column: rows.schema[column].dataType for column in on}
    cast_keys = {
        column: col(column).try_cast(data_type)
        for column, data_type in key_types.items()
    }
    key_hash = xxhash64(
        *[
            (
                epoch_day(cast_keys[name])
                if key_types[name] == TimestampType()
                else cast_keys[name]
            )
            for name in on
        ]
    )
    row_index = expr(f"pmod(shiftright(_code, 32), {_SIEVE_ROWS})")
    word_index = expr(f"int(pmod(shiftright(_code, 12), {_BLOOM_FILTER_WORDS}))")
    bitmask = expr(
        "shiftleft(1L, int(_code & 63)) | shiftleft(1L, int(shiftright(_code, 6) & 63))"
    )

    key_bits_df = keys.select(key_hash.alias("_code")).select(
        row_index.alias("_row"), word_index.alias("word"), bitmask.alias("bits")
    )
    word_aggs = [
        expr(f"bit_or(if(word = {index}, bits, 0L))")
        for index in range(_BLOOM_FILTER_WORDS)
    ]
    bloom_df = key_bits_df.groupBy("_row").agg(array(*word_aggs).alias("_words"))
    probed_df = (
        rows.withColumn("_code", key_hash)
        .withColumn("_row", row_index)
        .join(broadcast(bloom_df), "_row", "left")
    )
    may_match = col("_words")[word_index].bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(may_match).select(*rows.columns), probed_df.filter(
        ~may_match
    ).select(*rows.columns)


def join_batch(rows: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join a large DataFrame to a `batch` that matches few rows. Definite non-matches are not shuffled."""
    if fits_broadcast(batch):
        return rows.join(broadcast(batch), list(on), "left")
    candidates_df, unmatched_df = split_by_bloom_filter(rows, batch, on)
    return candidates_df.join(batch.hint("merge"), list(on), "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def drop_matching(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Anti join a large DataFrame to `keys` that match few rows. Definite non-matches are not shuffled."""
    keys, can_broadcast = prepare_and_check_broadcast(keys)
    if can_broadcast:
        return rows.join(broadcast(keys), list(on), "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys, on)
    return salted_join(candidates_df, keys, on, spread_by, "left_anti").unionByName(
        unmatched_df
    )


def keep_matching(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Semi join by shuffling keys instead of full rows. Suited to wide rows or many rows per key.

    If `keys` is too large to broadcast, `rows` is pre-filtered with a Bloom filter. An exact join on the
    key columns alone then identifies the few false positives to remove.
    """
    keys, can_broadcast = prepare_and_check_broadcast(keys)
    if can_broadcast:
        return rows.join(broadcast(keys), list(on), "left_semi")
    candidates_df, _ = split_by_bloom_filter(
        rows.filter(" and ".join(f"`{column}` is not null" for column in on)), keys, on
    )
    false_positives_df = (
        candidates_df.select(*on)
        .distinct()
        .join(keys.hint("merge"), list(on), "left_anti")
    )
    return drop_matching(
        candidates_df, materialize(false_positives_df, "strays"), on, spread_by
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each skewed key of `rows` in proportion to its row count.

    Rows of a skewed key are salted by a hash of the `spread_by` columns, and only the lookup rows for those
    keys are replicated, once per salt. `how` is inner, left, left_semi or left_anti. If `tasks` is not set,
    Spark sizes partitions by shuffle bytes, which leaves each task a large sort if the rows compress well.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Copied lookup rows cannot be joined as {how!r}")
    key_hash = _key_hash(rows, on)
    key_counts_df = rows.groupBy(key_hash.alias("_key")).count()
    skew_threshold = key_counts_df.agg(F.sum("count")).scalar() / _MAX_SALTED_KEYS
    skewed_keys_df = key_counts_df.filter(
        col("count") > greatest(skew_threshold, lit(rows_per_salt))
    ).select("_key", ceil(col("count") / rows_per_salt).alias("_salts"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts_df = df.withColumn("_key", key_hash).join(
            broadcast(skewed_keys_df), "_key", "left"
        )
        return with_counts_df.select(*df.columns, salt.alias("_salt"))

    num_salts = expr("coalesce(_salts, 1)")
    salted_df = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    if tasks:
        salted_df, replicated_df = (
            df.repartition(tasks, *on, "_salt") for df in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, where the cost is the product of their row counts.

    A skewed key's cross product is split into tiles of about `tile_rows` by `tile_rows`, distributed across
    tasks. Each row is hashed into one band of tiles and replicated once per band of the other side.
    """
    key_hash = _key_hash(left, on)
    keys_df = (
        left.select(key_hash, lit(True))
        .union(right.select(key_hash, lit(False)))
        .toDF("_key", "_is_left")
    )
    key_counts_df = keys_df.groupBy("_key").agg(
        expr("count_if(_is_left) as _left"), expr("count_if(not _is_left) as _right")
    )
    pair_count = expr("double(_left) * _right")
    skew_threshold = key_counts_df.agg(F.sum(pair_count)).scalar() / _MAX_SALTED_KEYS
    skewed_keys_df = key_counts_df.filter(
        pair_count > greatest(skew_threshold, lit(tile_rows**2))
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_bands, num_other_bands = (
            expr(f"coalesce(ceil({count_col} / {tile_rows}), 1)")
            for count_col in (side, other_side)
        )
        with_counts_df = df.withColumn("_key", key_hash).join(
            broadcast(skewed_keys_df), "_key", "left"
        )
        return with_counts_df.select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_bands).alias(f"{side}_band"),
            explode(sequence(lit(0), num_other_bands - 1)).alias(f"{other_side}_band"),
        )

    band_cols = ["_left_band", "_right_band"]
    tiled_right_df = assign_tiles(right, "_right", "_left").hint("merge")
    return (
        assign_tiles(left, "_left", "_right")
        .join(tiled_right_df, [*on, *band_cols])
        .drop(*band_cols)
    )
