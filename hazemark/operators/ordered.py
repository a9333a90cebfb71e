"""Order-dependent operators for keys with too many rows for a single task.

A window partitioned only by key sends all of a key's rows to one task. Here each row has a `BLOCK`
number that is non-decreasing in its key's sort order. Windows are evaluated within each block, and
results that cross block boundaries are computed from one summary row per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    row_number,
    unix_seconds,
    when,
    zeroifnull,
)

from hazemark.operators.joins import join_lookup
from hazemark.session import materialize

BLOCK = "_block"
BLOCK_ROWS = 1_000_000

# Block durations: 1 day, 20 minutes, 20 seconds and 1 second. Each evenly divides the previous one.
_BLOCK_SECONDS = (86_400, 1_200, 20, 1)


def assign_time_blocks(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    max_block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign a `BLOCK` per key and UTC day, repeatedly splitting blocks that exceed `max_block_rows`.

    The shortest block is one second, so it holds at most a million distinct timestamps even in a burst.
    """

    def get_block_start(seconds: int) -> Column:
        return floor(unix_seconds(time_col) / seconds) * seconds

    with_blocks_df = df.withColumn(BLOCK, get_block_start(_BLOCK_SECONDS[0]))
    for seconds in _BLOCK_SECONDS[1:]:
        block_sizes_df = with_blocks_df.groupBy(*key_cols, BLOCK).agg(
            count("*").alias("_rows")
        )
        oversized_df = materialize(
            block_sizes_df.filter(col("_rows") > max_block_rows), "crowded-blocks"
        )
        if oversized_df.isEmpty():
            break
        refined_block = when(isnull("_rows"), col(BLOCK)).otherwise(
            get_block_start(seconds)
        )
        joined_df = join_lookup(
            with_blocks_df, oversized_df, [*key_cols, BLOCK], [time_col], "left"
        )
        with_blocks_df = joined_df.select(*df.columns, refined_block.alias(BLOCK))
    return with_blocks_df


def add_preceding_max(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum non-null `value` over the preceding rows with the same key.

    If the first field of `value` is the ordering column, this acts as a lag or an as-of join match.
    """
    return _aggregate_preceding_rows(
        df, key_cols, order_by, asc, F.max, value, greatest, output_col
    )


def add_following_min(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the minimum non-null `value` over the following rows with the same key."""
    return _aggregate_preceding_rows(
        df, key_cols, order_by, desc, F.min, value, least, output_col
    )


def add_preceding_sum(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows with the same key, or 0 for the first row."""

    def add_partial_sums(block_sum: Column, prefix_sum: Column) -> Column:
        return zeroifnull(block_sum) + zeroifnull(prefix_sum)

    return _aggregate_preceding_rows(
        df, key_cols, order_by, asc, F.sum, value, add_partial_sums, output_col
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    sort_fn: Callable[[str], Column],
    agg_fn: Callable[[Column | str], Column],
    value: Column,
    combine_fn: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*key_cols, BLOCK)
        .orderBy(*map(sort_fn, order_by))
        .rowsBetween(*preceding_frame)
    )
    cross_block_window = (
        Window.partitionBy(*key_cols)
        .orderBy(sort_fn(BLOCK))
        .rowsBetween(*preceding_frame)
    )
    prefix_aggs_df = (
        df.groupBy(*key_cols, BLOCK)
        .agg(agg_fn(value).alias("_summary"))
        .select(
            *key_cols,
            BLOCK,
            agg_fn("_summary").over(cross_block_window).alias("_carried"),
        )
    )
    return (
        df.withColumn("_inside", agg_fn(value).over(block_window))
        .join(prefix_aggs_df, [*key_cols, BLOCK])
        .select(
            *df.columns, combine_fn(col("_inside"), col("_carried")).alias(output_col)
        )
    )


def spacings(df: DataFrame, key_cols: Sequence[str], time_col: str) -> DataFrame:
    """Return each interval between a key's consecutive timestamps, with start `since` and length `spacing_us`."""
    block_window = Window.partitionBy(*key_cols, BLOCK).orderBy(time_col)
    within_block_df = df.select(
        *key_cols,
        lag(time_col).over(block_window).alias("since"),
        col(time_col).alias("_until"),
    )
    cross_block_df = (
        df.groupBy(*key_cols, BLOCK)
        .agg(F.min(time_col).alias("_until"), F.max(time_col).alias("_last"))
        .select(
            *key_cols,
            lag("_last")
            .over(Window.partitionBy(*key_cols).orderBy(BLOCK))
            .alias("since"),
            "_until",
        )
    )
    return (
        within_block_df.unionByName(cross_block_df)
        .filter("since is not null")
        .selectExpr(
            *key_cols, "since", "unix_micros(_until) - unix_micros(since) as spacing_us"
        )
    )


def find_constant_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    min_rows: int = 1,
) -> DataFrame:
    """Find each key's maximal runs of at least `min_rows` consecutive rows with the same `value_col`.

    Returns the key columns, the first `BLOCK`, `value_col`, `run_start`, `run_end` and `row_count`. Only a
    block's first and last runs can extend into an adjacent block, so only those are merged across blocks.
    """
    block_runs_df = materialize(
        _find_runs_within_blocks(df, key_cols, time_col, value_col, min_rows),
        "run-pieces",
    )
    cross_block_window = Window.partitionBy(*key_cols).orderBy("run_start")
    # Do not merge the first and last runs of the same block even if equal: another value separates them.
    continues_run = col(value_col).eqNullSafe(
        lag(value_col).over(cross_block_window)
    ) & (col(BLOCK) != lag(BLOCK).over(cross_block_window))
    merged_runs_df = (
        block_runs_df.filter("_at_border")
        .withColumn("_starts", ~continues_run)
        .withColumn("_run", count_if("_starts").over(cross_block_window))
        .groupBy(*key_cols, "_run", value_col)
        .agg(
            F.min(BLOCK).alias(BLOCK),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("row_count").alias("row_count"),
        )
        .filter(f"row_count >= {min_rows}")
    )
    return (
        block_runs_df.filter("not _at_border")
        .drop("_at_border")
        .unionByName(merged_runs_df.drop("_run"))
    )


def _find_runs_within_blocks(
    df: DataFrame, key_cols: Sequence[str], time_col: str, value_col: str, min_rows: int
) -> DataFrame:
    """Find each block's runs from their endpoints, keeping those that reach `min_rows` or touch a block boundary."""
    block_window = Window.partitionBy(*key_cols, BLOCK).orderBy(time_col)
    is_first = row_number().over(block_window) == 1
    is_last = lead(time_col).over(block_window).isNull()
    run_endpoints_df = (
        df.withColumns(
            {
                "_place": row_number().over(block_window),
                "_at_border": is_first | is_last,
                "_starts": is_first
                | ~col(value_col).eqNullSafe(lag(value_col).over(block_window)),
                "_ends": is_last
                | ~col(value_col).eqNullSafe(lead(value_col).over(block_window)),
            }
        )
        .filter("_starts or _ends")
        .filter(f"_starts != _ends or _at_border or {min_rows} <= 1")
    )

    def get_run_end_value(column: str) -> Column:
        return when(col("_ends"), col(column)).otherwise(
            lead(column).over(block_window)
        )

    return (
        run_endpoints_df.withColumns(
            {
                "run_end": get_run_end_value(time_col),
                "row_count": (get_run_end_value("_place") - col("_place") + 1).cast(
                    "bigint"
                ),
                "_at_border": col("_at_border") | get_run_end_value("_at_border"),
            }
        )
        .filter(f"_starts and (_at_border or row_count >= {min_rows})")
        .selectExpr(
            *key_cols,
            BLOCK,
            value_col,
            f"{time_col} as run_start",
            "run_end",
            "row_count",
            "_at_border",
        )
    )


def rank_descending(
    df: DataFrame, key_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each key's rows by `value_col` descending. Ties share a rank and leave gaps, as in SQL `RANK`.

    Ties are aggregated before sorting, and the distinct values are grouped into blocks of width 0.01.
    """
    value_counts_df = (
        df.groupBy(*key_cols, value_col)
        .agg(count("*").alias("_ties"))
        .withColumns(
            {"_descending": -col(value_col), BLOCK: floor(col(value_col) * -100)}
        )
    )
    ranks_df = add_preceding_sum(
        value_counts_df, key_cols, ["_descending"], col("_ties"), "_higher"
    )
    ranks_df = ranks_df.selectExpr(
        *key_cols, value_col, f"int(_higher + 1) as {output_col}"
    )
    return join_lookup(df, ranks_df, [*key_cols, value_col], df.columns)
