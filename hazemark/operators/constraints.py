"""Column and foreign-key constraints, reported row by row instead of failing a whole write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)


def is_missing(column: str) -> Column:
    return isnull(column)


def exceeds_length(column: str, max_length: int) -> Column:
    return length(column) > max_length


def is_out_of_range(column: str, low: float, high: float) -> Column:
    return ~col(column).between(low, high)


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the `rules` whose violation condition is true. As in SQL CHECK constraints, null passes."""
    return array_compact(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )


def passes_rules(rules: Mapping[str, Column]) -> Column:
    """Check whether `violated_rules` would be empty, without building the array."""
    return coalesce(
        *[when(is_violated, False) for is_violated in rules.values()], lit(True)
    )


def count_violations(
    df: DataFrame, rules: Mapping[str, Column], unique_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Count the rows that violate each rule and each unique key, returning `rule` and `row_count`."""
    counts = df.agg(
        *[count_if(is_violated).alias(name) for name, is_violated in rules.items()]
    )
    violations = counts.unpivot([], list(rules), "rule", "row_count")
    for key in unique_keys:
        duplicates = df.groupBy(*key).count().filter("count > 1")
        rule = lit(f"{'_'.join(key)}_repeated")
        violations = violations.union(duplicates.agg(rule, zeroifnull(F.sum("count"))))
    return violations


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key_col: str
) -> DataFrame:
    """Return each non-null key in `child_df` that is absent from `parent_df`, as `missing_key` with its `row_count`."""
    key_counts = (
        child_df.filter(isnotnull(key_col))
        .groupBy(key_col)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(
        parent_df.select(key_col), key_col, "left_anti"
    ).withColumnRenamed(key_col, "missing_key")
