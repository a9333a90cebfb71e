"""Exact means, and strict conversion of strings to stored decimal values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    expr,
    rint,
    signum,
    try_divide,
    when,
)

from hazemark.schema import VALUE_TYPE

_DECIMAL_NUMBER = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_FIXED_POINT_SCALE = 10_000.0
_FIXED_POINT_LIMIT = 1e10


def sum_and_count(value: Column | str = "value") -> list[Column]:
    """Return the partial aggregates `value_sum` and `reading_count`, which roll up to a mean at any coarser grain."""
    return [F.sum(value).alias("value_sum"), F.count("*").alias("reading_count")]


def merge_sum_and_count() -> list[Column]:
    """Merge the partial aggregates produced by `sum_and_count`."""
    return [
        F.sum("value_sum").alias("value_sum"),
        F.sum("reading_count").alias("reading_count"),
    ]


def exact_mean(
    total: Column | str = "value_sum", count: Column | str = "reading_count"
) -> Column:
    """Compute the mean to 18 decimal places. Spark's `avg` keeps only 8, which can cause double-rounding errors."""
    total = col(total) if isinstance(total, str) else total
    return try_divide(total.cast("decimal(24,4)"), count)


def deterministic_mean(value: str = "value") -> Column:
    """Average stored values as a double. Summing fixed-point integers makes the result independent of row order."""
    return avg(to_fixed_point(col(value))) / _FIXED_POINT_SCALE


def round_half_up(number: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Round once to `decimal(precision, scale)`, with ties away from zero."""
    return F.round(number, scale).cast(f"decimal({precision},{scale})")


def divide_half_up(total: Column, divisor: Column) -> Column:
    """Round `total / divisor` to the nearest integer, with ties away from zero, using integer arithmetic.

    This is several times faster than decimal arithmetic when computing nearly one mean per reading.
    """
    return call_function(
        "div", total * 2 + when(total < 0, -divisor).otherwise(divisor), divisor * 2
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid. A plain cast would accept '7d'."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def to_stored_value(number: Column) -> Column:
    """Round a double's exact binary value to 4 decimal places, with ties to even. Return null on overflow.

    Spark's `round` and `bround` use the decimal string representation, which gives a different result
    for half of all numbers ending in a 5 at the fifth decimal place. For example, the double 25.00005
    is just above the tie, so it is an exceedance. Scaling can itself round to a tie, in which case the
    product's rounding error is the tiebreaker (Dekker, "A floating-point technique for extending the
    available precision", 1971).
    """
    scaled = number * _FIXED_POINT_SCALE
    split_product = number * float(2**27 + 1)
    high_bits = split_product - (split_product - number)
    scaling_error = (high_bits * _FIXED_POINT_SCALE - scaled) + (
        number - high_bits
    ) * _FIXED_POINT_SCALE
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    fixed_point = rint(
        when(is_tie, scaled + signum(scaling_error) / 4).otherwise(scaled)
    )
    return when(
        F.abs(fixed_point) < _FIXED_POINT_LIMIT,
        from_fixed_point(fixed_point.cast("bigint")),
    )


def to_fixed_point(value: Column) -> Column:
    """Convert a stored value to a fixed-point integer in units of 0.0001."""
    return rint(value.cast("double") * _FIXED_POINT_SCALE).cast("bigint")


def from_fixed_point(fixed_point: Column, decimal_type: str = VALUE_TYPE) -> Column:
    """Convert a fixed-point integer to a decimal. Inverse of `to_fixed_point`."""
    return (fixed_point.cast("decimal(12,0)") * expr("0.0001")).cast(decimal_type)
