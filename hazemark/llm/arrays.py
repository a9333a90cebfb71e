"""Array expressions for operators that work inside a row with built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat_ws,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once. Named inside a lambda, it would be computed per element."""
    return transform(array(value), lambda bound: use(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of an array of non-negative numbers, in log n passes that double their reach."""

    def reach_back(so_far: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            so_far,
            lambda own, place: combine(
                own, coalesce(get(so_far, place - reach), lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, reach_back
        )

    return let(numbers, scan)


def format_spans(spans: Column) -> Column:
    """An array of structs with `kind`, `start` and `end` as "kind:start:end,kind:start:end"."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
