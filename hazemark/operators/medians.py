"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

# A band spans 2**17 integers. Stored values and their differences, scaled to integers, fit in 2**18 bands.
_BAND_BITS = 17


def lower_median(
    histogram_df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the lower median of the integer `value_col` per key, using `weight_col` as each row's frequency.

    The first pass buckets values into bands and uses their total weights to find the band containing the
    median. The second pass sorts only that band, so no task has to process a whole group.
    """
    banded_df = histogram_df.select(
        *key_cols,
        value_col,
        weight_col,
        shiftright(value_col, _BAND_BITS).alias("_band")
    )
    key_window = Window.partitionBy(*key_cols)
    median_band_df = (
        banded_df.groupBy(*key_cols, "_band")
        .agg(F.sum(weight_col).alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(key_window.orderBy("_band"))
                - col("_size"),
                "_middle": shiftright(F.sum("_size").over(key_window) + 1, 1),
            }
        )
        .filter("_middle - _below between 1 and _size")
        .selectExpr(*key_cols, "_band", "_middle - _below as _place")
    )
    return (
        banded_df.join(median_band_df, [*key_cols, "_band"])
        .withColumn(
            "_reached",
            F.sum(weight_col).over(
                Window.partitionBy(*key_cols, "_band").orderBy(value_col)
            ),
        )
        .filter("_reached >= _place")
        .groupBy(*key_cols, "_band")
        .agg(F.min(value_col).alias(output_col))
        .drop("_band")
    )
