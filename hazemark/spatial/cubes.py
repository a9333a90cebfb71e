"""Cubic grids over Earth-centred coordinates, and the bounding boxes of the points in a cube.

A point is a struct of `x`, `y` and `z` in metres; a box is a struct of the points `low` and `high`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, sequence, struct

from hazemark.functions.geo import AXES, length

CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]


def point_to_cube(point: str, side_m: Column | float) -> list[Column]:
    """Return the `CUBE_COLUMNS` indices of a point in a grid with side length `side_m`."""
    return [
        floor(col(f"{point}.{axis}") / side_m).alias(name)
        for axis, name in zip(AXES, CUBE_COLUMNS)
    ]


def bounding_box(point: str) -> Column:
    """Return an aggregate expression for the axis-aligned bounding box of a group's points."""
    low, high = (
        struct(*[agg_fn(f"{point}.{axis}").alias(axis) for axis in AXES])
        for agg_fn in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


def explode_nearby_cubes(
    df: DataFrame, low: str, high: str, radius_m: Column | float, side_m: Column | float
) -> DataFrame:
    """Explode each row into one row per cube within `radius_m`, on each axis, of the box from `low` to `high`."""
    for axis, name in zip(AXES, CUBE_COLUMNS):
        min_index = floor((col(f"{low}.{axis}") - radius_m) / side_m)
        max_index = floor((col(f"{high}.{axis}") + radius_m) / side_m)
        df = df.withColumn(name, explode(sequence(min_index, max_index)))
    return df


def distance(point: str, other: str) -> Column:
    return length([expr(f"{point}.{axis} - {other}.{axis}") for axis in AXES])


def min_box_distance(box: str, other: str) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return length(
        [
            expr(
                f"greatest({box}.low.{axis} - {other}.high.{axis}, {other}.low.{axis} - {box}.high.{axis}, 0)"
            )
            for axis in AXES
        ]
    )


def max_distance_to_box(point: str, box: str) -> Column:
    """Return the maximum distance from `point` to any point in `box`."""
    return length(
        [
            expr(
                f"greatest({point}.{axis} - {box}.low.{axis}, {box}.high.{axis} - {point}.{axis})"
            )
            for axis in AXES
        ]
    )
