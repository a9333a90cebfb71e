"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, least, lit, pmod, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# The grid resolution is 1/8 degree.
CELLS_PER_DEGREE = 8
GRID_ROWS = 180 * CELLS_PER_DEGREE
GRID_COLUMNS = 360 * CELLS_PER_DEGREE


def has_valid_coordinates() -> Column:
    """Return whether `latitude` and `longitude` are both non-null and in range."""
    return expr(
        "coalesce(latitude between -90 and 90 and longitude between -180 and 180, false)"
    )


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> list[Column]:
    """Convert to Earth-centred `x`, `y` and `z` in metres, avoiding special cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return [
        (component * EARTH_RADIUS_M).alias(axis)
        for component, axis in zip(unit_vector, AXES)
    ]


def length(components: list[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component * component for component in components))


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance. Inverse of `arc_to_chord`."""
    return asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0))) * (2 * EARTH_RADIUS_M)


def haversine_distance_m(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = sin(radians(to_latitude - latitude) / 2)
    sin_half_dlon = sin(radians(to_longitude - longitude) / 2)
    cos_product = cos(radians(latitude)) * cos(radians(to_latitude))
    return chord_to_arc(
        sqrt(
            sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
        )
        * (2 * EARTH_RADIUS_M)
    )


def wrap_grid_column(cell_column: Column) -> Column:
    """Wrap a grid column index around the antimeridian."""
    half = GRID_COLUMNS // 2
    return (pmod(cell_column + half, lit(GRID_COLUMNS)) - half).cast("int")
