"""Pollution interpolation and hotspot detection on a 1/8-degree map grid."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    when,
)

from hazemark.defaults import PM25_LIMIT, PM25_PERIOD
from hazemark.functions import geo
from hazemark.functions.geo import CELLS_PER_DEGREE, GRID_COLUMNS, GRID_ROWS
from hazemark.functions.numbers import exact_mean, sum_and_count
from hazemark.functions.times import epoch_day
from hazemark.operators.components import add_component_stats
from hazemark.reports import scope
from hazemark.session import materialize

# Base for packing day, row and column into a node id. It must exceed every zero-based row and column index.
_NODE_BASE = 4096

# (row, column) offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def interpolate_surface(
    facts: DataFrame,
    stations: DataFrame,
    run_time: datetime,
    parameter: str = "pm25",
    period: timedelta = PM25_PERIOD,
    radius_km: float = 15,
) -> DataFrame:
    """Estimate each cell's recent concentration by inverse distance squared weighting of stations within `radius_km`.

    Each station location is exploded to the few cells around it, which avoids a spatial join.
    """
    station_totals = (
        scope.filter_recent(facts, parameter, run_time, period)
        .groupBy("station_sk")
        .agg(*sum_and_count())
    )
    locations = (
        scope.with_station(
            station_totals,
            stations.filter(geo.has_valid_coordinates()),
            "latitude",
            "longitude",
        )
        .groupBy("latitude", "longitude")
        .agg(
            count("*").alias("stations"),
            F.sum(exact_mean().cast("double")).alias("level_sum"),
        )
    )
    latitude = col("latitude")
    longitude = col("longitude")
    cell_centre = [
        (col(index) + 0.5) / CELLS_PER_DEGREE for index in ("cell_row", "cell_column")
    ]
    return (
        _explode_nearby_cells(locations, radius_km * 1000 / geo.EARTH_RADIUS_M)
        .withColumn(
            "km", geo.haversine_distance_m(latitude, longitude, *cell_centre) / 1000
        )
        .filter(col("km") <= radius_km)
        .withColumn("weight", expr("pow(greatest(km, 1), -2)"))
        .groupBy("cell_row", "cell_column")
        .agg(
            F.sum("stations").alias("station_count"),
            expr("sum(weight * level_sum) / sum(weight * stations) as estimate"),
        )
    )


def _cell_index(degrees: Column) -> Column:
    return floor(degrees * CELLS_PER_DEGREE).cast("int")


def _explode_nearby_cells(locations: DataFrame, radius_rad: float) -> DataFrame:
    """Explode each location to the cells within `radius_rad` radians. Near a pole this covers every grid column."""
    latitude = col("latitude")
    longitude = col("longitude")
    lat_delta = math.degrees(radius_rad)
    row_indices = sequence(
        greatest(_cell_index(latitude - lat_delta), lit(-GRID_ROWS // 2)),
        least(_cell_index(latitude + lat_delta), lit(GRID_ROWS // 2 - 1)),
    )
    sin_lon_delta = math.sin(radius_rad) / cos(radians(latitude))
    lon_delta = F.degrees(asin(sin_lon_delta))
    column_indices = when(
        sin_lon_delta < 1,
        sequence(
            _cell_index(longitude - lon_delta), _cell_index(longitude + lon_delta)
        ),
    )
    return (
        locations.withColumn("cell_row", explode(row_indices))
        .withColumn(
            "cell_column",
            explode(column_indices.otherwise(sequence(lit(1), lit(GRID_COLUMNS)))),
        )
        .withColumn("cell_column", geo.wrap_grid_column(col("cell_column")))
    )


def hotspot_regions(
    facts: DataFrame,
    stations: DataFrame,
    parameter: str = "pm25",
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Return each date's exceedance cells, labelled with the lowest cell and the size of their connected component."""
    station_days = (
        scope.filter_exceedances(facts, parameter, limit)
        .select("station_sk", epoch_day().alias("day"))
        .distinct()
    )
    row = col("cell_row")
    column = col("cell_column")
    exceedance_cells = materialize(
        scope.with_station(
            station_days,
            stations.filter(geo.has_valid_coordinates()),
            "latitude",
            "longitude",
        )
        .select(
            "day",
            _cell_index(col("latitude")).alias("cell_row"),
            geo.wrap_grid_column(_cell_index(col("longitude"))).alias("cell_column"),
        )
        .distinct()
        .withColumn("node", _encode_node_id(row, column)),
        "marked-cells",
    )
    neighbour_ids = [
        _encode_node_id(row + row_offset, geo.wrap_grid_column(column + column_offset))
        for row_offset, column_offset in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    edges = exceedance_cells.select(
        col("node").alias("a"), explode(array(*neighbour_ids)).alias("b")
    ).join(exceedance_cells.selectExpr("node as b"), "b", "left_semi")
    return add_component_stats(exceedance_cells, edges, lit(1)).selectExpr(
        "date_from_unix_date(day) as exceedance_date",
        "cell_row",
        "cell_column",
        f"int(pmod(lowest_node, {_NODE_BASE**2}) div {_NODE_BASE}) - {GRID_ROWS // 2} as region_row",
        f"int(pmod(lowest_node, {_NODE_BASE})) - {GRID_COLUMNS // 2} as region_column",
        "total_weight as region_cells",
    )


def _encode_node_id(row: Column, column: Column) -> Column:
    """Encode `day` and a cell as a single id that sorts by day, row and then column."""
    return (
        (col("day").cast("bigint") * _NODE_BASE + row + GRID_ROWS // 2) * _NODE_BASE
        + column
        + GRID_COLUMNS // 2
    )
