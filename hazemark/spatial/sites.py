"""Cluster stations into sites: connected components of the station proximity graph."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from hazemark.functions.geo import to_cartesian, arc_to_chord, has_valid_coordinates
from hazemark.operators.components import add_component_stats
from hazemark.operators.joins import join_lookup
from hazemark.session import materialize
from hazemark.spatial import cubes
from hazemark.spatial.cubes import CUBE_COLUMNS

# Per-axis factor by which the cube grid is coarsened or refined.
_GRID_RATIO = 4


def colocated_sites(stations: DataFrame, max_distance_m: float = 200) -> DataFrame:
    """Return each station's site key (the site's lowest station key) and the site's station count.

    Grid cubes are small enough that all stations in a cube are connected, however many there are.
    Only edges between nearby cubes need computing, and each site is a connected component of cubes.
    """
    max_chord = arc_to_chord(max_distance_m)
    cube_size = 0.999 * max_chord / math.sqrt(3)
    points = stations.filter(has_valid_coordinates()).select(
        "station_sk", struct(*to_cartesian()).alias("point")
    )
    cube_stats = materialize(_summarise_cubes(points, cube_size), "cubes")
    sites = add_component_stats(
        cube_stats.select("node", "held", *CUBE_COLUMNS),
        _find_cube_edges(points, cube_stats, cube_size, max_chord),
        col("held"),
    )
    station_sites = join_lookup(
        points.select("station_sk", *cubes.point_to_cube("point", cube_size)),
        materialize(sites, "sites"),
        CUBE_COLUMNS,
        ["station_sk"],
    )
    singleton_sites = stations.filter(~has_valid_coordinates()).selectExpr(
        "station_sk", "station_sk as site_sk", "1L as site_size"
    )
    return station_sites.selectExpr(
        "station_sk", "lowest_node as site_sk", "total_weight as site_size"
    ).unionByName(singleton_sites)


def _summarise_cubes(points: DataFrame, cube_size: float) -> DataFrame:
    """Return each non-empty cube's lowest station key, that station's point, station count and bounding box."""
    return points.groupBy(*cubes.point_to_cube("point", cube_size)).agg(
        F.min("station_sk").alias("node"),
        min_by("point", "station_sk").alias("member"),
        count("*").alias("held"),
        cubes.bounding_box("point").alias("box"),
    )


def _find_cube_edges(
    points: DataFrame, cube_stats: DataFrame, cube_size: float, max_chord: float
) -> DataFrame:
    """Return edges (`a`, `b`) between cubes that have a pair of stations within `max_chord` of each other.

    A candidate pair is pruned if its bounding boxes are too far apart, and accepted if its representative
    points are close enough. Only unresolved pairs are subdivided, which avoids comparing every pair of
    stations in dense cubes.
    """
    cube_struct = struct(struct(*CUBE_COLUMNS).alias("cube"), "member", "box")
    coarse_size = cube_size * _GRID_RATIO
    neighbours = cubes.explode_nearby_cubes(
        cube_stats.select(col("node").alias("a"), cube_struct.alias("one")),
        "one.box.low",
        "one.box.high",
        max_chord,
        coarse_size,
    )
    pairs = neighbours.join(
        cube_stats.select(
            col("node").alias("b"),
            cube_struct.alias("other"),
            *cubes.point_to_cube("member", coarse_size),
        ).hint("merge"),
        CUBE_COLUMNS,
    ).filter("a < b")

    edges = []
    while True:
        pairs = materialize(
            pairs.filter(
                cubes.min_box_distance("one.box", "other.box") <= max_chord
            ).select(
                "a",
                "b",
                "one",
                "other",
                (cubes.distance("one.member", "other.member") <= max_chord).alias(
                    "linked"
                ),
            ),
            "cube-pairs",
        )
        edges.append(pairs.filter("linked").select("a", "b").distinct())
        unresolved = pairs.join(edges[-1], ["a", "b"], "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        subcubes = _summarise_cubes(points, cube_size / _GRID_RATIO).select(
            struct(*cubes.point_to_cube("member", cube_size)).alias("parent"),
            cube_struct.alias("part"),
        )
        pairs = unresolved
        cube_size = cube_size / _GRID_RATIO
        for endpoint in ("one", "other"):
            subdivided = pairs.withColumn("parent", col(f"{endpoint}.cube")).join(
                subcubes, "parent"
            )
            pairs = subdivided.withColumn(endpoint, col("part")).drop("parent", "part")
