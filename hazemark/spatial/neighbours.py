"""Exact k-nearest-neighbour search for stations, without comparing all pairs in dense areas."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_sort,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    row_number,
    struct,
)

from hazemark.functions.geo import chord_to_arc, to_cartesian, has_valid_coordinates
from hazemark.operators.joins import join_lookup, salted_join
from hazemark.session import materialize
from hazemark.spatial import cubes
from hazemark.spatial.cubes import CUBE_COLUMNS

_COORDINATE_COLUMNS = ["latitude", "longitude"]

# Any two points in a cube with this side length are less than half a metre apart, which rounds to 0.
_FINEST_SIDE_M = 0.25


def nearest_stations(
    stations: DataFrame, k: int = 3, radius_m: int = 10_000
) -> DataFrame:
    """Return each station's `k` nearest neighbours within `radius_m`, ranked by distance in whole metres, then key.

    Stations with identical coordinates share one search, and only the lowest keys at a location are
    candidates. Each location keeps `k + 1` candidates because one may be the query station itself.
    """
    num_candidates = k + 1
    valid_stations = stations.filter(has_valid_coordinates()).select(
        "station_sk", *_COORDINATE_COLUMNS
    )
    candidates = materialize(
        valid_stations.withColumn(
            "place",
            row_number().over(
                Window.partitionBy(_COORDINATE_COLUMNS).orderBy("station_sk")
            ),
        )
        .filter(col("place") <= num_candidates)
        .select(
            col("station_sk").alias("neighbour_sk"),
            *_COORDINATE_COLUMNS,
            "place",
            struct(*to_cartesian()).alias("point"),
        ),
        "candidates",
    )
    candidate_pairs = _search_by_distance(
        candidates, num_candidates, radius_m
    ).unionByName(_search_by_key(candidates, num_candidates))
    nearest_by_location = (
        candidate_pairs.withColumn(
            "distance_m",
            F.round(chord_to_arc(cubes.distance("point", "centre"))).cast("int"),
        )
        .filter(col("distance_m") <= radius_m)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(_COORDINATE_COLUMNS).orderBy(
                    "distance_m", "neighbour_sk"
                )
            ),
        )
        .filter(col("place") <= num_candidates)
        .groupBy(_COORDINATE_COLUMNS)
        .agg(
            array_sort(collect_list(struct("distance_m", "neighbour_sk"))).alias(
                "shortlist"
            )
        )
    )
    neighbours_expr = (
        f"slice(filter(shortlist, entry -> entry.neighbour_sk != station_sk), 1, {k})"
    )
    return (
        join_lookup(
            valid_stations, nearest_by_location, _COORDINATE_COLUMNS, ["station_sk"]
        )
        .selectExpr("station_sk", f"posexplode({neighbours_expr}) as (place, entry)")
        .selectExpr(
            "station_sk",
            "place + 1 as neighbour_rank",
            "entry.neighbour_sk",
            "entry.distance_m",
        )
    )


def _search_by_distance(
    candidates: DataFrame, num_candidates: int, radius_m: int
) -> DataFrame:
    """Find candidate neighbours for locations whose finest cube contains fewer than `num_candidates` candidates.

    Any enclosing cube with enough candidates gives an upper bound on the search radius. Each location
    uses the grid resolution that matches its radius, so denser areas are joined on smaller cubes.
    """
    side_lengths = [
        _FINEST_SIDE_M * 2**level
        for level in range(math.ceil(math.log2((radius_m + 1) / _FINEST_SIDE_M)) + 1)
    ]
    grid_index = candidates.withColumn("side", explode(lit(side_lengths))).select(
        "*", *cubes.point_to_cube("point", col("side"))
    )
    dense_cubes = (
        grid_index.groupBy("side", *CUBE_COLUMNS)
        .agg(count("*").alias("held"), cubes.bounding_box("point").alias("box"))
        .filter(col("held") >= num_candidates)
    )
    locations = grid_index.filter("place = 1").withColumnRenamed("point", "centre")
    # Pad the radius to include every candidate that could tie with the upper bound after rounding.
    search_radius = (
        F.round(
            least(
                F.min(chord_to_arc(cubes.max_distance_to_box("centre", "box"))),
                lit(radius_m),
            )
        )
        + 0.501
    )
    query_points = (
        join_lookup(
            locations,
            materialize(dense_cubes, "full-cubes"),
            ["side", *CUBE_COLUMNS],
            ["neighbour_sk"],
            "left",
        )
        .groupBy(*_COORDINATE_COLUMNS, "centre")
        .agg(
            search_radius.alias("reach"),
            expr(f"bool_or(side = {_FINEST_SIDE_M} and held is not null) as crowded"),
        )
        .filter("not crowded")
        .withColumn(
            "side",
            array_min(F.filter(lit(side_lengths), lambda side: side >= col("reach"))),
        )
    )
    probes = cubes.explode_nearby_cubes(
        query_points, "centre", "centre", col("reach"), col("side")
    )
    candidate_pairs = salted_join(
        grid_index.drop(*_COORDINATE_COLUMNS),
        probes,
        ["side", *CUBE_COLUMNS],
        ["neighbour_sk"],
    )
    pairs_within_radius = candidate_pairs.filter(
        cubes.distance("point", "centre") <= col("reach")
    )
    return pairs_within_radius.select(
        *_COORDINATE_COLUMNS, "centre", "neighbour_sk", "point"
    )


def _search_by_key(candidates: DataFrame, num_candidates: int) -> DataFrame:
    """Find candidate neighbours for locations whose finest cube contains at least `num_candidates` candidates.

    The cube already has enough candidates at distance 0, so a neighbour must be within a metre and have a key
    no higher than the cube's `num_candidates`-th lowest. The search runs once per cube rather than per location.
    """
    grid_index = candidates.withColumn(
        "home", struct(*cubes.point_to_cube("point", _FINEST_SIDE_M))
    )
    dense_cubes = (
        grid_index.withColumn(
            "place",
            row_number().over(Window.partitionBy("home").orderBy("neighbour_sk")),
        )
        .filter(col("place") == num_candidates)
        .selectExpr("home", "point as member", "neighbour_sk as highest_key")
    )
    nearby_candidates = salted_join(
        candidates.select("neighbour_sk", "point", *cubes.point_to_cube("point", 1.0)),
        cubes.explode_nearby_cubes(dense_cubes, "member", "member", 1.0, 1.0),
        CUBE_COLUMNS,
        ["neighbour_sk"],
    ).filter("neighbour_sk <= highest_key")
    locations = grid_index.filter("place = 1").selectExpr(
        *_COORDINATE_COLUMNS, "home", "point as centre"
    )
    return join_lookup(
        locations,
        nearby_candidates.select("home", "neighbour_sk", "point"),
        ["home"],
        _COORDINATE_COLUMNS,
    ).drop("home")
