"""Check grid-based searches against SQL that compares all nearby stations, using synthetic edge-case coordinates."""

import random

import pytest

from hazemark.schema import FACTS, STATIONS
from hazemark.spatial import queries, sites
from hazemark.sql import build_sql
from tests.builders import (
    make_dataset,
    make_fact,
    collect_sorted_rows,
    station,
    make_stations_df,
)
from tests.comparison import assert_matches_sql

DEGREES_PER_METRE = 1 / 111_194.93


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory) -> str:
    rng = random.Random(8)

    def generate_positions(
        count: int, latitude: float, longitude: float, spread_metres: float
    ) -> list[tuple]:
        def add_jitter(degrees: float) -> float:
            return (
                degrees + rng.uniform(-spread_metres, spread_metres) * DEGREES_PER_METRE
            )

        return [
            (add_jitter(latitude), (add_jitter(longitude) + 180) % 360 - 180)
            for _ in range(count)
        ]

    positions = [
        *[(10.0, 20.0)] * 60,
        *generate_positions(120, 10, 20, 0.6),
        *generate_positions(80, 10, 20, 30),
        *generate_positions(250, 10, 20, 1500),
        *generate_positions(60, 10, 20, 60_000),
        *generate_positions(40, -33, 180, 400),
        *generate_positions(30, -33, 180, 40_000),
        *[(90 - rng.uniform(0, 0.2), rng.uniform(-180, 180)) for _ in range(10)],
        *[
            (90.0, 0.0),
            (90.0, 77.0),
            (-90.0, 5.0),
            (0.0, 180.0),
            (0.0, -180.0),
            (0.0, 0.0),
            (-0.0, -0.0),
        ],
        *[(None, 20.0), (10.0, None), (91.0, 20.0), (10.0, 181.0)],
    ]
    station_keys = rng.sample(range(1, 10_000), len(positions))
    input_tables = {
        STATIONS: [
            station(key, 1, *position) for key, position in zip(station_keys, positions)
        ],
        FACTS: [
            make_fact(key, f"2024-01-{day}", rng.randint(0, 60))
            for key in station_keys
            for day in (28, 29)
        ],
    }
    return make_dataset(spark, tmp_path_factory.mktemp("awkward"), input_tables).folder


@pytest.mark.parametrize(
    "name", ["nearest_stations", "colocated_sites", "pm25_surface", "hotspot_regions"]
)
def test_matches_sql_for_dense_clusters_poles_and_antimeridian(
    spark, awkward_folder, name
):
    assert (
        assert_matches_sql(
            getattr(queries, name)(spark, awkward_folder),
            build_sql(name),
            awkward_folder,
        )
        > 0
    )


def test_colocated_sites_link_transitively_and_split_above_distance_threshold(spark):
    offsets_metres = [199.99 * i for i in range(40)] + [199.99 * 39 + 200.01]
    stations_df = make_stations_df(
        spark,
        [
            (100 - i, 1, 0.0, metres * DEGREES_PER_METRE)
            for i, metres in enumerate(offsets_metres)
        ],
    )
    assert collect_sorted_rows(
        sites.colocated_sites(stations_df), "site_sk", "site_size"
    ) == [(60, 1), *[(61, 40)] * 40]
