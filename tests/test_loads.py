"""Tests that run loads repeatedly on small synthetic datasets to verify the state persisted between runs."""

import logging
from decimal import Decimal

import pytest

from hazemark import schema
from hazemark.defaults import RUN_TIME, Parameter
from hazemark.ingest import readings as ingest_readings
from hazemark.plans import (
    daily_summary,
    dimensions,
    feed_merges,
    measurements,
    quarantine,
    runs,
    watermarks,
)
from hazemark.schema import (
    FACTS,
    FEED,
    LOCALITIES,
    MEASUREMENT_PAGES,
    PARAMETERS,
    SENSOR_PAGES,
    STATIONS,
    WATERMARKS,
)
from hazemark.sources.dataset import RecentLanding, Warehouse
from tests.builders import (
    MONITORED_PARAMETERS,
    UNIT,
    at,
    make_dataset,
    make_delivery,
    make_fact,
    make_df,
    land,
    make_location_record,
    page,
    make_reading_record,
    collect_sorted_rows,
    make_sensor_list,
    station,
)
from tests.messy_world import generate_messy_tables

QUARANTINE_TABLES = (
    quarantine.REJECTED_TARGETS,
    quarantine.REJECTED_STATIONS,
    quarantine.REJECTED_READINGS,
    quarantine.FAILED_FETCHES,
)


def make_january_readings(readings: dict[str, object]) -> list[dict]:
    """Build January 2024 reading records from values keyed by UTC day and hour, e.g. '28T12'."""
    return [
        make_reading_record(f"2024-01-{day_hour}:00:00Z", value)
        for day_hour, value in readings.items()
    ]


def collect_loaded_values(warehouse: Warehouse) -> dict[str, Decimal]:
    return {
        f"{timestamp:%dT%H}": value
        for timestamp, value in collect_sorted_rows(
            warehouse.facts, "measurement_timestamp", "value"
        )
    }


def marks(warehouse: Warehouse) -> list:
    return [watermark for *_, watermark in collect_sorted_rows(warehouse.watermarks)]


@pytest.fixture
def one_station(spark, tmp_path):
    """Return a factory for a landing dataset and a single-station warehouse, with no PM2.5 loaded by default."""

    def make_datasets(sensors: list[tuple], pages: list[tuple], **overrides):
        rows_by_table = {
            PARAMETERS: MONITORED_PARAMETERS,
            STATIONS: [station(1)],
            WATERMARKS: overrides.get("marks", [(1, 1, None)]),
            FACTS: overrides.get("facts", []),
            SENSOR_PAGES: [page(101, make_sensor_list(*sensors))],
            MEASUREMENT_PAGES: pages,
        }
        landing = make_dataset(spark, tmp_path, rows_by_table)
        return landing, Warehouse.copy_of(landing)

    return make_datasets


class TestIncrementalLoad:
    def test_resumes_from_watermark_and_only_backfill_loads_earlier_readings(
        self, one_station
    ):
        landing, warehouse = one_station(
            [(11, 2)],
            [page(11, make_january_readings({"22T23": 5, "28T00": 10, "29T00": 20}))],
        )
        runs.incremental_load(warehouse, landing, at("2024-01-30"))
        assert collect_loaded_values(warehouse) == {"28T00": 10, "29T00": 20}
        assert marks(warehouse) == [at("2024-01-29")]

        revised_readings = make_january_readings(
            {"28T00": 11, "28T12": 15, "29T00": 21, "30T06": 30, "31T01": 99}
        )
        land(
            landing.folder,
            MEASUREMENT_PAGES,
            [page(11, revised_readings, "2024-01-31")],
        )
        runs.incremental_load(warehouse, landing, RUN_TIME)
        assert collect_loaded_values(warehouse) == {
            "28T00": 10,
            "29T00": 21,
            "30T06": 30,
        }

        changes_df = measurements.backfill_readings(warehouse, landing, RUN_TIME)
        assert collect_sorted_rows(changes_df, "value", "old_value", "action") == [
            (5, None, "inserted"),
            (11, 10, "revised"),
            (15, None, "inserted"),
        ]
        assert marks(warehouse) == [at("2024-01-30T06:00")]

    def test_does_not_rewrite_last_partition_of_inactive_series(self, one_station):
        pages = [
            page(11, make_january_readings({"25T00": 10})),
            page(12, make_january_readings({"28T00": 20})),
        ]
        landing, warehouse = one_station(
            [(11, 2), (12, 5)], pages, marks=[(1, 1, None), (1, 2, None)]
        )
        runs.incremental_load(warehouse, landing, RUN_TIME)
        initial_files = set(warehouse.facts.inputFiles())
        land(
            landing.folder,
            MEASUREMENT_PAGES,
            [page(12, make_january_readings({"30T00": 30}), "2024-01-31")],
        )
        runs.incremental_load(warehouse, landing, RUN_TIME)
        assert collect_loaded_values(warehouse) == {
            "25T00": 10,
            "28T00": 20,
            "30T00": 30,
        }
        assert initial_files < set(warehouse.facts.inputFiles())

    def test_recent_landing_skips_old_measurement_pages_but_keeps_old_sensor_lists(
        self, spark, one_station
    ):
        pages = [
            page(11, make_january_readings({"28T00": 10})),
            page(11, make_january_readings({"29T00": 20}), "2024-01-31"),
        ]
        landing, warehouse = one_station([(11, 2)], pages)
        runs.incremental_load(
            warehouse, RecentLanding(spark, landing.folder, RUN_TIME), RUN_TIME
        )
        assert collect_loaded_values(warehouse) == {"29T00": 20}

    def test_first_listed_sensor_takes_precedence_and_failed_fetch_blocks_watermark(
        self, one_station
    ):
        pages = [
            page(12, make_january_readings({"28T00": 1}), "2024-01-29"),
            page(11, make_january_readings({"28T00": 2, "29T00": 3}), "2024-01-30"),
            page(12, None, "2024-01-30", error="HTTP 503"),
            page(13, make_january_readings({"30T00": 4})),
        ]
        landing, warehouse = one_station([(12, 2), (11, 2), (13, 5)], pages)
        runs.incremental_load(warehouse, landing, RUN_TIME)
        assert collect_loaded_values(warehouse) == {"28T00": 1, "29T00": 3, "30T00": 4}
        assert collect_sorted_rows(warehouse.watermarks) == [(1, 1, None)]
        assert collect_sorted_rows(warehouse.read(quarantine.FAILED_FETCHES)) == [
            (12, at("2024-01-30"))
        ]

    def test_crash_before_watermark_update_causes_no_data_loss_or_duplicates(
        self, one_station, monkeypatch
    ):
        landing, warehouse = one_station(
            [(11, 2)], [page(11, make_january_readings({"28T00": 10, "29T00": 20}))]
        )

        def simulate_crash(*_):
            raise ConnectionError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(watermarks, "advance_watermarks", simulate_crash)
            runs.incremental_load(warehouse, landing, RUN_TIME)
        assert (warehouse.facts.count(), marks(warehouse)) == (2, [None])
        runs.incremental_load(warehouse, landing, RUN_TIME)
        assert (warehouse.facts.count(), marks(warehouse)) == (2, [at("2024-01-29")])

    def test_loads_new_pollutant_without_affecting_others(self, one_station):
        pages = [
            page(11, make_january_readings({"28T00": 10})),
            page(16, make_january_readings({"23T23": 5, "24T00": 6})),
        ]
        landing, warehouse = one_station([(11, 2), (16, 6)], pages)
        runs.start_monitoring(warehouse, landing, Parameter(6, "so2", UNIT), RUN_TIME)
        dimensions.add_parameters(
            warehouse, [Parameter(6, "other", UNIT), Parameter(7, "so2", UNIT)]
        )
        assert collect_sorted_rows(warehouse.parameters) == [
            *MONITORED_PARAMETERS,
            (3, 6, "so2", UNIT),
        ]
        assert collect_sorted_rows(warehouse.facts, "parameter", "value") == [
            ("so2", 6)
        ]
        assert collect_sorted_rows(warehouse.watermarks) == [
            (1, 1, None),
            (1, 3, at("2024-01-24")),
        ]

    def test_repair_resets_watermark_to_latest_fact_ignoring_future_timestamps(
        self, one_station
    ):
        existing_facts = [make_fact(1, "2024-01-20", 1), make_fact(1, "2024-03-01", 2)]
        landing, warehouse = one_station(
            [],
            [],
            facts=existing_facts,
            marks=[(1, 1, "2024-03-01"), (9, 9, "2024-01-05")],
        )
        runs.repair_watermarks(warehouse, landing, RUN_TIME)
        assert collect_sorted_rows(warehouse.watermarks) == [
            (1, 1, at("2024-01-20")),
            (1, 2, None),
            (9, 9, at("2024-01-05")),
        ]

    def test_blocked_watermark_is_unchanged_by_skipping_old_pages_or_repair(
        self, spark, one_station
    ):
        pages = [
            page(11, None, "2024-01-29", error="HTTP 503"),
            page(12, make_january_readings({"30T00": 3}), "2024-01-31"),
        ]
        landing, warehouse = one_station(
            [(11, 2), (12, 2)], pages, marks=[(1, 1, "2024-01-25")]
        )
        runs.incremental_load(
            warehouse, RecentLanding(spark, landing.folder, RUN_TIME), RUN_TIME
        )
        assert (collect_loaded_values(warehouse), marks(warehouse)) == (
            {"30T00": 3},
            [at("2024-01-25")],
        )
        runs.repair_watermarks(warehouse, landing, RUN_TIME)
        assert marks(warehouse) == [at("2024-01-25"), None]

    def test_parses_each_fetch_once_and_only_for_monitored_sensors(
        self, one_station, monkeypatch
    ):
        parse_calls = []
        original_parse = ingest_readings.parse_readings

        def spy_parse_readings(pages_df):
            parse_calls.append(collect_sorted_rows(pages_df, "sensor_id", "page"))
            return original_parse(pages_df)

        monkeypatch.setattr(ingest_readings, "parse_readings", spy_parse_readings)
        pages = [
            page(11, make_january_readings({"28T00": 1, "30T12": 2})),
            page(16, make_january_readings({"29T00": 3})),
        ]
        landing, warehouse = one_station([(11, 2), (16, 6)], pages)
        runs.incremental_load(warehouse, landing, at("2024-01-30"))
        runs.incremental_load(warehouse, landing, RUN_TIME)
        assert (parse_calls, collect_loaded_values(warehouse)) == (
            [[(11, 1)]],
            {"28T00": 1, "30T12": 2},
        )

        runs.start_monitoring(warehouse, landing, Parameter(6, "so2", UNIT), RUN_TIME)
        land(
            landing.folder,
            MEASUREMENT_PAGES,
            [page(11, make_january_readings({"30T18": 4}), number=2)],
        )
        runs.incremental_load(warehouse, landing, RUN_TIME)
        assert parse_calls[1:] == [[(16, 1)], [(11, 1), (11, 2)]]
        assert collect_loaded_values(warehouse) == {
            "28T00": 1,
            "29T00": 3,
            "30T12": 2,
            "30T18": 4,
        }

    def test_seeds_watermarks_for_many_pollutants(self, one_station):
        landing, warehouse = one_station([], [])
        land(
            landing.folder,
            PARAMETERS,
            [(key, key, f"gas {key}", UNIT) for key in range(10, 1010)],
        )
        assert (
            watermarks.seed_watermarks(
                warehouse, warehouse.stations, warehouse.parameters
            ).count()
            == 1001
        )


class TestFullRun:
    @pytest.fixture
    def landing(self, spark, tmp_path):
        targets = [
            ("avalon", " Newport "),
            ("Avalon", "NEWPORT"),
            ("Brigadoon", "Newport"),
        ]
        targets += [("Nowhere", "Newport"), ("Avalon", "Emptyville"), ("Avalon", " ")]
        country_records = [
            {"id": 3, "code": "AV", "name": "Avalon"},
            {"id": 4, "code": "BR", "name": "Brigadoon"},
        ]
        avalon_locations = [
            make_location_record(31, "newport", provider={"name": "City"}),
            make_location_record(32, "Newport", None),
        ]
        rows_by_table = {
            schema.TARGETS: [
                (target_id, *target) for target_id, target in enumerate(targets, 1)
            ],
            schema.COUNTRY_PAGES: [page(None, country_records)],
            schema.LOCATION_PAGES: [
                page(3, avalon_locations),
                page(4, [make_location_record(41, "Newport")]),
            ],
            SENSOR_PAGES: [
                page(31, make_sensor_list((311, 2), (312, 5))),
                page(32, make_sensor_list((321, 2))),
            ],
            MEASUREMENT_PAGES: [
                page(
                    311,
                    make_january_readings({"29T00": 20, "30T00": 31, "30T01": "n/a"}),
                ),
                page(312, make_january_readings({"30T00": 7})),
                page(321, make_january_readings({"30T00": 500})),
            ],
        }
        return make_dataset(spark, tmp_path / "landing", rows_by_table)

    def test_populates_empty_warehouse_and_is_idempotent(
        self, spark, landing, tmp_path, caplog
    ):
        def run_and_snapshot() -> tuple[list, list]:
            runs.initialise(warehouse)
            report = collect_sorted_rows(
                runs.full_run(warehouse, landing, landing.targets, RUN_TIME)
            )
            return report, [
                collect_sorted_rows(warehouse.read(table))
                for table in (*schema.STORED_TABLES, *QUARANTINE_TABLES)
            ]

        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        with caplog.at_level(logging.WARNING):
            report, snapshot = run_and_snapshot()
        expected_metrics = [(7, None), (None, "2024-01-30"), (Decimal("25.5"), None)]
        assert [(row[0], *row[8:10]) for row in report] == [
            *[
                (target_id, *metrics)
                for target_id in (1, 2)
                for metrics in expected_metrics
            ],
            *[(3, None, None)] * 3,
        ]
        assert "no2_top_stations has no data for 1 target" in caplog.text
        assert collect_sorted_rows(warehouse.localities) == [
            (1, "Newport", "AV", "Avalon"),
            (2, "Newport", "BR", "Brigadoon"),
        ]
        assert collect_sorted_rows(warehouse.stations, "station_id", "locality_sk") == [
            (31, 1),
            (41, 2),
        ]
        assert marks(warehouse) == [at("2024-01-30"), at("2024-01-30"), None, None]
        assert collect_sorted_rows(
            warehouse.read(quarantine.REJECTED_TARGETS), "target_id", "reason"
        ) == [
            (4, "country_unknown"),
            (5, "no_valid_station"),
            (6, "locality_invalid"),
        ]
        assert collect_sorted_rows(
            warehouse.read(quarantine.REJECTED_STATIONS), "station_id"
        ) == [(32,)]
        assert collect_sorted_rows(
            warehouse.read(quarantine.REJECTED_READINGS), "value_text"
        ) == [("n/a",)]
        assert run_and_snapshot() == (report, snapshot)

    def test_relocated_station_is_updated_but_keeps_surrogate_key_and_original_locality(
        self, spark, landing
    ):
        land(
            landing.folder,
            LOCALITIES,
            [(7, "Oldtown", "AV", "Avalon"), (8, "NEWPORT ", "AV", "Old Avalon")],
        )
        land(landing.folder, STATIONS, [(5, 31, "Former", "Former", 1.0, 2.0, 7)])
        warehouse = Warehouse.copy_of(landing)
        dimensions.load_stations(
            warehouse, dimensions.prepare_listing(warehouse, landing.targets, landing)
        )
        assert collect_sorted_rows(warehouse.stations) == [
            (5, 31, "Plaza", "City", None, None, 7),
            (6, 41, "Plaza", None, None, None, 9),
        ]
        assert collect_sorted_rows(warehouse.localities)[1] == (
            8,
            "NEWPORT ",
            "AV",
            "Avalon",
        )


def test_load_on_messy_tables_preserves_existing_data_and_is_idempotent(
    spark, tmp_path
):
    def run_and_snapshot() -> dict:
        runs.load_targets(warehouse, initial_dataset, initial_dataset.targets, RUN_TIME)
        return {
            table: collect_sorted_rows(warehouse.read(table))
            for table in schema.STORED_TABLES
        }

    initial_dataset = make_dataset(spark, tmp_path, generate_messy_tables(seed=5))
    warehouse = Warehouse.copy_of(initial_dataset)
    snapshot = run_and_snapshot()
    immutable_columns = {
        schema.COUNTRIES: schema.COUNTRIES.columns,
        LOCALITIES: ["locality_sk", "locality_name", "country_code"],
        STATIONS: ["station_sk", "station_id", "locality_sk"],
        FACTS: FACTS.key,
    }
    for table, columns in immutable_columns.items():
        assert set(collect_sorted_rows(initial_dataset.read(table), *columns)) < set(
            collect_sorted_rows(warehouse.read(table), *columns)
        )
        assert len(set(collect_sorted_rows(warehouse.read(table), *table.key))) == len(
            snapshot[table]
        )
    new_watermarks = {
        (station_sk, parameter_sk): watermark
        for station_sk, parameter_sk, watermark in snapshot[WATERMARKS]
    }
    assert all(
        new_watermarks[tuple(series_key)] >= watermark
        for *series_key, watermark in collect_sorted_rows(initial_dataset.watermarks)
        if watermark
    )
    assert run_and_snapshot() == snapshot


def test_merging_duplicate_localities_reassigns_stations_and_keeps_distinct_localities(
    spark, tmp_path
):
    localities = [
        ("Münden", "AV"),
        (" MÜNDEN", "AV"),
        ("Munden", "AV"),
        ("Münden", "BR"),
    ]
    rows_by_table = {
        LOCALITIES: [
            (locality_sk, *locality, "Country")
            for locality_sk, locality in enumerate(localities, 1)
        ],
        STATIONS: [station(1, 1), station(2, 2), station(3, 2), station(4, 99)],
    }
    warehouse = Warehouse.copy_of(make_dataset(spark, tmp_path, rows_by_table))
    merge_results_df = dimensions.merge_duplicate_localities(warehouse)
    assert collect_sorted_rows(merge_results_df, "surviving_sk", "stations_moved") == [
        (1, 0),
        (1, 2),
        (3, 0),
        (4, 0),
    ]
    assert collect_sorted_rows(warehouse.stations, "station_sk", "locality_sk") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 99),
    ]
    assert collect_sorted_rows(warehouse.localities, "locality_sk") == [
        (1,),
        (3,),
        (4,),
    ]


class TestFeedMerges:
    @pytest.fixture
    def warehouse(self, one_station) -> Warehouse:
        existing_facts = [make_fact(1, "2024-01-27", 1), make_fact(1, "2024-01-28", 90)]
        return one_station(
            [],
            [],
            facts=existing_facts,
            marks=[(1, 1, "2024-01-28"), (1, 2, "2024-01-01")],
        )[1]

    @pytest.fixture
    def feed(self, spark):
        """Return a feed with a correction to a stored reading, two versions of a new one, and a duplicated row."""
        rows = [
            make_delivery(1, 1, "2024-01-28", 9, "pm25", "ppm"),
            make_delivery(2, 1, "2024-01-28", None),
            make_delivery(3, 1, "2024-01-29", 2),
            make_delivery(4, 1, "2024-01-29", 3),
            *[make_delivery(5, 1, "2024-01-30", 4)] * 2,
        ]
        return make_df(spark, FEED, rows)

    def test_upsert_can_lower_daily_summary_maximum(self, warehouse, feed):
        daily_summary.build_summary(warehouse)
        refreshed_df = daily_summary.refresh_summary(
            warehouse, feed_merges.upsert_feed(warehouse, feed)
        )
        assert collect_loaded_values(warehouse) == {
            "27T00": 1,
            "28T00": 9,
            "29T00": 3,
            "30T00": 4,
        }
        assert refreshed_df.count() == 3
        summary_table = daily_summary.DAILY_SUMMARY
        recomputed_df = daily_summary.compute_daily_summary(warehouse.facts)
        assert collect_sorted_rows(
            warehouse.read(summary_table)
        ) == collect_sorted_rows(recomputed_df, *summary_table.columns)

    def test_insert_keeps_first_delivery_and_is_idempotent(self, warehouse, feed):
        assert feed_merges.insert_absent_feed(warehouse, feed).count() == 2
        assert feed_merges.insert_absent_feed(warehouse, feed).isEmpty()
        assert collect_loaded_values(warehouse) == {
            "27T00": 1,
            "28T00": 90,
            "29T00": 2,
            "30T00": 4,
        }

    def test_update_preserves_keys_and_units(self, warehouse, feed):
        feed_merges.update_fact_values(warehouse, feed)
        assert collect_sorted_rows(warehouse.facts, "value", "unit") == [
            (1, UNIT),
            (9, UNIT),
        ]

    def test_appends_only_batches_without_key_conflicts(self, warehouse, feed):
        batch_results_df = feed_merges.append_conflict_free_batches(warehouse, feed)
        assert [row[3:] for row in collect_sorted_rows(batch_results_df)] == [
            (1, 1, False),
            (2, 1, False),
            (1, 0, True),
        ]
        assert collect_loaded_values(warehouse) == {"27T00": 1, "28T00": 90, "30T00": 4}

    def test_watermarks_advance_monotonically(self, warehouse, feed):
        feed_merges.advance_watermarks_from_feed(warehouse, feed)
        feed_merges.advance_watermarks_from_feed(
            warehouse, feed.filter("delivery_id = 1")
        )
        assert marks(warehouse) == [at("2024-01-30"), at("2024-01-01")]
