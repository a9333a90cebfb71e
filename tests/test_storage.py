from pathlib import Path
from threading import Event

import pytest
from pyspark.sql.functions import expr

from hazemark.filesystem import escape_glob
from hazemark.schema import FACTS, LOCALITIES, STATIONS, STORED_TABLES, WATERMARKS
from hazemark.session import (
    run_concurrently,
    materialize,
    run_in_background,
    new_scratch_path,
    scratch_scope,
    side_steps,
)
from hazemark.sources import stored
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sources.sql_views import publish_views
from hazemark.sources.stored import SCATTERED, StoredTable
from tests.builders import (
    make_dataset,
    make_fact,
    make_facts_df,
    make_df,
    collect_sorted_rows,
)

TWO_DAY_ROWS = [
    (1, "2024-01-01T23:59:59.999999", 1),
    (1, "2024-01-02", 2),
    (2, "2024-01-02", 3),
]


def values(df) -> list:
    return [value for (value,) in collect_sorted_rows(df, "value")]


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> StoredTable:
        table = StoredTable(spark, str(tmp_path / "a [warehouse]"), FACTS)
        table.replace(make_facts_df(spark, TWO_DAY_ROWS))
        return table

    def test_updates_above_broadcast_threshold_rewrite_only_affected_partitions(
        self, spark, table, without_broadcasts
    ):
        first_day_files = table.read(["2024-01-01"]).inputFiles()
        snapshot_df = table.read()
        table.upsert(
            make_facts_df(spark, [(1, "2024-01-02", 20), (1, "2024-01-03", 40)])
        )
        assert values(table.read()) == [1, 3, 20, 40]
        assert table.read(["2024-01-01"]).inputFiles() == first_day_files
        assert values(snapshot_df) == [1, 2, 3]
        assert table.superseded_folders() == [
            f"{table.folder}/write=000001-all/measurement_date=2024-01-02"
        ]

    def test_upserting_new_and_unchanged_rows_preserves_existing_files(
        self, spark, table
    ):
        original_files = set(table.read().inputFiles())
        table.upsert(make_facts_df(spark, TWO_DAY_ROWS))
        assert set(table.read().inputFiles()) == original_files
        table.upsert(make_facts_df(spark, [*TWO_DAY_ROWS, (3, "2024-01-02", 5)]))
        (new_file,) = set(table.read().inputFiles()) ^ original_files
        assert "append" in new_file and values(table.read()) == [1, 2, 3, 5]

    def test_upsert_writes_only_changed_rows_until_broadcast_threshold_is_exceeded(
        self, spark, table, settings
    ):
        for value in (20, 21):
            table.upsert(
                make_facts_df(
                    spark,
                    [(1, "2024-01-02", value), (1, "2024-01-01T23:59:59.999999", 10)],
                )
            )
        assert values(table.read()) == [3, 10, 21] and values(
            table.read(["2024-01-02"])
        ) == [3, 21]
        assert spark.read.parquet(escape_glob(table.folder)).count() == 3 + 3

        settings({"spark.sql.autoBroadcastJoinThreshold": 100})
        table.upsert(make_facts_df(spark, [(2, "2024-01-02", 30)]))
        assert (
            values(table.read()) == [10, 21, 30]
            and len(table.read(["2024-01-02"]).inputFiles()) == 1
        )

    def test_upsert_merges_batch_exceeding_date_list_limit(
        self, spark, table, monkeypatch, without_broadcasts
    ):
        monkeypatch.setattr(stored, "_LISTED_DATES", 1)
        table.upsert(
            make_facts_df(
                spark,
                [(*row[:2], 9) for row in TWO_DAY_ROWS[:2]] + [(1, "2024-01-05", 4)],
            )
        )
        assert values(table.read()) == [3, 4, 9, 9]

    def test_unpartitioned_table_writes_only_changed_keys_until_compacted(
        self, spark, tmp_path
    ):
        def make_localities_df(*rows: tuple):
            return make_df(spark, LOCALITIES, [(*row, "AV", "Avalon") for row in rows])

        table = StoredTable(spark, str(tmp_path), LOCALITIES)
        table.replace(make_localities_df((1, "kept"), (2, "first")))
        for version in range(SCATTERED):
            table.upsert(make_localities_df((1, "kept"), (2, f"version {version}")))
        expected = [(1, "kept"), (2, f"version {SCATTERED - 1}")]
        assert (
            collect_sorted_rows(table.read(), "locality_sk", "locality_name")
            == expected
        )
        assert spark.read.parquet(table.folder).count() == 2 + SCATTERED
        table.tidy()
        assert (
            collect_sorted_rows(table.read(), "locality_sk", "locality_name")
            == expected
        )
        assert len(table.superseded_folders()) == 1 + SCATTERED

    def test_appends_accumulate_in_partition_until_overwritten(self, spark, table):
        table.upsert(make_facts_df(spark, [(1, "2024-01-02", 20)]))
        batch_df = make_facts_df(spark, [(1, "2024-01-02", 99), (3, "2024-01-02", 5)])
        assert values(table.append_absent(batch_df)) == [5]
        assert values(table.append_absent(batch_df)) == []
        assert values(table.read()) == [1, 3, 5, 20]
        table.upsert(make_facts_df(spark, [(3, "2024-01-02", 50)]))
        assert values(table.read()) == [1, 3, 20, 50]

    def test_upsert_handles_extreme_years(self, spark, table):
        def make_extreme_years_df(value: int):
            timestamps_expr = "explode(array(timestamp'0000-12-31', timestamp'0001-01-01', timestamp'+12024-01-01'))"
            return make_facts_df(spark, [(1, None, value)]).withColumn(
                "measurement_timestamp", expr(timestamps_expr)
            )

        table.upsert(make_extreme_years_df(7))
        table.upsert(make_extreme_years_df(8))
        assert values(table.read()) == [1, 2, 3, 8, 8, 8]

    def test_compaction_preserves_rows_and_supersedes_earlier_writes(
        self, spark, table
    ):
        table.upsert(make_facts_df(spark, [(1, "2024-01-02", 20)]))
        table.compact()
        assert values(table.read()) == [1, 3, 20]
        assert [Path(path).name for path in table.superseded_folders()] == [
            "write=000001-all",
            "write=000002-keys",
        ]

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        failing_df = table.read().withColumn(
            "value", expr("if(station_sk = 2, raise_error('made-up failure'), 0)")
        )
        with pytest.raises(Exception, match="made-up failure"):
            table.replace(failing_df)
        assert values(table.read()) == [1, 2, 3]

    def test_ignores_files_without_success_marker(self, spark, table):
        uncommitted_writer = table.read().write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        uncommitted_writer.partitionBy("measurement_date").parquet(
            f"{table.folder}/write=000002-append"
        )
        table.upsert(make_facts_df(spark, [(1, "2024-01-02", 20)]))
        assert values(table.read()) == [1, 3, 20]


class TestWarehouse:
    def test_copy_leaves_source_unchanged_and_is_self_contained_after_write(
        self, spark, tmp_path
    ):
        source = make_dataset(
            spark, tmp_path, {FACTS: [make_fact(*row) for row in TWO_DAY_ROWS]}
        )
        copy = Warehouse.copy_of(source)
        copy.table(FACTS).upsert(make_facts_df(spark, [(1, "2024-01-02", 20)]))
        assert values(source.facts) == [1, 2, 3]
        assert values(Dataset(spark, copy.folder).facts) == [1, 3, 20]

    def test_import_tables_is_idempotent(self, spark, tmp_path):
        input_tables = {
            FACTS: [make_fact(*row) for row in TWO_DAY_ROWS],
            WATERMARKS: [(2**62, 1, None)],
        }
        source = make_dataset(spark, tmp_path, input_tables)
        warehouse = Warehouse.scratch(spark)
        warehouse.import_tables(source)
        warehouse.import_tables(source)
        for table in input_tables:
            assert collect_sorted_rows(
                warehouse.read(table), *table.columns
            ) == collect_sorted_rows(source.read(table))
        assert [
            count for _, _, count, _ in collect_sorted_rows(warehouse.inventory())
        ] == [0, 0, 1, 0, 0, 1, 2]

    def test_published_views_expose_each_current_row_once_to_other_sessions(
        self, spark, tmp_path
    ):
        source = make_dataset(
            spark,
            tmp_path,
            {
                FACTS: [make_fact(*row) for row in TWO_DAY_ROWS],
                WATERMARKS: [(1, 1, None)],
            },
        )
        warehouse = Warehouse(spark, f"{tmp_path}/it's [new]", source)
        reader_session = spark.newSession()
        publish_views(warehouse, "shared_air")
        warehouse.table(FACTS).upsert(
            make_facts_df(spark, [(1, "2024-01-02", 20), (2, "2024-01-01", 4)])
        )
        warehouse.table(WATERMARKS).upsert(
            make_df(spark, WATERMARKS, [(1, 1, "2024-01-02")])
        )
        assert values(reader_session.table(f"shared_air.{FACTS.name}")) == [1, 2, 3]

        publish_views(warehouse, "shared_air")
        for table in STORED_TABLES:
            published_df = reader_session.table(f"shared_air.{table.name}")
            current_df = warehouse.read(table).select(table.columns)
            assert (published_df.dtypes, collect_sorted_rows(published_df)) == (
                current_df.dtypes,
                collect_sorted_rows(current_df),
            )
        assert values(warehouse.facts) == [1, 3, 4, 20]

    def test_missing_input_table_raises_file_not_found(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="dim_station"):
            Dataset(spark, str(tmp_path)).read(STATIONS)


class TestScratchSpace:
    def test_scratch_path_is_under_shared_checkpoint_dir(self, spark):
        scratch_path = new_scratch_path(spark, "test")
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_path.startswith(checkpoint_dir)

    def test_scope_deletes_only_files_created_within_it(self, spark):
        def get_input_paths(df) -> list[Path]:
            return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

        unscoped_paths = get_input_paths(materialize(spark.range(3)))
        with scratch_scope(spark):
            (scoped_paths,) = run_concurrently(
                spark, lambda: get_input_paths(materialize(spark.range(3)))
            )
            assert all(path.exists() for path in scoped_paths)
        assert scoped_paths and not any(path.exists() for path in scoped_paths)
        assert all(path.exists() for path in unscoped_paths)


def test_background_tasks_run_concurrently_and_propagate_errors(spark):
    block_continued = Event()

    def wait_then_fail() -> None:
        assert block_continued.wait(30)
        raise ConnectionError("made-up failure")

    with pytest.raises(ConnectionError), side_steps(spark):
        run_in_background(wait_then_fail)
        block_continued.set()
