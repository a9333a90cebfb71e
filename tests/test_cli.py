from pathlib import Path

import pytest

from hazemark import cli, schema
from hazemark.catalogue import discover_queries
from hazemark.sources.dataset import Warehouse
from hazemark.streaming import views
from tests.builders import (
    at,
    make_dataset,
    make_delivery,
    make_fact,
    collect_sorted_rows,
    station,
)


def test_imports_merges_into_and_queries_existing_tables(spark, tmp_path, capsys):
    rows_by_table = {
        schema.LOCALITIES: [(1, "Newport", "AV", "Avalon")],
        schema.STATIONS: [station(1)],
        schema.FACTS: [make_fact(1, "2020-05-01", 10), make_fact(1, "2020-05-02", 99)],
        schema.FEED: [
            make_delivery(1, 1, "2020-05-02", 21),
            make_delivery(2, 404, "2020-05-02", 60),
        ],
    }
    source_dir = make_dataset(spark, tmp_path, rows_by_table).folder
    warehouse_dir = f"{tmp_path}/new"
    state_dir = f"{tmp_path}/state"
    path_args = ["--warehouse", warehouse_dir, "--landing", source_dir]

    cli.main(["init", "--warehouse", warehouse_dir, "--copy-from", source_dir], spark)
    cli.main(["merge", *path_args], spark)
    cli.main(["stream", "archive", *path_args, "--state", state_dir], spark)
    cli.main(
        [
            "stream",
            "spells",
            *path_args,
            "--state",
            f"{tmp_path}/high",
            "--output",
            f"{tmp_path}/spells",
        ],
        spark,
    )
    cli.main(
        ["share", "--warehouse", warehouse_dir, "--database", "from_the_command_line"],
        spark,
    )
    cli.main(["compact", "--warehouse", warehouse_dir], spark)
    cli.main(
        [
            "query",
            "pm25_trailing_mean",
            "--folder",
            warehouse_dir,
            "--run-time",
            "2020-05-08",
        ],
        spark,
    )

    stdout = capsys.readouterr().out
    assert (
        f"{warehouse_dir}/fact_air_quality_measurement/write=000002-keys\n" in stdout
        and "|15.50" in stdout
    )
    assert collect_sorted_rows(
        Warehouse(spark, warehouse_dir).parameters, "parameter_name"
    ) == [("no2",), ("pm25",)]
    assert Warehouse(spark, state_dir).read(views.ARCHIVE).count() == 2
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/spells"), "spell_end", "peak_value"
    ) == [(at("2020-05-02"), 60)]
    assert collect_sorted_rows(
        spark.table(f"from_the_command_line.{schema.FACTS.name}"), "value"
    ) == [(10,), (21,)]


def test_load_rejects_uninitialized_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="init"):
        cli.main(
            ["load", "--warehouse", f"{tmp_path}/typo", "--landing", str(tmp_path)],
            spark,
        )


def test_all_named_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"`{name}`" not in query_docs] == []
