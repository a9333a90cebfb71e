"""Check that physical plans retain the optimisations needed for large tables."""

import re

import pytest

from hazemark.defaults import RUN_TIME
from hazemark.ingest.readings import parse_readings
from hazemark.operators.joins import join_lookup
from hazemark.operators.merge import find_new_rows, upsert_rows, update_matching
from hazemark.plans import feed_merges
from hazemark.reports import queries as reports
from hazemark.reports.insights import headlines, insights
from hazemark.schema import FACTS
from hazemark.session import materialize
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sql import build_sql
from tests.builders import get_executed_plan
from tests.comparison import assert_matches_sql


@pytest.fixture(autouse=True)
def whole_scan_descriptions(settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})


def find_fact_scan(plan: str) -> str:
    return next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_air_quality_measurement" in line
    )


def get_steps_after_fact_scan(plan: str) -> list[str]:
    """Return the plan steps downstream of the fact table scan, nearest first."""
    lines = plan.splitlines()
    return lines[: lines.index(find_fact_scan(plan))][::-1]


def test_warehouse_report_prunes_partitions_and_pushes_down_filters(spark, tiny_folder):
    warehouse = Warehouse.scratch(spark)
    warehouse.import_tables(Dataset(spark, tiny_folder))
    report_df = reports.pm25_trailing_mean(spark, warehouse.folder)
    scan = find_fact_scan(get_executed_plan(report_df))
    assert re.search(
        r"PartitionFilters: \[[^]]*measurement_date#\d+ >= 2024-01-24", scan
    )
    assert (
        "EqualTo(parameter,pm25)" in scan
        and "GreaterThanOrEqual(measurement_timestamp" in scan
    )
    assert_matches_sql(report_df, build_sql("pm25_trailing_mean"), tiny_folder)


def test_report_after_upsert_keeps_pruning_and_avoids_shuffle_join(spark, tiny_folder):
    warehouse = Warehouse.scratch(spark)
    warehouse.import_tables(Dataset(spark, tiny_folder))
    feed_merges.upsert_feed(warehouse, Dataset(spark, tiny_folder).feed)
    plan = get_executed_plan(reports.pm25_trailing_mean(spark, warehouse.folder))
    scan = next(
        line for line in plan.splitlines() if f"{FACTS.name}/write=000001-all" in line
    )
    assert (
        re.search(r"PartitionFilters: \[[^]]*>= 2024-01-24", scan)
        and "EqualTo(parameter,pm25)" in scan
    )
    assert (
        re.search("BroadcastHashJoin .* LeftAnti", plan) and "SortMergeJoin" not in plan
    )


def test_report_on_few_stations_pushes_down_station_filter(spark, tiny_folder):
    assert "In(station_sk" in find_fact_scan(
        get_executed_plan(reports.target_headlines(spark, tiny_folder))
    )


@pytest.mark.parametrize("report", [insights, headlines])
def test_target_join_is_salted_for_skewed_localities(spark, tiny_folder, report):
    dataset = Dataset(spark, tiny_folder)
    plan = get_executed_plan(
        report(
            dataset.targets,
            dataset.facts,
            dataset.stations,
            dataset.localities,
            RUN_TIME,
        )
    )
    assert re.search(r"Join \[country_key[^]]*_salt", plan)


def test_threshold_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, tiny_folder
):
    scan = find_fact_scan(
        get_executed_plan(reports.exceedance_episodes(spark, tiny_folder))
    )
    assert "GreaterThan(value,25.0000)" in scan and "unit:string" not in scan


def test_facts_are_partially_aggregated_before_join_shuffle(
    spark, tiny_folder, without_broadcasts
):
    steps = get_steps_after_fact_scan(
        get_executed_plan(reports.locality_daily_means(spark, tiny_folder))
    )
    assert "partial_sum" in next(
        step for step in steps if "Aggregate" in step or "Exchange" in step
    )


@pytest.mark.parametrize("query", [reports.no2_top_stations, reports.worst_localities])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, tiny_folder, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, tiny_folder))
    )


def test_small_batch_filters_existing_rows_with_semi_join_before_shuffle(
    spark, tiny_folder
):
    dataset = Dataset(spark, tiny_folder)
    steps = get_steps_after_fact_scan(
        get_executed_plan(find_new_rows(dataset.facts, dataset.feed, FACTS.key))
    )
    assert "LeftSemi" in next(
        step for step in steps if "Join" in step or "Exchange" in step
    )


def test_large_key_set_is_not_broadcast_despite_small_compressed_size(spark):
    keys_df = materialize(
        spark.range(3_000_000).selectExpr("id div 1000 as series", "id % 1000 as hour")
    )
    assert (
        keys_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2_000_000
    )
    existing_df = spark.range(10).selectExpr("id as series", "id as hour")
    for merged_df in (
        find_new_rows(existing_df, keys_df, keys_df.columns),
        upsert_rows(existing_df, keys_df, keys_df.columns),
        update_matching(existing_df, keys_df, keys_df.columns, []),
        join_lookup(existing_df, keys_df, keys_df.columns, ["hour"], "left"),
    ):
        assert not re.search(
            r"BroadcastHashJoin \[series",
            merged_df._jdf.queryExecution().executedPlan().toString(),
        )


def test_parsed_readings_are_materialized_to_avoid_reparsing(spark, tiny_folder):
    plan = get_executed_plan(
        parse_readings(Dataset(spark, tiny_folder).measurement_pages).passing
    )
    assert "from_json" not in plan and "Python" not in plan
