"""Check that each named query with a SQL equivalent returns the same columns, types and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hazemark.catalogue import discover_queries
from hazemark.sql import has_sql, build_sql
from tests.builders import make_dataset
from tests.comparison import assert_matches_sql
from tests.messy_world import generate_messy_tables

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, tmp_path_factory):
    """Run the selected comparisons concurrently, since one query on so few rows cannot use all cores.

    Automatic broadcast joins are disabled for the messy tables to simulate a large cluster, where lookups are too big to broadcast.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = {
        "sample": (spark, sample_folder),
        "messy": (
            no_broadcast_session,
            make_dataset(
                spark, tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=2)
            ).folder,
        ),
    }

    def compare_with_sql(name: str, tables: str) -> None:
        session, folder = inputs[tables]
        row_count = assert_matches_sql(
            QUERIES[name](session, folder), build_sql(name), folder
        )
        assert row_count or tables == "messy", "Two empty results prove nothing"

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_queries_tested_on_handwritten_rows_lack_reference_sql():
    assert {name for name in QUERIES if not has_sql(name)} == {
        "approx_active_stations",
        "approx_percentiles",
        "check_table_constraints",
        "exceedance_risk",
        "pm25_next_day_forecast",
        "sensor_fault_scores",
        "station_profile_clusters",
    }
