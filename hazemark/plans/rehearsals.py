"""Dry runs against a source, using a scratch copy of a folder's tables to preview what is fetched and stored.

The caller supplies the source as a `transport`, such as `HttpTransport(address, key)`.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from hazemark.defaults import RUN_TIME
from hazemark.plans import acquisition, runs
from hazemark.plans.outcomes import RUN_OUTCOMES, compute_run_totals
from hazemark.schema import VALUE_SUM_TYPE
from hazemark.session import new_scratch_path
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sources.fetch import Fetcher, FetchPolicy
from hazemark.sources.http import SourceError, Transport

log = logging.getLogger(__name__)


def _create_scratch_landing(spark: SparkSession) -> Dataset:
    return Dataset(spark, new_scratch_path(spark, "landing"))


def fetch_live_pages(
    spark: SparkSession,
    folder: str,
    transport: Transport,
    policy: FetchPolicy = FetchPolicy(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fetch and land the pages for all targets, and return one row per fetch."""
    data = Dataset(spark, folder)
    fetcher = Fetcher(transport, _create_scratch_landing(spark), policy)
    return acquisition.landed_fetches(
        acquisition.fetch_targets(fetcher, data, data.targets, run_time)
    )


def fetch_load_report(
    spark: SparkSession,
    folder: str,
    transport: Transport,
    policy: FetchPolicy = FetchPolicy(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fetch, load and report on all targets, and return one outcome row per target and station."""
    data = Dataset(spark, folder)
    fetcher = Fetcher(transport, _create_scratch_landing(spark), policy)
    return runs.fetch_load_report(
        fetcher, Warehouse.copy_of(data), data.targets, run_time
    ).outcomes


def repeated_attempts(
    spark: SparkSession,
    folder: str,
    transports: Sequence[Transport],
    policy: FetchPolicy = FetchPolicy(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Attempt the same run once per transport, sharing one warehouse and landing folder.

    Returns one row per attempt, with its run totals and the resulting warehouse state.
    """
    data = Dataset(spark, folder)
    landing = _create_scratch_landing(spark)
    warehouse = Warehouse.copy_of(data)

    def run_attempt(attempt: int, transport: Transport) -> DataFrame:
        previous_watermarks = warehouse.watermarks
        try:
            run = runs.fetch_load_report(
                Fetcher(transport, landing, policy), warehouse, data.targets, run_time
            )
            totals = compute_run_totals(run.outcomes)
        except SourceError as error:
            log.warning("Attempt %d failed. %s", attempt, error)
            totals = compute_run_totals(
                warehouse.table(RUN_OUTCOMES).read([])
            ).withColumn("run_status", lit("failed"))
        advanced = warehouse.watermarks.dropna().join(
            previous_watermarks, previous_watermarks.columns, "left_anti"
        )
        fact_totals = struct(
            count("*").alias("fact_count"),
            F.sum("value").cast(VALUE_SUM_TYPE).alias("value_sum"),
        )
        return totals.select(
            lit(attempt).alias("attempt"),
            "*",
            advanced.agg(count("*")).scalar().alias("watermarks_advanced"),
            warehouse.facts.agg(fact_totals).scalar().alias("facts"),
        )

    results = [
        run_attempt(attempt, transport)
        for attempt, transport in enumerate(transports, 1)
    ]
    return reduce(DataFrame.unionByName, results).select("*", "facts.*").drop("facts")
