"""Fetch a DataFrame of API requests on the executors and write the raw pages to the landing zone.

Each request is one row: the requested id (if its page table has one), a `path` and a map of `parameters`.
Pages are written before anything reads them, so task retries and repeated actions never write
duplicate pages.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from itertools import islice
from time import sleep

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, format_string, lit, sequence

from hazemark.defaults import PAGE_SIZE
from hazemark.functions.times import as_utc, format_instant
from hazemark.operators.joins import join_lookup
from hazemark.schema import SENSOR_PAGES, Table
from hazemark.session import materialize
from hazemark.sources.dataset import Dataset
from hazemark.sources.http import SourceError, Transport

_FETCH_RESULT_SCHEMA = (
    "requested_id bigint, page int, body string, error string, is_last boolean"
)
_PAGES_PER_BATCH = 100

# Each wave of a long fetch prefetches this multiple of the number of pages fetched so far.
_PREFETCH_GROWTH_FACTOR = 3


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry, concurrency and rate limit settings.

    `connections` is the number of concurrent fetch tasks and defaults to one per core. Each task
    sleeps for `pause_s` after a page to keep the combined request rate within the limit. A task handles
    up to `pages_per_task` consecutive pages of a fetch; longer fetches are split across tasks.
    """

    timeout_s: float = 30
    attempts: int = 5
    first_wait_s: float = 1
    connections: int | None = None
    pause_s: float = 0
    pages_per_task: int = 200


def _build_requests(
    df: DataFrame, requested_id: Column | str, path: Column, **parameters: Column
) -> DataFrame:
    map_args = [arg for name, value in parameters.items() for arg in (lit(name), value)]
    return df.select(
        requested_id, path, create_map(*map_args).cast("map<string, string>")
    ).toDF("requested_id", "path", "parameters")


def build_country_requests(spark: SparkSession) -> DataFrame:
    """Build the single request that lists all countries."""
    return _build_requests(spark.range(1), "id", lit("/v3/countries"))


def build_location_requests(countries: DataFrame) -> DataFrame:
    """Build a request for the stations of each distinct `country_id`."""
    country_ids = countries.select("country_id").dropna().distinct()
    return _build_requests(
        country_ids,
        "country_id",
        lit("/v3/locations"),
        countries_id=col("country_id").cast("string"),
    )


def build_sensor_requests(stations: DataFrame) -> DataFrame:
    """Build a request for the sensor list of each distinct `station_id`."""
    station_ids = stations.select("station_id").distinct()
    return _build_requests(
        station_ids, "station_id", format_string("/v3/locations/%d", "station_id")
    )


def build_measurement_requests(ranges: DataFrame) -> DataFrame:
    """Build a request per `sensor_id` from its earliest `range_start` to its latest `range_end`, skipping empty ranges."""
    merged_ranges = ranges.groupBy("sensor_id").agg(
        F.min("range_start").alias("start"), F.max("range_end").alias("end")
    )
    return _build_requests(
        merged_ranges.where(col("start") <= col("end")),
        "sensor_id",
        format_string("/v3/sensors/%d/measurements", "sensor_id"),
        datetime_from=format_instant("start"),
        datetime_to=format_instant("end"),
    )


@dataclass(frozen=True)
class Fetcher:
    """Sends requests through `transport` and appends the responses to the page tables in `landing`."""

    transport: Transport
    landing: Dataset
    policy: FetchPolicy = FetchPolicy()

    def land(self, requests: DataFrame, table: Table, fetched_at: datetime) -> None:
        """Append all pages of each request to `table`. A request that exhausts its retries produces an error page.

        Each fetch is written to a single file, so readers never see a partial fetch. `fetched_at` must not
        already exist in the table.
        """
        pages = self._fetch(requests, paged=table is not SENSOR_PAGES)
        timestamped_pages = pages.withColumn("fetched_at", lit(as_utc(fetched_at)))
        columns = [
            name if name in timestamped_pages.columns else f"requested_id as {name}"
            for name in table.columns
        ]
        writer = timestamped_pages.selectExpr(*columns).write.option(
            "maxRecordsPerFile", 0
        )
        writer.mode("append").parquet(self.landing.plain_path(table))

    def _fetch(self, requests: DataFrame, paged: bool) -> DataFrame:
        """Paginate each request up to the first page that is not full.

        The page count is not known in advance. Fetches longer than `pages_per_task` continue in waves of
        increasing parallelism. A span that starts past the last page stops after one request, which is discarded.
        """
        requests = materialize(requests, "requests")
        span_size = self.policy.pages_per_task
        waves = [self._fetch_spans(requests.withColumn("first_page", lit(1)), paged)]
        pages_covered = span_size
        while True:
            requests = requests.join(
                waves[-1].where("is_last"), "requested_id", "left_anti"
            )
            if requests.isEmpty():
                break
            first_pages = sequence(
                lit(pages_covered + 1),
                lit(pages_covered * (1 + _PREFETCH_GROWTH_FACTOR)),
                lit(span_size),
            )
            waves.append(
                self._fetch_spans(
                    requests.withColumn("first_page", explode(first_pages)), paged
                )
            )
            pages_covered *= 1 + _PREFETCH_GROWTH_FACTOR
        return reduce(
            DataFrame.unionByName, map(_drop_overfetched_pages, waves[1:]), waves[0]
        ).repartition("requested_id")

    def _fetch_spans(self, spans: DataFrame, paged: bool) -> DataFrame:
        num_partitions = (
            self.policy.connections
            or spans.sparkSession.sparkContext.defaultParallelism
        )
        # Range partition so each task requests adjacent ids in order, which is fastest for a source sorted by id.
        sort_columns = ["requested_id", "first_page"]
        partitioned_spans = spans.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        fetch_fn = partial(
            _fetch_partition, transport=self.transport, policy=self.policy, paged=paged
        )
        return materialize(
            partitioned_spans.mapInPandas(fetch_fn, _FETCH_RESULT_SCHEMA), "pages"
        )


def _drop_overfetched_pages(wave: DataFrame) -> DataFrame:
    last_pages = (
        wave.where("is_last")
        .groupBy("requested_id")
        .agg(F.min("page").alias("last_page"))
    )
    joined_df = join_lookup(
        wave, materialize(last_pages, "last-pages"), ["requested_id"], ["page"], "left"
    )
    return joined_df.where("last_page is null or page <= last_page").drop("last_page")


def _fetch_partition(
    batches: Iterator[pd.DataFrame],
    transport: Transport,
    policy: FetchPolicy,
    paged: bool,
) -> Iterator[pd.DataFrame]:
    def fetch_pages(span) -> Iterator[tuple]:
        for page in range(span.first_page, span.first_page + policy.pages_per_task):
            pagination_params = (
                {"page": str(page), "limit": str(PAGE_SIZE)} if paged else {}
            )
            body, error = request_with_retries(
                transport, span.path, dict(span.parameters) | pagination_params, policy
            )
            is_last = not paged or _count_records(body) != PAGE_SIZE
            yield span.requested_id, page, body, error, is_last
            sleep(policy.pause_s)
            if is_last:
                return

    pages = (
        page
        for batch in batches
        for span in batch.itertuples()
        for page in fetch_pages(span)
    )
    while page_batch := list(islice(pages, _PAGES_PER_BATCH)):
        yield pd.DataFrame(
            page_batch, columns=["requested_id", "page", "body", "error", "is_last"]
        )


def request_with_retries(
    transport: Transport, path: str, parameters: dict[str, str], policy: FetchPolicy
) -> tuple[str | None, str | None]:
    """Send a request with exponential backoff. Return `(body, None)`, or `(None, last_error)` if all attempts fail."""
    last_error = None
    for attempt in range(policy.attempts):
        if attempt:
            sleep(policy.first_wait_s * 2 ** (attempt - 1))
        try:
            return transport.get(path, parameters, policy.timeout_s), None
        except SourceError as exc:
            last_error = str(exc)
    return None, last_error


def _count_records(body: str | None) -> int:
    try:
        results = json.loads(body)["results"]
    except (TypeError, ValueError, KeyError):
        return 0
    return len(results) if isinstance(results, list) else 0
