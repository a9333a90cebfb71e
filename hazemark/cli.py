"""The command line: `python -m hazemark COMMAND ...`, or the same through spark-submit."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from hazemark.catalogue import discover_queries
from hazemark.defaults import MICROGRAMS_PER_M3, Parameter
from hazemark.plans import (
    acquisition,
    feed_merges,
    intake,
    measurements,
    outcomes,
    quarantine,
    runs,
)
from hazemark.schema import FEED, MEASUREMENT_PAGES, PARAMETERS, STORED_TABLES, TARGETS
from hazemark.session import build_session
from hazemark.sources.database import Database
from hazemark.sources.dataset import Dataset, RecentLanding, Warehouse
from hazemark.sources.fetch import Fetcher, FetchPolicy
from hazemark.sources.http import HttpTransport, SourceError
from hazemark.sources.sql_views import publish_views
from hazemark.streaming import loads, monitors, views
from hazemark.streaming.runner import Job, read_stream

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100

_FEED_JOBS = {
    "upsert": loads.upsert_feed,
    "archive": lambda feed, tables, job: views.archive_feed(feed, job),
    "hourly-means": lambda feed, tables, job: views.maintain_hourly_means(
        feed, tables.stations, job
    ),
    "sliding-means": lambda feed, tables, job: views.maintain_sliding_means(feed, job),
    "spells": lambda feed, tables, job: views.track_high_hours(feed, job),
    "pairs": lambda feed, tables, job: views.pair_pollutants(feed, job),
    "alerts": lambda feed, tables, job: monitors.emit_alerts(
        feed, tables.stations, tables.localities, job
    ),
    "series-state": lambda feed, tables, job: monitors.track_series(feed, job),
}
# What each job has found so far. The two that load the warehouse have no result of their own.
_JOB_RESULT_READERS = {
    "archive": lambda job: job.state.read(views.ARCHIVE),
    "hourly-means": lambda job: job.state.read(views.HOURLY_MEANS),
    "sliding-means": lambda job: job.state.read(views.SLIDING_MEANS),
    "spells": lambda job: views.spells(job.state.read(views.HIGH_HOURS)),
    "pairs": lambda job: job.state.read(views.POLLUTANT_PAIRS),
    "alerts": monitors.read_alerts,
    "series-state": monitors.read_series_state,
}
_LOAD_AUDIT_TABLES = (
    *quarantine.TABLES,
    intake.PARSED_READINGS,
    intake.PARSED_FETCHES,
    outcomes.RUN_OUTCOMES,
)


def _build_targets(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.targets:
        return spark.read.schema(TARGETS.ddl).parquet(arguments.targets)
    places = posexplode(lit(arguments.place)).alias("target_id", "place")
    return (
        spark.range(1, numPartitions=1)
        .select(places)
        .selectExpr(
            "target_id + 1L as target_id", "place[0] as country", "place[1] as locality"
        )
    )


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse.table(PARAMETERS).is_written():
        raise SystemExit(
            f"{arguments.warehouse} is no warehouse; create it with the init command"
        )
    return warehouse


def _open_warehouse_and_landing(
    spark: SparkSession, arguments: Arguments
) -> tuple[Warehouse, Dataset]:
    warehouse = _open_warehouse(spark, arguments)
    if arguments.fetched_since:
        return warehouse, RecentLanding(
            spark, arguments.landing, arguments.fetched_since
        )
    return warehouse, Dataset(spark, arguments.landing)


def init(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create the warehouse tables, empty or from a folder of tables, and monitor the default pollutants."""
    origin = Dataset(spark, arguments.copy_from) if arguments.copy_from else None
    warehouse = Warehouse(spark, arguments.warehouse, origin)
    runs.initialise(warehouse)
    return warehouse.inventory()


def _build_fetcher(landing: Dataset, arguments: Arguments) -> Fetcher:
    transport = HttpTransport(arguments.source_url, os.environ.get("HAZEMARK_API_KEY"))
    policy = FetchPolicy(
        attempts=arguments.attempts,
        connections=arguments.connections,
        pause_s=arguments.pause,
    )
    return Fetcher(transport, landing, policy)


def update(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Fetch, load and report on the targets, and record how each station fared. The key is HAZEMARK_API_KEY."""
    warehouse, landing = _open_warehouse_and_landing(spark, arguments)
    fetcher = _build_fetcher(landing, arguments)
    targets = _build_targets(spark, arguments)
    return runs.fetch_load_report(
        fetcher, warehouse, targets, arguments.run_time
    ).reports


def fetch(spark: SparkSession, arguments: Arguments) -> None:
    """Only land the pages that the targets need. The key is read from HAZEMARK_API_KEY."""
    warehouse, landing = _open_warehouse_and_landing(spark, arguments)
    acquisition.fetch_targets(
        _build_fetcher(landing, arguments),
        warehouse,
        _build_targets(spark, arguments),
        arguments.run_time,
    )


def run(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load the targets from landed pages and report on them."""
    return runs.full_run(
        *_open_warehouse_and_landing(spark, arguments),
        _build_targets(spark, arguments),
        arguments.run_time,
    )


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Load the new readings of every stored station from landed pages."""
    runs.incremental_load(
        *_open_warehouse_and_landing(spark, arguments), arguments.run_time
    )


def backfill(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load all landed readings whatever the watermarks say, and list the facts that change."""
    return measurements.backfill_readings(
        *_open_warehouse_and_landing(spark, arguments), arguments.run_time
    )


def monitor(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Start monitoring one more pollutant and load its first week."""
    parameter = Parameter(arguments.id, arguments.name, arguments.unit)
    return runs.start_monitoring(
        *_open_warehouse_and_landing(spark, arguments), parameter, arguments.run_time
    )


def merge(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert the landed feed of flat readings into the facts."""
    warehouse, landing = _open_warehouse_and_landing(spark, arguments)
    feed_merges.upsert_feed(warehouse, landing.feed)


def report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Give the three reports for the targets from stored tables."""
    return runs.report(
        Dataset(spark, arguments.warehouse),
        _build_targets(spark, arguments),
        arguments.run_time,
    )


def stream(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    """Run a streaming job on what has landed and give its result, or keep it running with an interval."""
    warehouse, landing = _open_warehouse_and_landing(spark, arguments)
    job = Job(Warehouse(spark, arguments.state), arguments.interval)
    if arguments.job == "pages":
        pages = read_stream(landing, MEASUREMENT_PAGES, arguments.files_per_batch)
        running = loads.load_pages(pages, warehouse, landing, arguments.run_time, job)
    else:
        running = _FEED_JOBS[arguments.job](
            read_stream(landing, FEED, arguments.files_per_batch), warehouse, job
        )
    running.awaitTermination()
    return peek(spark, arguments) if arguments.job in _JOB_RESULT_READERS else None


def peek(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Give what a streaming job has found so far. The job may be running."""
    return _JOB_RESULT_READERS[arguments.job](Job(Warehouse(spark, arguments.state)))


def share(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the current rows of the six tables as views in Spark's catalog, for plain SQL."""
    publish_views(_open_warehouse(spark, arguments), arguments.database)


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert the warehouse tables into a database, as HAZEMARK_DB_USER with HAZEMARK_DB_PASSWORD."""
    variables = {"user": "HAZEMARK_DB_USER", "password": "HAZEMARK_DB_PASSWORD"}
    login = {
        name: os.environ[variable]
        for name, variable in variables.items()
        if variable in os.environ
    }
    Database(spark, arguments.jdbc_url, login).publish(
        Dataset(spark, arguments.warehouse)
    )


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite each table and load record as a whole, and print the folders that are no longer needed."""
    for stored in map(
        Warehouse(spark, arguments.warehouse).table,
        (*STORED_TABLES, *_LOAD_AUDIT_TABLES),
    ):
        if stored.is_written():
            stored.compact()
            print(*stored.superseded_folders(), sep="\n")


def query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a named query on a folder of tables, which it leaves unchanged."""
    function = discover_queries()[arguments.name]
    timed = (
        {"run_time": arguments.run_time}
        if "run_time" in inspect.signature(function).parameters
        else {}
    )
    return function(spark, arguments.folder, **timed)


def _build_parser() -> argparse.ArgumentParser:
    common, warehouse, landing, recent, targets, source = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="ISO 8601; default: now",
    )
    common.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    common.add_argument(
        "--verbose",
        action="store_true",
        help="log how much each step of a load took in",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    landing.add_argument(
        "--landing", required=True, help="folder of the landed pages and the feed"
    )
    recent.add_argument(
        "--fetched-since",
        type=datetime.fromisoformat,
        help="skip readings fetched before this time",
    )
    either = targets.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--place",
        nargs=2,
        action="append",
        metavar=("COUNTRY", "LOCALITY"),
        help="may be repeated",
    )
    either.add_argument(
        "--targets", help="Parquet with target_id, country and locality"
    )
    source.add_argument(
        "--source-url", required=True, help="base address of the paged source"
    )
    source.add_argument(
        "--attempts", type=int, default=FetchPolicy.attempts, help="tries per request"
    )
    source.add_argument(
        "--connections", type=int, help="requests at a time; default: one per core"
    )
    source.add_argument(
        "--pause",
        type=float,
        default=0,
        help="seconds that a connection rests after each page",
    )

    parser = argparse.ArgumentParser(
        prog="hazemark", description="Load and analyse air-quality readings with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        summary = command.__doc__
        added = commands.add_parser(
            command.__name__,
            parents=[*options, common],
            help=summary,
            description=summary,
        )
        added.set_defaults(command=command, fetched_since=None)
        return added

    add(init, warehouse).add_argument(
        "--copy-from", help="folder of tables to start from"
    )
    add(update, warehouse, landing, targets, source)
    add(fetch, warehouse, landing, targets, source)
    add(run, warehouse, landing, recent, targets)
    add(load, warehouse, landing, recent)
    add(backfill, warehouse, landing, recent)
    monitoring = add(monitor, warehouse, landing)
    monitoring.add_argument("id", type=int, help="the source's id of the pollutant")
    monitoring.add_argument("name")
    monitoring.add_argument("--unit", default=MICROGRAMS_PER_M3)
    add(merge, warehouse, landing)
    add(report, warehouse, targets)
    streaming = add(stream, warehouse, landing)
    streaming.add_argument("job", choices=["pages", *_FEED_JOBS])
    streaming.add_argument(
        "--state",
        required=True,
        help="this job's own folder for its checkpoint and results",
    )
    streaming.add_argument(
        "--interval", help='such as "5 minutes"; default: stop when all is read'
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="landed files per micro-batch; default: all"
    )
    peeking = add(peek)
    peeking.add_argument("job", choices=list(_JOB_RESULT_READERS))
    peeking.add_argument("--state", required=True, help="the job's own folder")
    add(share, warehouse).add_argument(
        "--database", default="hazemark", help="default: %(default)s"
    )
    add(publish, warehouse).add_argument("--jdbc-url", required=True)
    add(compact, warehouse)
    querying = add(query)
    querying.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    querying.add_argument("--folder", required=True)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    if arguments.verbose:
        logging.getLogger("hazemark").setLevel(logging.INFO)
    try:
        result = arguments.command(spark or build_session(), arguments)
    except SourceError as refusal:
        raise SystemExit(str(refusal)) from None
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
