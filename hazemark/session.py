"""Spark session configuration, and the shared scratch space that jobs use to truncate lineage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hazemark import filesystem

# Required for correctness: dates and hours are in UTC, and timestamps keep microsecond precision.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Performance tuning only, so values already set on the cluster take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if a later aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings and JSON pages compress 10-20x, so even a small file takes significant processing.
    "spark.sql.files.openCostInBytes": "256k",
    # A task with fewer date partitions than this writes them concurrently, without sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Limit Python worker memory use regardless of row width.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Static settings, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load uses several hundred generated classes, which a stream would otherwise recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

_scratch_scope_folder: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)
_background_step_runner: ContextVar[Callable[[Callable[[], object]], object]] = (
    ContextVar("side_steps", default=call)
)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session that the caller owns."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hazemark").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint folder.

    The path is valid until the enclosing `scratch_scope` exits or, outside a scope, until the application ends.
    """
    return f"{_scratch_scope_folder.get() or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so they do not accumulate in a long-running stream."""
    with filesystem.temporary_folder(spark, _get_scratch_root(spark)) as folder:
        token = _scratch_scope_folder.set(folder)
        try:
            yield
        finally:
            _scratch_scope_folder.reset(token)


@cache
def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazemark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return filesystem.create_temp_folder(spark, checkpoint_dir)


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write `df` to shared scratch space and read it back.

    The result is computed only once, survives executor loss, and has accurate size statistics that
    Spark can use to choose a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _submit_step(
    pool: ThreadPoolExecutor, spark: SparkSession, step: Callable[[], object]
) -> Future:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(step))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [
            future.result()
            for future in [_submit_step(pool, spark, step) for step in steps]
        ]


def run_in_background(step: Callable[[], object]) -> None:
    """Run a write that no later step depends on: asynchronously inside `side_steps`, otherwise synchronously."""
    _background_step_runner.get()(step)


@contextmanager
def side_steps(spark: SparkSession) -> Iterator[None]:
    """Run the block's `run_in_background` steps asynchronously. On exit, wait for them and raise if any failed."""
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:
        token = _background_step_runner.set(
            lambda step: futures.append(_submit_step(pool, spark, step))
        )
        try:
            yield
        finally:
            _background_step_runner.reset(token)
        for future in futures:
            future.result()
