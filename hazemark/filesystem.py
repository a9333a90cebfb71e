"""Directory operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_matching_names(
    spark: SparkSession, folder: str, pattern: str, cached_names: Sequence[str] = ()
) -> list[str]:
    """Return the sorted names in `folder` that match the glob `pattern`.

    Names are fetched from the JVM one at a time, so `cached_names` from a previous call is reused
    if the listing has only been appended to.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path) or []

    def get_name(index: int) -> str:
        return matches[index].getPath().getName()

    unchanged = (
        cached_names
        if 0 < len(cached_names) <= len(matches)
        and get_name(len(cached_names) - 1) == cached_names[-1]
        else ()
    )
    return [*unchanged, *map(get_name, range(len(unchanged), len(matches)))]


def _make_folder(spark: SparkSession, parent: str):
    path = f"{parent.rstrip('/')}/hazemark-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent`. Only that folder is deleted on application exit."""
    path, fs, hadoop_path = _make_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent`. Only that folder is deleted on context exit."""
    path, fs, hadoop_path = _make_folder(spark, parent)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
