"""A versioned Parquet table that is never overwritten in place.

Every write goes to a new numbered folder and is committed once Spark adds the `_SUCCESS` marker:

    fact_air_quality_measurement/write=000001-all/measurement_date=2024-01-29/...
    fact_air_quality_measurement/write=000002-dates/measurement_date=2024-01-30/...

An `append` write adds rows. An `all` write replaces the table, a `dates` write replaces the date partitions
it contains, and a `keys` write replaces individual rows by key. As a result, a failed job cannot corrupt the
table, a merge can read the table it replaces, and DataFrames read earlier stay valid. Concurrent writers
are not supported.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    date_sub,
    expr,
    lit,
    spark_partition_id,
)

from hazemark import filesystem
from hazemark.functions.times import utc_date
from hazemark.operators import merge
from hazemark.operators.joins import fits_broadcast
from hazemark.schema import Table, to_ddl
from hazemark.session import materialize

# Compaction threshold: compact a date partition or unpartitioned table that spans more folders than this.
SCATTERED = 8

_LISTED_DATES = 1_000


def collect_distinct_dates(df: DataFrame, time_column: str) -> list[str] | None:
    """Collect the distinct UTC dates of a date or timestamp column. Return None (all dates) if there are too many.

    Dates are ISO strings, as in folder names, because a bad timestamp can fall outside Python's date range.
    """
    day = (
        col(time_column)
        if dict(df.dtypes)[time_column] == "date"
        else utc_date(time_column)
    )
    dates_df = (
        df.select(day.alias("day"))
        .dropna()
        .distinct()
        .orderBy("day")
        .limit(_LISTED_DATES + 1)
    )
    dates = [row.day for row in dates_df.selectExpr("string(day)").collect()]
    return dates if len(dates) <= _LISTED_DATES else None


def filter_by_dates(
    df: DataFrame, table: Table, dates: Collection[str] | None
) -> DataFrame:
    """Filter a table to `dates`, allowing both partition pruning and predicate pushdown on unpartitioned files."""
    if dates is None:
        return df
    day = (
        col(table.date_column)
        if table.date_column in df.columns
        else utc_date(table.dated_by)
    )
    lower_bound = date_sub(array_min(lit(list(dates)).cast("array<date>")), 1)
    return df.filter(day.isin(list(dates)) & (col(table.dated_by) > lower_bound))


class StoredTable:
    """A `table` stored under the folder `root`.

    Until the first write, reads fall back to `origin`, which is never modified. The first write then
    stores the whole table. This provides a copy-on-write working copy without writing the rows twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        origin: DataFrame | None = None,
    ):
        self.spark = spark
        self.table = table
        self.folder = f"{root}/{table.name}"
        self._origin = origin
        self._types = table.types | (
            {table.date_column: "date"} if table.dated_by else {}
        )
        self._listing: list[str] = []
        # Committed writes are immutable, so their date partitions are listed once and cached.
        self._dates_by_write: dict[str, list[str]] = {}

    def is_written(self) -> bool:
        return bool(self._live_writes())

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ISO `dates`. Partitioned tables include their date column."""
        writes = self._live_writes()
        if not writes and self._origin is not None:
            return self._origin_rows(dates)
        parts = self._current_parts(writes, dates)
        base_df = self._scan([part for part in parts if not _is_keyed_part(part)]).drop(
            "write"
        )
        if keyed_parts := list(filter(_is_keyed_part, parts)):
            updates_df = merge.last_row_per_key(
                self._scan(keyed_parts),
                self.table.key,
                [expr("int(split_part(write, '-', 1))")],
            )
            return merge.upsert_rows(base_df, updates_df.drop("write"), self.table.key)
        return base_df

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could share a key with `df`, i.e. those in the same date partitions."""
        return self.read(self._dates_of(df))

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table with `df`."""
        self._write(df, "all")

    def append(self, df: DataFrame) -> None:
        if self._origin is not None and not self.is_written():
            self.replace(self.read().unionByName(self._conform(df)))
        else:
            self._write(df, "append")

    def append_as_read(self, df: DataFrame) -> None:
        """Append `df`, skipping the shuffle if each task has few dates. `df` should be cheap to read twice."""
        df = self._conform(df)
        if (self._origin is None or self.is_written()) and self._has_few_dates_per_task(
            df
        ):
            self._save(df, "append")
        else:
            self.append(df)

    def append_absent(self, df: DataFrame) -> DataFrame:
        """Idempotently append and return the rows whose key is not yet stored. `df` must have one row per key."""
        if self._origin is not None or self.is_written():
            df = merge.find_new_rows(self.read_alongside(df), df, self.table.key)
        self.append(df)
        return df

    def upsert(self, df: DataFrame) -> None:
        """Idempotently upsert `df`, which must have one row per key.

        Unchanged rows are not rewritten, and new rows are appended.
        """
        df, key = self._conform(df), self.table.key
        if not self.is_written():
            self._write_first(df)
            return
        value_columns = [column for column in self.table.columns if column not in key]
        affected_df = merge.get_affected_rows(
            self.read_alongside(df), df, key, value_columns
        )
        changes_df = materialize(
            affected_df.filter("changed").select(*df.columns, "action"), "changes"
        )
        actions = {
            row.action for row in changes_df.select("action").distinct().collect()
        }
        if merge.UPDATED in actions:
            self._revise(
                materialize(
                    changes_df.filter(col("action") == merge.UPDATED).drop("action"),
                    "revised",
                )
            )
        if merge.INSERTED in actions:
            self.append(changes_df.filter(col("action") == merge.INSERTED))

    def tidy(self) -> None:
        """Compact each date partition, or an unpartitioned table, that spans more than `SCATTERED` writes."""
        self._gather(lambda writes: len(writes) > SCATTERED)

    def compact(self) -> None:
        """Compact all current rows into a single write that supersedes all earlier writes."""
        self.replace(self.read())

    def plain_folders(self) -> list[str]:
        """Return the subfolders of `folder` that contain each current row exactly once, for plain Parquet readers.

        These readers cannot merge `keys` writes, so the affected partitions are compacted first.
        """
        if not self.is_written():
            self.compact()
        self._gather(lambda writes: any(map(_is_keyed_part, writes)))
        writes = self._live_writes()
        if not self.table.dated_by:
            return writes
        return [
            self._date_folder(write, day)
            for day, date_writes in self._holders(writes).items()
            for write in date_writes
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders that no longer contain current rows. The table's owner decides when to delete them."""
        writes = self._live_writes()
        current_parts = set(self._current_parts(writes, None))
        partly_current_writes = {
            part.split("/")[0] for part in current_parts
        } - current_parts
        candidate_writes = {
            write
            for write in self._started_writes()
            if writes and _parse_write_number(write) <= _parse_write_number(writes[-1])
        }
        date_folders = {
            self._date_folder(write, day)
            for write in partly_current_writes
            for day in self._dates_by_write[write]
        }
        return [
            f"{self.folder}/{part}"
            for part in sorted(
                (candidate_writes - partly_current_writes | date_folders)
                - current_parts
            )
        ]

    def _write_first(self, df: DataFrame) -> None:
        """Write the initial version of the table: `df` upserted into the origin, if there is one."""
        if self._origin is None:
            self.replace(df)
        elif self._has_few_dates_per_task(origin_df := self.read()):
            self._save(
                merge.upsert_rows(origin_df, df, self.table.key, self._by_date), "all"
            )
        else:
            self.replace(merge.upsert_rows(origin_df, df, self.table.key))

    def _revise(self, updates_df: DataFrame) -> None:
        """Write updates for merge-on-read, or rewrite their date partitions if the updated keys cannot be broadcast."""
        key = self.table.key
        prior_updates_df = self._scan(
            list(filter(_is_keyed_part, self._current_parts(self._live_writes(), None)))
        )
        if not self.table.dated_by or fits_broadcast(
            updates_df.select(*key).union(prior_updates_df.select(*key))
        ):
            self._write(updates_df, "keys")
        else:
            dates = self._dates_of(updates_df)
            self._write(
                merge.upsert_rows(self.read(dates), updates_df, key),
                "all" if dates is None else "dates",
            )

    def _gather(self, needs_compaction: Callable[[list[str]], bool]) -> None:
        """Compact each date partition, or an unpartitioned table, whose writes satisfy `needs_compaction`."""
        writes = self._live_writes()
        if not self.table.dated_by and needs_compaction(writes):
            self.compact()
        elif dates := [
            day
            for day, date_writes in self._holders(writes).items()
            if needs_compaction(date_writes)
        ]:
            self._write(self.read(dates), "dates")

    def _dates_of(self, df: DataFrame) -> list[str] | None:
        return (
            collect_distinct_dates(df, self.table.dated_by)
            if self.table.dated_by
            else None
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        table = self.table
        df = df.selectExpr(
            *[
                f"cast({column} as {data_type}) as {column}"
                for column, data_type in table.types.items()
            ]
        )
        if table.dated_by and table.date_column not in table.types:
            return df.withColumn(table.date_column, utc_date(table.dated_by))
        return df

    def _origin_rows(self, dates: Collection[str] | None) -> DataFrame:
        has_all_columns = set(self._types) <= set(self._origin.columns)
        df = (
            self._origin.select(*self._types)
            if has_all_columns
            else self._conform(self._origin)
        )
        return filter_by_dates(df, self.table, dates)

    def _scan(self, parts: list[str]) -> DataFrame:
        """Read the given folders, including a `write` column that identifies each row's write."""
        types = self._types | {"write": "string"}
        if not parts:
            null_columns = [
                f"cast(null as {data_type}) as {column}"
                for column, data_type in types.items()
            ]
            return self.spark.sql(f"select {', '.join(null_columns)} where false")
        reader = self.spark.read.schema(to_ddl(types)).option("basePath", self.folder)
        return reader.parquet(
            *[filesystem.escape_glob(f"{self.folder}/{part}") for part in parts]
        ).select(*types)

    def _has_few_dates_per_task(self, df: DataFrame) -> bool:
        """Check whether each task can keep one file open per date, so `df` can be written without a shuffle or sort.

        With more dates per task, it is better to repartition by date to avoid writing many small files.
        """
        if not self.table.dated_by:
            return False
        max_open_files = int(
            self.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        task_dates = df.select(
            spark_partition_id().alias("task"), self.table.date_column
        ).distinct()
        return (
            task_dates.groupBy("task")
            .count()
            .filter(col("count") >= max_open_files)
            .isEmpty()
        )

    def _by_date(self, df: DataFrame) -> DataFrame:
        """Rebalance by date to split skewed dates across tasks, and sort so that scans can skip row groups."""
        date_column = self.table.date_column
        sort_columns = self.table.sorted_by or self.table.key
        return (
            df.hint("rebalance", date_column).sortWithinPartitions(
                date_column, *sort_columns
            )
            if self.table.dated_by
            else df
        )

    def _write(self, df: DataFrame, kind: str) -> None:
        self._save(self._by_date(self._conform(df)), kind)

    def _save(self, df: DataFrame, kind: str) -> None:
        write_number = (
            max(map(_parse_write_number, self._started_writes()), default=0) + 1
        )
        writer = (
            df.write.partitionBy(self.table.date_column)
            if self.table.dated_by
            else df.write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.folder}/write={write_number:06d}-{kind}")

    def _started_writes(self) -> list[str]:
        self._listing = filesystem.list_matching_names(
            self.spark, self.folder, "write=*", self._listing
        )
        return sorted(self._listing, key=_parse_write_number)

    def _live_writes(self) -> list[str]:
        """Return committed writes from the latest `all` write onwards, oldest first. Earlier writes are not opened."""
        live_writes = []
        for write in reversed(self._started_writes()):
            if write not in self._dates_by_write:
                if not filesystem.exists(self.spark, f"{self.folder}/{write}/_SUCCESS"):
                    continue
                partition_names = (
                    filesystem.list_matching_names(
                        self.spark, f"{self.folder}/{write}", "*=*"
                    )
                    if self.table.dated_by
                    else []
                )
                self._dates_by_write[write] = [
                    name.partition("=")[2] for name in partition_names
                ]
            live_writes.append(write)
            if write.endswith("-all"):
                break
        return live_writes[::-1]

    def _date_folder(self, write: str, day: str) -> str:
        return f"{write}/{self.table.date_column}={day}"

    def _holders(self, writes: list[str]) -> dict[str, list[str]]:
        """Map each date to the writes that contain its current rows."""
        writes_by_date: dict[str, list[str]] = {}
        for write in writes:
            for day in self._dates_by_write[write]:
                writes_by_date[day] = (
                    [write]
                    if write.endswith("-dates")
                    else [*writes_by_date.get(day, []), write]
                )
        return writes_by_date

    def _current_parts(
        self, writes: list[str], dates: Collection[str] | None
    ) -> list[str]:
        """Return the folders with current rows: whole writes, or date partitions if only part of a write applies."""
        if not self.table.dated_by:
            return writes
        writes_by_date, parts = self._holders(writes), []
        requested_dates = writes_by_date.keys() if dates is None else set(dates)
        for write in writes:
            write_dates = self._dates_by_write[write]
            current_dates = [
                day
                for day in write_dates
                if day in requested_dates and write in writes_by_date[day]
            ]
            parts += (
                [write]
                if current_dates and current_dates == write_dates
                else [self._date_folder(write, day) for day in current_dates]
            )
        return parts


def _is_keyed_part(part: str) -> bool:
    return part.partition("/")[0].endswith("-keys")


def _parse_write_number(write: str) -> int:
    return int(write.removeprefix("write=").partition("-")[0])
