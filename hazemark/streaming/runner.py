"""Shared streaming utilities: file sources, job state storage, and a journal of accepted rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hazemark import filesystem
from hazemark.operators.joins import join_lookup
from hazemark.schema import Table
from hazemark.session import scratch_scope
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sources.stored import SCATTERED, StoredTable


def read_stream(
    landing: Dataset, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files of `table` using its declared schema."""
    reader = landing.spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can match either a single file or a directory.
    return reader.parquet(
        f"{filesystem.escape_glob(landing.folder)}/{{{table.name}.parquet}}"
    )


@dataclass(frozen=True)
class Job:
    """Checkpoint location, state tables and trigger settings for a streaming job.

    Without an `interval` such as "5 minutes", the job processes all available data and stops. Restarting
    with the same `state` resumes from the checkpoint. Tables are compacted every `tidy_every` batches,
    which keeps the number of folders read per batch small however long the job runs.
    """

    state: Warehouse
    interval: str | None = None
    tidy_every: int = 2 * SCATTERED

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], None],
        also_writes: Sequence[Warehouse] = (),
        numbered: bool = False,
    ) -> StreamingQuery:
        """Run `process_batch` on every micro-batch. It must be idempotent, as Spark replays interrupted batches.

        If `numbered`, add a `batch_number` column that increases with each batch and is stable across replays.
        """

        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.state.spark):
                process_batch(
                    batch_df.withColumn("batch_number", lit(batch_id).cast("bigint"))
                    if numbered
                    else batch_df
                )
                if (batch_id + 1) % self.tidy_every == 0:
                    for warehouse in (self.state, *also_writes):
                        warehouse.tidy()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_and_compact).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.state.folder}/checkpoint"
        ).start()


def append_to_journal(
    journal: StoredTable,
    batch_df: DataFrame,
    group_keys: Sequence[str],
    scan_dates: DataFrame | None = None,
) -> DataFrame:
    """Append a materialized batch to a date-partitioned journal and return all rows of the affected groups.

    Only partitions for the dates in `scan_dates` (default: `batch_df`) are read. A replayed batch is
    appended twice, which is safe because duplicate rows do not change any caller's result.
    """
    if not journal.is_written():
        journal.append(batch_df)
        return batch_df
    existing = journal.read_alongside(batch_df if scan_dates is None else scan_dates)
    journal.append(batch_df)
    affected = join_lookup(
        existing,
        batch_df.select(*group_keys).distinct(),
        group_keys,
        journal.table.key,
        "left_semi",
    )
    return affected.select(batch_df.columns).unionByName(batch_df)
