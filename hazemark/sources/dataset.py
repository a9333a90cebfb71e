"""Folder-based table access: a read-only `Dataset` and the writable `Warehouse` used by loads."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hazemark import filesystem, schema
from hazemark.functions.times import as_utc
from hazemark.schema import Table
from hazemark.session import run_concurrently, configure, new_scratch_path
from hazemark.sources.stored import StoredTable


def _table_property(table: Table) -> property:
    return property(
        lambda dataset: dataset.read(table), doc=f"The current rows of {table.name}."
    )


class Dataset:
    """The tables in `folder`, read with their declared schemas.

    A table is either plain Parquet at `<name>.parquet` or a `StoredTable` at `<name>`, so the same
    queries run on exported files and on a warehouse.
    """

    # Loads skip readings fetched before this time.
    fetched_since: datetime | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def plain_path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        path = self.plain_path(table)
        if filesystem.exists(self.spark, path):
            return self.spark.read.schema(table.ddl).parquet(
                filesystem.escape_glob(path)
            )
        stored_table = StoredTable(self.spark, self.folder, table)
        if not stored_table.is_written():
            raise FileNotFoundError(f"{self.folder} has no table {table.name}")
        return stored_table.read()

    targets = _table_property(schema.TARGETS)
    feed = _table_property(schema.FEED)
    country_pages = _table_property(schema.COUNTRY_PAGES)
    location_pages = _table_property(schema.LOCATION_PAGES)
    sensor_pages = _table_property(schema.SENSOR_PAGES)
    measurement_pages = _table_property(schema.MEASUREMENT_PAGES)
    countries = _table_property(schema.COUNTRIES)
    parameters = _table_property(schema.PARAMETERS)
    localities = _table_property(schema.LOCALITIES)
    stations = _table_property(schema.STATIONS)
    facts = _table_property(schema.FACTS)
    watermarks = _table_property(schema.WATERMARKS)


class RecentLanding(Dataset):
    """A landing folder for incremental loads: readings fetched before `start` are not reloaded.

    Older failed fetches are still taken into account, so a watermark they block does not advance.
    """

    def __init__(self, spark: SparkSession, folder: str, start: datetime):
        super().__init__(spark, folder)
        self.fetched_since = as_utc(start)


class SingleRunLanding(Dataset):
    """A landing folder filtered to one run's pages. Each file has one fetch time, so scans skip other runs' files."""

    def __init__(self, spark: SparkSession, folder: str, fetched_at: datetime):
        super().__init__(spark, folder)
        self.fetched_at = as_utc(fetched_at)

    def read(self, table: Table) -> DataFrame:
        df = super().read(table)
        return (
            df.filter(col("fetched_at") == self.fetched_at)
            if table in schema.PAGE_TABLES
            else df
        )


class Warehouse(Dataset):
    """A folder of `StoredTable`s. A table that was never written falls back to `origin`, or is empty."""

    def __init__(self, spark: SparkSession, folder: str, origin: Dataset | None = None):
        super().__init__(spark, folder)
        self.origin = origin
        self._opened: dict[str, StoredTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def copy_of(cls, origin: Dataset) -> "Warehouse":
        """Create a scratch copy of the stored tables in `origin`, so a job can run without modifying them."""
        return cls(origin.spark, new_scratch_path(origin.spark, "warehouse"), origin)

    def table(self, table: Table) -> StoredTable:
        if table.name not in self._opened:
            use_origin = self.origin is not None and table in schema.STORED_TABLES
            origin = self.origin.read(table) if use_origin else None
            self._opened[table.name] = StoredTable(
                self.spark, self.folder, table, origin
            )
        return self._opened[table.name]

    def tidy(self) -> None:
        """Compact small files in every table opened through this instance."""
        for stored_table in list(self._opened.values()):
            stored_table.tidy()

    def read(self, table: Table) -> DataFrame:
        return self.table(table).read()

    def create_tables(self) -> None:
        """Create any of the six warehouse tables that do not exist yet."""
        missing_tables = [
            table
            for table in map(self.table, schema.STORED_TABLES)
            if not table.is_written()
        ]
        if missing_tables:
            run_concurrently(
                self.spark,
                *[partial(table.replace, table.read()) for table in missing_tables],
            )

    def import_tables(self, source: Dataset) -> None:
        """Overwrite the six warehouse tables with those from `source`."""
        steps = [
            partial(self.table(table).replace, source.read(table))
            for table in schema.STORED_TABLES
        ]
        run_concurrently(self.spark, *steps)

    def inventory(self) -> DataFrame:
        """Return row counts for the six warehouse tables. Facts get one row per date, with the sum of their values."""
        row_count = count("*").alias("row_count")
        daily_fact_totals = self.facts.groupBy("measurement_date").agg(
            row_count, F.sum("value").cast(schema.VALUE_SUM_TYPE).alias("value_sum")
        )
        counts = [
            (
                daily_fact_totals
                if table is schema.FACTS
                else self.read(table).agg(row_count)
            ).withColumn("table_name", lit(table.name))
            for table in schema.STORED_TABLES
        ]
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), counts
        )
        return combined.select(
            "table_name", "measurement_date", "row_count", "value_sum"
        )
