"""Publish warehouse tables as views in the Spark catalog so they can be queried by name."""

from pyspark.sql import DataFrame, SparkSession

from hazemark.filesystem import escape_glob
from hazemark.schema import FACTS, STATIONS, STORED_TABLES, VALUE_SUM_TYPE
from hazemark.sources.dataset import Warehouse


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_views(warehouse: Warehouse, database: str) -> None:
    """Create or replace a view of each of the six tables in the catalog's `database`.

    Each view references the folders that contain the current rows, so consumers do not need this
    library. A view is a snapshot of its table and only changes when it is republished.
    """
    spark = warehouse.spark
    location = f"{warehouse.folder}/catalog".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"create database if not exists {_quoted(database)} location '{location}'"
    )
    for table in STORED_TABLES:
        stored_table = warehouse.table(table)
        if folders := stored_table.plain_folders():
            path_glob = _quoted(
                f"{escape_glob(stored_table.folder)}/{{{','.join(folders)}}}"
            )
            query = f"select {', '.join(table.columns)} from parquet.{path_glob}"
        else:
            null_columns = [
                f"cast(null as {data_type}) as {column}"
                for column, data_type in table.types.items()
            ]
            query = f"select {', '.join(null_columns)} where false"
        spark.sql(f"create or replace view {_quoted(database)}.{table.name} as {query}")


def published_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Summarise the published readings by locality, pollutant and unit. Unknown stations have a null locality."""
    return spark.sql(f"""
        select locality_sk, parameter, unit, count(*) as station_count, sum(readings) as reading_count,
               cast(sum(total) as {VALUE_SUM_TYPE}) as value_sum,
               min(earliest) as first_timestamp, max(latest) as last_timestamp
        from (
            select station_sk, parameter, unit, count(*) as readings, sum(value) as total,
                   min(measurement_timestamp) as earliest, max(measurement_timestamp) as latest
            from {_quoted(database)}.{FACTS.name}
            group by all
        )
        left join {_quoted(database)}.{STATIONS.name} using (station_sk)
        group by all
        """)
