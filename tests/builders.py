"""Builders for small test tables. All places, stations and readings are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemark.defaults import MICROGRAMS_PER_M3
from hazemark.functions.times import as_utc
from hazemark.schema import FACTS, SOURCE_TABLES, STATIONS, STORED_TABLES, Table
from hazemark.sources.dataset import Dataset

UNIT = MICROGRAMS_PER_M3
MONITORED_PARAMETERS = [(1, 2, "pm25", UNIT), (2, 5, "no2", UNIT)]


def at(timestamp: str, **offset: float) -> datetime:
    """Parse an ISO timestamp as UTC and add `offset`, given as `timedelta` keyword arguments."""
    return as_utc(datetime.fromisoformat(timestamp)) + timedelta(**offset)


def make_arrow_table(schema: Table | str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, coercing strings to timestamps and numbers to decimals as the schema requires."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    )

    def coerce(value, data_type: pa.DataType):
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return at(value)
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    records = [
        {
            field.name: coerce(value, field.type)
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_fact(
    station_sk: int,
    timestamp: str | datetime,
    value,
    parameter: str = "pm25",
    unit: str = UNIT,
) -> tuple:
    return station_sk, timestamp, parameter, value, unit


def make_facts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a facts DataFrame from tuples of `make_fact` arguments."""
    return make_df(spark, FACTS, [make_fact(*row) for row in rows])


def station(
    station_sk: int,
    locality_sk: int = 1,
    latitude=None,
    longitude=None,
    name: str | None = None,
) -> tuple:
    return (
        station_sk,
        100 + station_sk,
        name or f"Station {station_sk}",
        None,
        latitude,
        longitude,
        locality_sk,
    )


def make_stations_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a stations DataFrame from tuples of `station` arguments."""
    return make_df(spark, STATIONS, [station(*row) for row in rows])


def make_delivery(
    delivery_id: int, *fact_args, received_at: str = "2024-01-30"
) -> tuple:
    return delivery_id, received_at, *make_fact(*fact_args)


def page(
    requested_id: int | None,
    records: list | str | None,
    fetched_at="2024-01-30",
    number=1,
    error=None,
) -> tuple:
    """Build a raw API page row. A list of `records` is serialized to JSON; a string is used as the body verbatim."""
    body = json.dumps({"results": records}) if isinstance(records, list) else records
    return (
        *(() if requested_id is None else (requested_id,)),
        fetched_at,
        number,
        body,
        error,
    )


def make_reading_record(timestamp: str | None, value) -> dict:
    return {"value": value, "period": {"datetimeFrom": {"utc": timestamp}}}


def make_location_record(
    station_id: int | None, locality: str | None, name: str | None = "Plaza", **fields
) -> dict:
    return {"id": station_id, "name": name, "locality": locality, **fields}


def make_sensor_list(*sensors: tuple) -> list[dict]:
    """Build the records of a station detail page from (sensor id, parameter id) pairs."""
    entries = [
        {"id": sensor_id, "parameter": {"id": parameter_id, "units": UNIT}}
        for sensor_id, parameter_id in sensors
    ]
    return [{"sensors": entries}]


def land(folder: Path | str, table: Table, rows: Iterable[tuple]) -> None:
    """Append `rows` to a plain Parquet table as a new file."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def make_dataset(
    spark: SparkSession, folder: Path, rows_by_table: Mapping[Table, list[tuple]]
) -> Dataset:
    """Write a dataset with all twelve tables to `folder`; tables missing from `rows_by_table` are empty."""
    for table in (*STORED_TABLES, *SOURCE_TABLES):
        land(folder, table, rows_by_table.get(table, []))
    return Dataset(spark, str(folder))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
