"""Schemas of the source tables and the six warehouse tables."""

from dataclasses import dataclass


def to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{column} {data_type}" for column, data_type in types.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and primary key.

    A table with `dated_by` is partitioned by the UTC date of that column; the partition column is named
    `date_column`. Rows clustered by date are sorted on write by `sorted_by`, falling back to the key.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    dated_by: str | None = None
    date_column: str = "measurement_date"
    sorted_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return to_ddl(self.types)


VALUE_TYPE = "decimal(10,4)"
VALUE_SUM_TYPE = "decimal(28,4)"
SERIES_KEY = ("station_sk", "parameter")

# Maximum string length per warehouse column, in Unicode code points.
MAX_LENGTH = {
    "country_code": 20,
    "country_name": 150,
    "locality_name": 300,
    "station_name": 300,
    "provider_name": 200,
    "parameter": 50,
    "parameter_name": 50,
    "unit": 50,
}

# Inclusive bounds for numeric columns, and the only nullable warehouse columns.
BOUNDS = {"latitude": (-90, 90), "longitude": (-180, 180)}
NULLABLE_COLUMNS = ("provider_name", "latitude", "longitude", "last_updated_at")

COUNTRIES = Table(
    "config_country",
    {
        "country_sk": "bigint",
        "country_id": "bigint",
        "country_code": "string",
        "country_name": "string",
    },
    key=("country_sk",),
)
PARAMETERS = Table(
    "config_parameter_to_monitor",
    {
        "parameter_sk": "bigint",
        "parameter_id": "bigint",
        "parameter_name": "string",
        "unit": "string",
    },
    key=("parameter_sk",),
)
LOCALITIES = Table(
    "dim_locality",
    {
        "locality_sk": "bigint",
        "locality_name": "string",
        "country_code": "string",
        "country_name": "string",
    },
    key=("locality_sk",),
)
STATIONS = Table(
    "dim_station",
    {
        "station_sk": "bigint",
        "station_id": "bigint",
        "station_name": "string",
        "provider_name": "string",
        "latitude": "double",
        "longitude": "double",
        "locality_sk": "bigint",
    },
    key=("station_sk",),
)
FACTS = Table(
    "fact_air_quality_measurement",
    {
        "station_sk": "bigint",
        "measurement_timestamp": "timestamp",
        "parameter": "string",
        "value": VALUE_TYPE,
        "unit": "string",
    },
    key=(*SERIES_KEY, "measurement_timestamp"),
    dated_by="measurement_timestamp",
    sorted_by=("parameter", "station_sk", "measurement_timestamp"),
)
WATERMARKS = Table(
    "ctrl_parameter_high_watermark",
    {"station_sk": "bigint", "parameter_sk": "bigint", "last_updated_at": "timestamp"},
    key=("station_sk", "parameter_sk"),
)
STORED_TABLES = (COUNTRIES, PARAMETERS, LOCALITIES, STATIONS, FACTS, WATERMARKS)

# Natural keys that uniquely identify a row, in addition to its surrogate key.
BUSINESS_KEYS = {
    COUNTRIES: [("country_id",), ("country_code",)],
    PARAMETERS: [("parameter_id",), ("parameter_name",)],
    LOCALITIES: [("locality_name", "country_code")],
    STATIONS: [("station_id",)],
}

TARGETS = Table(
    "load_targets",
    {"target_id": "bigint", "country": "string", "locality": "string"},
    key=("target_id",),
)
FEED = Table(
    "measurement_feed",
    {"delivery_id": "bigint", "received_at": "timestamp", **FACTS.types},
    key=("delivery_id",),
)


def _define_page_table(name: str, *id_columns: str) -> Table:
    """Define a table of raw API responses, one row per page. A fetch is all pages sharing an id and `fetched_at`."""
    types = {
        "fetched_at": "timestamp",
        "page": "int",
        "body": "string",
        "error": "string",
    }
    return Table(
        name,
        dict.fromkeys(id_columns, "bigint") | types,
        (*id_columns, "fetched_at", "page"),
    )


COUNTRY_PAGES = _define_page_table("country_pages")
LOCATION_PAGES = _define_page_table("location_pages", "country_id")
SENSOR_PAGES = _define_page_table("sensor_pages", "station_id")
MEASUREMENT_PAGES = _define_page_table("measurement_pages", "sensor_id")
PAGE_TABLES = (COUNTRY_PAGES, LOCATION_PAGES, SENSOR_PAGES, MEASUREMENT_PAGES)

SOURCE_TABLES = (TARGETS, FEED, *PAGE_TABLES)
