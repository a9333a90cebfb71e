"""Named queries that read a folder's tables or round-trip them through a new warehouse."""

from collections.abc import Mapping
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazemark.defaults import MICROGRAMS_PER_M3
from hazemark.operators import merge
from hazemark.operators.joins import join_lookup
from hazemark.schema import LOCALITIES, STATIONS
from hazemark.session import materialize
from hazemark.sources.dataset import Dataset, Warehouse

FEED_CRITERIA = {
    "all": {},
    "no2_standard": {"parameter": "no2", "unit": MICROGRAMS_PER_M3},
    "pm25_no_unit": {"parameter": "pm25", "unit": None},
}


def select_where(
    spark: SparkSession,
    folder: str,
    criteria: Mapping[str, Mapping[str, object]] = FEED_CRITERIA,
) -> DataFrame:
    """Return the feed rows that match each named set of criteria, using null-safe equality."""
    feed = Dataset(spark, folder).feed
    filtered_dfs = [
        merge.select_where(feed, filters).select(lit(name).alias("criteria"), "*")
        for name, filters in criteria.items()
    ]
    return reduce(DataFrame.unionByName, filtered_dfs)


def write_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six stored tables to a new warehouse and return its inventory by table and date."""
    warehouse = Warehouse.scratch(spark)
    warehouse.import_tables(Dataset(spark, folder))
    return warehouse.inventory()
