"""Named spatial queries over a folder's station locations and pollution levels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemark.defaults import RUN_TIME
from hazemark.sources.dataset import Dataset
from hazemark.spatial import maps, neighbours, sites


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's three nearest neighbours within 10 km, for cross-checking or as fallbacks."""
    return neighbours.nearest_stations(Dataset(spark, folder).stations)


def colocated_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations into sites by single linkage within 200 m, to find locations counted more than once."""
    return sites.colocated_sites(Dataset(spark, folder).stations)


def pm25_surface(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Interpolate the last week's PM2.5 onto a map grid from the stations near each cell."""
    dataset = Dataset(spark, folder)
    return maps.interpolate_surface(dataset.facts, dataset.stations, run_time)


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's connected regions of grid cells with a PM2.5 exceedance."""
    dataset = Dataset(spark, folder)
    return maps.hotspot_regions(dataset.facts, dataset.stations)
