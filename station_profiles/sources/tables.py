"""Typed access to the tables a deployment keeps below one data folder.

Each table is one parquet dataset named ``<name>.parquet``.  Readers select
only the columns a job needs so that Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.session import table_path

READING_COLUMNS = (
    "station", "ts", "temperature", "humidity", "wind_kmh", "feed",
    "batch_id", "ingested_at", "remark",
)
SEED_SETS = ("seasonal_preset", "annual_preset", "seasonal_checkpoint")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings as delivered: station, ts (timestamp_ntz), measures, delivery columns."""
    return read_table(spark, data_dir, "readings")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four columns the profile jobs use."""
    return readings(spark, data_dir).select("station", "ts", "temperature", "humidity")


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the long-term archive's raw files, in the same columns."""
    return read_table(spark, data_dir, "archive_lines")


def profile_lines(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Saved output lines of one layout: seasonal, annual, monthly or yearly."""
    layouts = ("seasonal", "annual", "monthly", "yearly")
    if layout not in layouts:
        raise ValueError(f"unknown layout {layout!r}; use one of {layouts}")
    return read_table(spark, data_dir, "profile_lines").where(F.col("layout") == layout).select("line")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def excluded_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "excluded_stations")


def centroid_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "centroid_seeds")
