"""Keeping one current version per station and time, and incremental
seasonal profiles.

The latest version of a reading is the maximum of a struct ordered by
``ingested_at, batch_id, temperature, humidity`` (then the remaining
columns): nulls sort lowest and NaN above every number, as Spark orders
doubles.  Taking a maximum is associative, commutative and idempotent, so
merging deliveries batch by batch, in any order or all at once gives the
same store, and the aggregation combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_profiles.operators.readings import is_complete

KEY = ("station", "ts")
ORDER = ("ingested_at", "batch_id", "temperature", "humidity", "wind_kmh", "feed")
STORE_COLUMNS = ("station", "ts", "temperature", "humidity", "wind_kmh", "feed", "batch_id", "ingested_at")


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """One row per (station, ts): the latest delivered version."""
    best = F.max(F.struct(*[F.col(c) for c in ORDER])).alias("_v")
    return deliveries.groupBy(*KEY).agg(best).select(
        *KEY, *[F.col(f"_v.{c}").alias(c) for c in ORDER]
    ).select(*STORE_COLUMNS)


def monthly_sums(readings: DataFrame) -> DataFrame:
    """``station, month, temperature_sum, humidity_sum, n`` over complete
    readings: the running state of incremental monthly means."""
    rows = readings.where(is_complete()).withColumn("month", F.month("ts").cast("int"))
    return rows.groupBy("station", "month").agg(
        F.sum("temperature").alias("temperature_sum"),
        F.sum("humidity").alias("humidity_sum"),
        F.count(F.lit(1)).alias("n"),
    )


def combine_sums(sums: DataFrame) -> DataFrame:
    """Add up partial sums of the same station and month."""
    return sums.groupBy("station", "month").agg(
        F.sum("temperature_sum").alias("temperature_sum"),
        F.sum("humidity_sum").alias("humidity_sum"),
        F.sum("n").alias("n"),
    )
