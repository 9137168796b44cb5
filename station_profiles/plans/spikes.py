"""Set sensor spikes aside before minimum and maximum jobs, where one false
reading decides a station's whole month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.operators.medians import exact_medians
from station_profiles.session import new_work_dir
from station_profiles.sources import tables

SPIKES_SQL = """
WITH finite AS (SELECT *, month(ts) AS m FROM readings WHERE isfinite(temperature)),
     medians AS (SELECT station, m, median(temperature) AS median FROM finite GROUP BY station, m)
SELECT station, ts, batch_id, temperature, median FROM finite JOIN medians USING (station, m)
WHERE abs(temperature - median) > 30
"""


def split_spikes(readings: DataFrame, out_dir: str, limit: float = 30.0) -> tuple[DataFrame, DataFrame]:
    """Save the readings whose temperature lies more than ``limit`` degrees from
    their station's median of that month of the year to ``out_dir/judged/spike=true``,
    with that median, and all others unchanged to ``out_dir/judged/spike=false``.

    Returns both stores.  Readings without a finite temperature are never
    spikes.  Medians and readings meet in one join, whose rows are written once."""
    spark, month = readings.sparkSession, F.month("ts")
    medians = f"{out_dir}/medians"
    exact_medians(readings.withColumn("month", month), ["station", "month"], "temperature").write.parquet(medians)
    medians = spark.read.parquet(medians).select(F.col("station").alias("name"), "month", "median")
    judged = readings.join(medians, (F.col("station") == F.col("name")) & (month == F.col("month")), "left")
    finite = F.abs("temperature") < float("inf")
    spike = F.coalesce(finite & (F.abs(F.col("temperature") - F.col("median")) > limit), F.lit(False))
    rows = judged.select(*readings.columns, F.when(spike, F.col("median")).alias("median"), spike.alias("spike"))
    rows.write.partitionBy("spike").parquet(f"{out_dir}/judged")
    saved = spark.read.schema(rows.schema).parquet(f"{out_dir}/judged")
    return saved.where("spike").drop("spike"), saved.where("not spike").select(*readings.columns)


def quarantine_temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into spikes and a cleaned store; returns the spikes:
    ``station, ts, batch_id, temperature, median``."""
    spikes, _ = split_spikes(tables.readings(spark, data_dir), new_work_dir(spark, "spikes"))
    return spikes.select("station", "ts", "batch_id", "temperature", "median")
