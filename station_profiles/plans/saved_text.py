"""Jobs over saved text: read layouts back, rebuild profiles from saved
statistics, and export tables in the text layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.operators import stats
from station_profiles.plans.common import seasonal_profiles_from_readings
from station_profiles.plans.seasonal import seasonal_run
from station_profiles.session import new_work_dir
from station_profiles.sources import profile_text, tables, text


def _parsed(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    lines = tables.profile_lines(spark, data_dir, layout)
    if layout == "seasonal":
        return profile_text.parse_seasonal(lines)
    if layout == "annual":
        return profile_text.parse_annual(lines)
    return profile_text.parse_period(lines, "month" if layout == "monthly" else "year")


def saved_line_quarantine(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """``line, reason`` for the malformed saved lines of one layout."""
    return profile_text.malformed(_parsed(spark, data_dir, layout))


def seasonal_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed saved seasonal profile lines with the reason."""
    return saved_line_quarantine(spark, data_dir, "seasonal")


def read_seasonal_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved seasonal profiles as ``station, temperature, humidity`` arrays."""
    return profile_text.well_formed(_parsed(spark, data_dir, "seasonal"), "station", "temperature", "humidity")


def read_annual_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved annual profiles as ``station, temperature, humidity``."""
    return profile_text.well_formed(_parsed(spark, data_dir, "annual"), "station", "temperature", "humidity")


def read_monthly_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved monthly statistics: ``station, month, temperature, humidity``."""
    return profile_text.well_formed(_parsed(spark, data_dir, "monthly"), "station", "month", "temperature", "humidity")


def read_yearly_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved yearly statistics: ``station, year, temperature, humidity``."""
    return profile_text.well_formed(_parsed(spark, data_dir, "yearly"), "station", "year", "temperature", "humidity")


def seasonal_profiles_from_saved_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profiles rebuilt from saved monthly lines; several lines for
    one station and month are averaged; absent months stay holes."""
    monthly = read_monthly_stat_lines(spark, data_dir)
    merged = monthly.groupBy("station", "month").agg(F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"))
    return stats.seasonal_profiles(merged)


def annual_profiles_from_saved_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual profiles rebuilt from saved yearly lines: the plain mean over
    each station's distinct years."""
    yearly = read_yearly_stat_lines(spark, data_dir)
    merged = yearly.groupBy("station", "year").agg(F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"))
    return stats.annual_profiles(merged)


def write_seasonal_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mean profiles with their text line, also written as text."""
    profiles = seasonal_profiles_from_readings(tables.observations(spark, data_dir), "mean")
    out = profiles.withColumn("line", text.seasonal_line(F.col("station"), F.col("temperature"), F.col("humidity")))
    path = new_work_dir(spark, "profile-text")
    out.write.parquet(f"{path}/table")
    saved = spark.read.parquet(f"{path}/table")
    text.write_lines(saved, f"{path}/text")
    return saved


def write_monthly_stats_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means with their ``station,month<TAB>t,h`` line, also written as text."""
    monthly = stats.monthly_stats(tables.observations(spark, data_dir), "mean")
    out = monthly.withColumn("line", text.period_line(F.col("station"), F.col("month"), F.col("temperature"), F.col("humidity")))
    path = new_work_dir(spark, "monthly-text")
    out.write.parquet(f"{path}/table")
    saved = spark.read.parquet(f"{path}/table")
    text.write_lines(saved, f"{path}/text")
    return saved


def write_cluster_members_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final member lists of the seasonal mean job as ``id<TAB>names`` text."""
    run = seasonal_run(spark, data_dir, "mean")
    out = run.members.select("cluster_id", text.members_line(F.col("cluster_id"), F.col("stations")).alias("line"))
    text.write_lines(out, f"{run.out_dir}/members_text")
    return out


def write_centroids_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final (labelling) centroids of the seasonal mean fit as ``id<TAB>profile`` text."""
    run = seasonal_run(spark, data_dir, "mean")
    cents = run.model.centroids_df(spark)
    out = cents.withColumn("line", text.centroid_line(F.col("cluster_id"), F.col("centroid")))
    text.write_lines(out, f"{run.out_dir}/centroids_text")
    return out
