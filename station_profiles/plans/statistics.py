"""Per-station statistics and profiles straight from the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.operators import features as feat
from station_profiles.operators import kmeans as km
from station_profiles.operators import readings as rd
from station_profiles.operators import stats
from station_profiles.plans.common import K, annual_profiles_from_readings, seasonal_profiles_from_readings, seasonal_vectors
from station_profiles.sources import tables


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with both measures present (NaN kept): station, ts, temperature, humidity."""
    return rd.drop_missing(tables.observations(spark, data_dir))


def readings_with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its month of year and calendar year."""
    out = rd.with_period(tables.observations(spark, data_dir), "both")
    return out.select("station", "ts", "month", "year", "temperature", "humidity")


def monthly_mean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means per station, all years pooled."""
    return stats.monthly_stats(tables.observations(spark, data_dir), "mean")


def monthly_median_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly medians per station, all years pooled."""
    return stats.monthly_stats(tables.observations(spark, data_dir), "median")


def monthly_min_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly minima per station, all years pooled."""
    return stats.monthly_stats(tables.observations(spark, data_dir), "min")


def monthly_max_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly maxima per station, all years pooled."""
    return stats.monthly_stats(tables.observations(spark, data_dir), "max")


def yearly_mean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means per station."""
    return stats.yearly_stats(tables.observations(spark, data_dir), "mean")


def annual_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of each station's yearly means."""
    return annual_profiles_from_readings(tables.observations(spark, data_dir))


def seasonal_profiles_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two 12-slot arrays of monthly means per station; holes null."""
    return seasonal_profiles_from_readings(tables.observations(spark, data_dir), "mean")


def seasonal_profiles_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two 12-slot arrays of exact monthly medians per station; holes null."""
    return seasonal_profiles_from_readings(tables.observations(spark, data_dir), "median")


def wide_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean profiles as 24 named columns, jan_temperature .. dec_humidity."""
    return feat.widen_profiles(seasonal_profiles_mean(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``station, features``: unscaled 24-value vectors without holes or
    non-finite values.  The stations left out, with the reason, are saved
    beside the vectors in a fresh folder below the checkpoint folder."""
    from station_profiles.session import new_work_dir

    out = new_work_dir(spark, "feature-vectors")
    tagged = feat.with_features(seasonal_profiles_mean(spark, data_dir))
    tagged.write.parquet(f"{out}/tagged")
    saved = spark.read.parquet(f"{out}/tagged")
    saved.where(F.col("problem").isNotNull()).select("station", F.col("problem").alias("reason")).write.parquet(f"{out}/left_out")
    return saved.where(F.col("problem").isNull()).select("station", "features")


def feature_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """``station, reason``: stations left out of the vectors and why."""
    return feat.left_out_stations(seasonal_profiles_mean(spark, data_dir))


def preset_centroids(spark: SparkSession, data_dir: str, seed_set: str = "seasonal_preset") -> DataFrame:
    """One named set of starting centroids: ``cluster_id, centroid``."""
    return km.preset_centroids(tables.centroid_seeds(spark, data_dir), seed_set)


def sample_centroids(spark: SparkSession, data_dir: str, k: int = K, seed: int = 0) -> DataFrame:
    """k stations drawn with ``seed``: ``cluster_id, station, centroid``."""
    return km.sample_centroids(seasonal_vectors(spark, data_dir, "mean"), k, seed)


def approx_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly medians within a bounded rank error, for very large groups."""
    return stats.approx_monthly_median(tables.observations(spark, data_dir))


# Reference SQL (DuckDB) for the statistics above, over views named like the tables.
COMPLETE_READINGS_SQL = """
SELECT station, ts, temperature, humidity FROM readings
WHERE temperature IS NOT NULL AND humidity IS NOT NULL
"""

READINGS_WITH_PERIOD_SQL = """
SELECT station, ts, CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
       temperature, humidity
FROM readings
"""


def monthly_stat_sql(agg: str, source: str = "readings") -> str:
    """Monthly statistic per station over complete readings (DuckDB)."""
    return f"""
SELECT station, CAST(month(ts) AS INTEGER) AS month,
       {agg}(temperature) AS temperature, {agg}(humidity) AS humidity
FROM {source}
WHERE temperature IS NOT NULL AND humidity IS NOT NULL
GROUP BY station, month(ts)
"""


MONTHLY_MEAN_SQL = monthly_stat_sql("avg")
MONTHLY_MEDIAN_SQL = monthly_stat_sql("median")
MONTHLY_MIN_SQL = monthly_stat_sql("min")
MONTHLY_MAX_SQL = monthly_stat_sql("max")

YEARLY_MEAN_SQL = """
SELECT station, CAST(year(ts) AS INTEGER) AS year,
       avg(temperature) AS temperature, avg(humidity) AS humidity
FROM readings
WHERE temperature IS NOT NULL AND humidity IS NOT NULL
GROUP BY station, year(ts)
"""

ANNUAL_PROFILES_SQL = f"""
SELECT station, avg(temperature) AS temperature, avg(humidity) AS humidity
FROM ({YEARLY_MEAN_SQL}) GROUP BY station
"""


def seasonal_profile_sql(agg: str) -> str:
    return f"""
WITH m AS ({monthly_stat_sql(agg)})
SELECT station,
       [{", ".join(f"max(temperature) FILTER (WHERE month = {i})" for i in range(1, 13))}] AS temperature,
       [{", ".join(f"max(humidity) FILTER (WHERE month = {i})" for i in range(1, 13))}] AS humidity
FROM m GROUP BY station
"""


SEASONAL_PROFILES_MEAN_SQL = seasonal_profile_sql("avg")
SEASONAL_PROFILES_MEDIAN_SQL = seasonal_profile_sql("median")

_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
WIDE_PROFILES_SQL = f"""
WITH m AS ({MONTHLY_MEAN_SQL})
SELECT station,
  {", ".join(f"max(temperature) FILTER (WHERE month = {i + 1}) AS {n}_temperature" for i, n in enumerate(_MONTHS))},
  {", ".join(f"max(humidity) FILTER (WHERE month = {i + 1}) AS {n}_humidity" for i, n in enumerate(_MONTHS))}
FROM m GROUP BY station
"""

FEATURE_VECTORS_SQL = f"""
WITH p AS ({SEASONAL_PROFILES_MEAN_SQL})
SELECT station, list_concat(temperature, humidity) AS features FROM p
WHERE list_count(list_concat(temperature, humidity)) = 24
  AND NOT list_bool_or(list_transform(list_concat(temperature, humidity), lambda x: isnan(x) OR isinf(x)))
"""

PRESET_CENTROIDS_SQL = """
SELECT DISTINCT cluster_id, centroid FROM centroid_seeds WHERE seed_set = 'seasonal_preset'
"""

FEATURE_PROBLEMS_SQL = f"""
WITH p AS ({SEASONAL_PROFILES_MEAN_SQL}), v AS (SELECT station, list_concat(temperature, humidity) AS f FROM p)
SELECT station, CASE WHEN list_count(f) < 24 THEN 'hole' ELSE 'non_finite' END AS reason FROM v
WHERE list_count(f) < 24 OR list_bool_or(list_transform(f, lambda x: isnan(x) OR isinf(x)))
"""
