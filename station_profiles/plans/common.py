"""Steps shared by many jobs: building profiles and vectors from readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.operators import features as feat
from station_profiles.operators import stats
from station_profiles.sources import tables

K = 4
TOL = 0.001
MAX_ITER = 100


def seasonal_profiles_from_readings(obs: DataFrame, method: str = "mean") -> DataFrame:
    return stats.seasonal_profiles(stats.monthly_stats(obs, method))


def annual_profiles_from_readings(obs: DataFrame) -> DataFrame:
    return stats.annual_profiles(stats.yearly_stats(obs, "mean"))


def seasonal_vectors(spark: SparkSession, data_dir: str, method: str = "mean") -> DataFrame:
    """``station, features``: 24-value vectors of eligible stations."""
    return feat.to_features(seasonal_profiles_from_readings(tables.observations(spark, data_dir), method))


def annual_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.to_features(annual_profiles_from_readings(tables.observations(spark, data_dir)))


def with_centroid(assignments: DataFrame, centroids: list[list[float]], name: str = "centroid") -> DataFrame:
    """Attach each row's labelling centroid, looked up from the k literals."""
    from station_profiles.functions.vectors import centroids_literal

    return assignments.withColumn(name, F.element_at(centroids_literal(centroids), F.col("cluster_id") + 1))
