"""From profiles to clustering input: feature vectors, wide tables, exclusions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_NAMES = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _vector(profiles: DataFrame, measures: tuple[str, ...]) -> Column:
    cols = []
    for m in measures:
        dtype = dict(profiles.dtypes)[m]
        cols.append(F.col(m) if dtype.startswith("array") else F.array(F.col(m)))
    return F.concat(*cols) if len(cols) > 1 else cols[0]


def vector_problem(features: Column) -> Column:
    """Why a vector cannot be clustered: ``hole`` (a null slot),
    ``non_finite`` (NaN or infinite slot) or null when it is usable."""
    has_null = F.exists(features, lambda x: x.isNull())
    non_finite = F.exists(features, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        F.when(features.isNull(), F.lit("hole"))
        .when(has_null, F.lit("hole"))
        .when(non_finite, F.lit("non_finite"))
    )


def with_features(profiles: DataFrame, measures: tuple[str, ...] = ("temperature", "humidity"), key: str = "station") -> DataFrame:
    """``key, features, problem``: the unscaled vector (12 temperatures then 12
    humidities for seasonal profiles, or the annual pair) and why it is not
    usable, if it is not."""
    vec = _vector(profiles, measures)
    return profiles.select(F.col(key), vec.alias("features")).withColumn("problem", vector_problem(F.col("features")))


def to_features(profiles: DataFrame, measures: tuple[str, ...] = ("temperature", "humidity"), key: str = "station") -> DataFrame:
    """``station, features`` for stations whose vector has no hole and no
    non-finite value; the others are left out (see ``left_out_stations``)."""
    return with_features(profiles, measures, key).where(F.col("problem").isNull()).drop("problem")


def left_out_stations(profiles: DataFrame, measures: tuple[str, ...] = ("temperature", "humidity"), key: str = "station") -> DataFrame:
    """``station, reason``: stations dropped from clustering and why."""
    return (
        with_features(profiles, measures, key)
        .where(F.col("problem").isNotNull())
        .select(F.col(key), F.col("problem").alias("reason"))
    )


def widen_profiles(profiles: DataFrame, measures: tuple[str, ...] = ("temperature", "humidity")) -> DataFrame:
    """One named column per month and measure: ``jan_temperature`` ...
    ``dec_humidity``; holes stay null."""
    cols = [F.col("station")]
    for m in measures:
        for i, name in enumerate(MONTH_NAMES):
            cols.append(F.get(F.col(m), i).alias(f"{name}_{m}"))
    return profiles.select(*cols)


def exclude_stations(df: DataFrame, excluded: DataFrame | list[str], key: str = "station") -> DataFrame:
    """Remove rows whose key equals an excluded name byte for byte.

    A null key is kept (it equals no name).  A list of names becomes a left
    anti join as well, so the list may be of any size; a repeated name acts
    once.
    """
    if isinstance(excluded, (list, tuple, set)):
        spark = df.sparkSession
        excluded = spark.createDataFrame([(n,) for n in excluded], "station string")
    names = excluded.select(F.col("station").alias("_excluded")).where(F.col("_excluded").isNotNull()).distinct()
    return df.join(names, df[key] == names["_excluded"], "left_anti")
