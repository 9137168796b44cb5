"""Statistics and profiles.  Readings built here are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from station_profiles.operators import features as feat
from station_profiles.operators import stats
from station_profiles.plans import statistics
from tests.helpers import duck_rows, spark_rows

OBS = "station string, ts timestamp_ntz, temperature double, humidity double"


def obs(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [(s, dt.datetime.fromisoformat(t), a, b) for s, t, a, b in rows], OBS
    )


def one(df, col):
    return [r[col] for r in df.collect()]


def test_drop_missing_keeps_only_complete(spark):
    df = obs(spark, [("A", "2020-01-01 00:00", 10.0, 50.0), ("A", "2020-01-02 00:00", None, 90.0),
                     ("A", "2020-01-03 00:00", 30.0, None)])
    m = stats.monthly_stats(df, "mean").collect()
    assert [(r.temperature, r.humidity) for r in m] == [(10.0, 50.0)]


@pytest.mark.parametrize("method,expected", [("mean", 4.25), ("median", 3.0), ("min", 1.0), ("max", 10.0)])
def test_four_statistics(spark, method, expected):
    rows = [("A", f"2020-03-0{i + 1} 00:00", v, v) for i, v in enumerate([1.0, 2.0, 4.0, 10.0])]
    # Spread over many partitions: the statistic must not depend on the split.
    df = obs(spark, rows).repartition(4)
    r = stats.monthly_stats(df, method).collect()[0]
    assert r.temperature == pytest.approx(expected) and r.humidity == pytest.approx(expected)


def test_measures_aggregate_separately(spark):
    df = obs(spark, [("A", "2020-01-01 00:00", 1.0, 90.0), ("A", "2020-01-02 00:00", 9.0, 10.0)])
    r = stats.monthly_stats(df, "min").collect()[0]
    assert (r.temperature, r.humidity) == (1.0, 10.0)


def test_years_pool_into_one_month(spark):
    df = obs(spark, [("A", "2019-01-05 00:00", 0.0, 0.0), ("A", "2020-01-05 00:00", 10.0, 10.0)])
    rows = stats.monthly_stats(df, "mean").collect()
    assert len(rows) == 1 and rows[0].month == 1 and rows[0].temperature == 5.0


def test_annual_profile_is_mean_of_yearly_means(spark):
    df = obs(spark, [("A", "2019-01-01 00:00", 0.0, 0.0), ("A", "2019-02-01 00:00", 0.0, 0.0),
                     ("A", "2019-03-01 00:00", 0.0, 0.0), ("A", "2020-01-01 00:00", 12.0, 12.0)])
    r = stats.annual_profiles(stats.yearly_stats(df)).collect()[0]
    assert r.temperature == 6.0


def test_nan_propagates_through_mean_and_max_not_min(spark):
    df = obs(spark, [("A", "2020-01-01 00:00", 1.0, 1.0), ("A", "2020-01-02 00:00", float("nan"), 1.0)])
    assert math.isnan(stats.monthly_stats(df, "mean").first().temperature)
    assert math.isnan(stats.monthly_stats(df, "max").first().temperature)
    assert stats.monthly_stats(df, "min").first().temperature == 1.0


def test_hole_stays_in_place(spark):
    df = obs(spark, [("A", "2020-01-01 00:00", 1.0, 1.0), ("A", "2020-03-01 00:00", 3.0, 3.0)])
    p = stats.seasonal_profiles(stats.monthly_stats(df)).first()
    assert p.temperature[:3] == [1.0, None, 3.0]
    assert feat.to_features(stats.seasonal_profiles(stats.monthly_stats(df))).count() == 0
    assert one(feat.left_out_stations(stats.seasonal_profiles(stats.monthly_stats(df))), "reason") == ["hole"]


def test_unknown_method_raises(spark):
    df = obs(spark, [("A", "2020-01-01 00:00", 1.0, 1.0)])
    with pytest.raises(ValueError):
        stats.monthly_stats(df, "avg")


def test_exclusion_is_exact_and_keeps_null(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,), ("a ",)], "station string")
    ex = spark.createDataFrame([("a",), ("a",)], "station string")
    assert sorted(one(feat.exclude_stations(df, ex), "station"), key=repr) == sorted(["A", None, "a "], key=repr)


def test_approx_median_rank_bound(spark, sf001):
    exact = statistics.monthly_median_stats(spark, sf001)
    approx = statistics.approx_monthly_median(spark, sf001)
    # Check the rank condition against the readings themselves.
    r = statistics.complete_readings(spark, sf001).withColumn("month", F.month("ts"))
    a = approx.select("station", "month", F.col("temperature").alias("v"))
    joined = r.join(a, ["station", "month"]).groupBy("station", "month", "v").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("temperature") < F.col("v"), 1)).alias("below"),
        F.count(F.when(F.col("temperature") == F.col("v"), 1)).alias("equal"),
    )
    bad = joined.where(
        ~((F.col("below") + 1 <= F.col("n") / 2 + 0.01 * F.col("n") + 1)
          & (F.col("below") + F.col("equal") >= F.col("n") / 2 - 0.01 * F.col("n") - 1))
    )
    assert bad.count() == 0
    assert approx.count() == exact.count()


ORACLES = [
    ("complete_readings", statistics.COMPLETE_READINGS_SQL, ["readings"]),
    ("readings_with_period", statistics.READINGS_WITH_PERIOD_SQL, ["readings"]),
    ("monthly_mean_stats", statistics.MONTHLY_MEAN_SQL, ["readings"]),
    ("monthly_median_stats", statistics.MONTHLY_MEDIAN_SQL, ["readings"]),
    ("monthly_min_stats", statistics.MONTHLY_MIN_SQL, ["readings"]),
    ("monthly_max_stats", statistics.MONTHLY_MAX_SQL, ["readings"]),
    ("yearly_mean_stats", statistics.YEARLY_MEAN_SQL, ["readings"]),
    ("annual_profiles", statistics.ANNUAL_PROFILES_SQL, ["readings"]),
    ("seasonal_profiles_mean", statistics.SEASONAL_PROFILES_MEAN_SQL, ["readings"]),
    ("seasonal_profiles_median", statistics.SEASONAL_PROFILES_MEDIAN_SQL, ["readings"]),
    ("wide_profiles", statistics.WIDE_PROFILES_SQL, ["readings"]),
    ("feature_vectors", statistics.FEATURE_VECTORS_SQL, ["readings"]),
    ("preset_centroids", statistics.PRESET_CENTROIDS_SQL, ["centroid_seeds"]),
]


@pytest.mark.parametrize("name,sql,tables", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, tables, folder):
    d = f"{data_root}/{folder}"
    df = getattr(statistics, name)(spark, d)
    assert spark_rows(df) == duck_rows(sql, d, tables, df.columns)
