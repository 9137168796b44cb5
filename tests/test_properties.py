"""Properties that must hold whatever the input: results do not depend on
partitioning or row order, statistics are ordered, and every eligible
station lands in exactly one cluster.  Readings are generated, made up for
the tests."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from station_profiles.operators import features as feat
from station_profiles.operators import kmeans as km
from station_profiles.operators import stats
from tests.helpers import spark_rows

OBS = "station string, ts timestamp_ntz, temperature double, humidity double"

value = st.one_of(st.none(), st.floats(-60, 60, allow_nan=False), st.just(float("nan")))
reading = st.tuples(
    st.sampled_from(["A", "a", "B ", "Ç"]),
    st.datetimes(min_value=dt.datetime(2015, 1, 1), max_value=dt.datetime(2024, 12, 31)).map(lambda t: t.replace(second=0, microsecond=0)),
    value,
    value,
)


@settings(max_examples=15, deadline=None)
@given(st.lists(reading, min_size=1, max_size=60), st.integers(1, 7))
def test_statistics_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, OBS)
    shuffled = spark.createDataFrame(list(reversed(rows)), OBS).repartition(parts)
    for method in ("mean", "median", "min", "max"):
        assert spark_rows(stats.monthly_stats(df, method)) == spark_rows(stats.monthly_stats(shuffled, method))
    assert spark_rows(stats.annual_profiles(stats.yearly_stats(df))) == spark_rows(stats.annual_profiles(stats.yearly_stats(shuffled)))


@settings(max_examples=15, deadline=None)
@given(st.lists(reading, min_size=1, max_size=60))
def test_min_median_max_ordered(spark, rows):
    df = spark.createDataFrame(rows, OBS)
    got = {}
    for method in ("min", "median", "max"):
        for r in stats.monthly_stats(df, method).collect():
            got.setdefault((r.station, r.month), {})[method] = (r.temperature, r.humidity)
    for v in got.values():
        for i in range(2):
            lo, mid, hi = v["min"][i], v["median"][i], v["max"][i]
            if any(math.isnan(x) for x in (lo, mid, hi)):
                continue
            assert lo <= mid <= hi


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(-50, 50), st.floats(0, 100)), min_size=4, max_size=40, unique=True))
def test_every_station_in_one_cluster(spark, pts):
    df = spark.createDataFrame([(f"s{i}", [float(a), float(b)]) for i, (a, b) in enumerate(pts)],
                               "station string, features array<double>")
    model = km.fit_kmeans(df, [[0.0, 0.0], [10.0, 10.0], [20.0, 20.0], [30.0, 30.0]], "l1")
    members = km.cluster_members(km.assign_clusters(df, model.centroids, "l1")).collect()
    names = [s for r in members for s in r.stations]
    assert sorted(names) == sorted(f"s{i}" for i in range(len(pts)))
    assert all(0 <= r.cluster_id < 4 for r in members)


def test_vectors_leave_out_holes_and_non_finite(spark):
    rows = []
    for m in range(1, 13):
        rows.append(("full", dt.datetime(2020, m, 1), 1.0, 2.0))
        if m != 6:
            rows.append(("hole", dt.datetime(2020, m, 1), 1.0, 2.0))
        rows.append(("nan", dt.datetime(2020, m, 1), float("nan") if m == 3 else 1.0, 2.0))
    prof = stats.seasonal_profiles(stats.monthly_stats(spark.createDataFrame(rows, OBS)))
    assert [r.station for r in feat.to_features(prof).collect()] == ["full"]
    assert {r.station: r.reason for r in feat.left_out_stations(prof).collect()} == {"hole": "hole", "nan": "non_finite"}
