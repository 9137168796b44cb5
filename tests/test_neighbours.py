"""Neighbours and outlier scores.  Points built here are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from station_profiles.operators import neighbours as nb


def vectors(spark, pts, names=None):
    names = names or [f"s{i:03d}" for i in range(len(pts))]
    return spark.createDataFrame([(n, [float(x) for x in p]) for n, p in zip(names, pts)], "station string, features array<double>")


def brute_lof(pts, names, n):
    X = np.asarray(pts, dtype=float)
    N = len(X)
    n = min(n, N - 1)
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    order = []
    for i in range(N):
        idx = sorted((j for j in range(N) if j != i), key=lambda j: (D[i, j], names[j]))
        order.append(idx[:n])
    kd = np.array([D[i, order[i][-1]] for i in range(N)])
    lrd = np.array([1 / (np.mean([max(D[i, j], kd[j]) for j in order[i]]) + 1e-10) for i in range(N)])
    return np.array([np.mean([lrd[j] for j in order[i]]) / lrd[i] for i in range(N)])


def test_worked_case(spark):
    df = vectors(spark, [[0.0], [1.0], [3.0], [10.0]], ["a", "b", "c", "d"])
    got = {r.station: (r.lof, r.anomaly) for r in nb.outlier_labels(df, 2, 0.25).collect()}
    assert got["a"][0] == pytest.approx(0.916667, abs=1e-6) and got["b"][0] == pytest.approx(1.2)
    assert got["d"][0] == pytest.approx(2.933333, abs=1e-6)
    assert [k for k, v in got.items() if v[1] == -1] == ["d"]


def test_matches_brute_force_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(0, 1, (40, 5)), rng.normal(6, 2, (30, 5)), np.zeros((4, 5)), [[20] * 5]])
    pts = np.round(pts, 1)  # rounding makes distance ties likely
    names = [f"s{i:03d}" for i in range(len(pts))]
    got = {r.station: r.lof for r in nb.local_outlier_factor(vectors(spark, pts, names), 10).collect()}
    want = brute_lof(pts, names, 10)
    assert np.allclose([got[n] for n in names], want, rtol=1e-9, atol=1e-9)


def test_more_neighbours_than_points(spark):
    pts = [[0.0, 0.0], [1.0, 0.0], [0.0, 2.0]]
    got = {r.station: r.lof for r in nb.local_outlier_factor(vectors(spark, pts), 30).collect()}
    want = brute_lof(pts, ["s000", "s001", "s002"], 30)
    assert np.allclose([got[f"s{i:03d}"] for i in range(3)], want)


def test_exact_percentile(spark):
    vals = [float(x) for x in np.random.default_rng(1).normal(0, 1, 1001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for q in (0.0, 0.05, 0.5, 0.95, 1.0):
        assert nb.exact_percentile(df, "v", q) == pytest.approx(float(np.percentile(vals, q * 100)))


@pytest.mark.parametrize(
    "pts",
    [
        [[0.0, 0.0], [10.0, 10.0]],
        [[10.0 * (i == j) for j in range(6)] for i in range(6)],
        [[3.0, 4.0]] * 5,
    ],
    ids=["two distant points", "equidistant points", "one point repeated"],
)
def test_points_at_one_distance_from_the_mean(spark, pts):
    names = [f"s{i:03d}" for i in range(len(pts))]
    got = {r.station: r.lof for r in nb.local_outlier_factor(vectors(spark, pts, names), 3).collect()}
    assert np.allclose([got[n] for n in names], brute_lof(pts, names, 3))


def test_repeated_station_names_are_refused(spark):
    with pytest.raises(ValueError, match="unique"):
        nb.nearest_neighbours(vectors(spark, [[0.0], [1.0]], ["a", "a"]), 1)


def test_exact_percentile_of_equal_values(spark):
    vals = [1.0] * 700 + [2.0] * 200 + [5.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for q in (0.5, 0.777, 0.9, 0.999, 1.0):
        assert nb.exact_percentile(df, "v", q) == pytest.approx(float(np.percentile(vals, q * 100)))


def clustered_points():
    rng = np.random.default_rng(2)
    pts = (rng.normal(size=(800, 5)) @ rng.normal(size=(5, 24)))[np.arange(10_000) % 800] + rng.normal(0, 0.3, (10_000, 24))
    return pts, [f"s{i:05d}" for i in range(len(pts))]


@pytest.mark.parametrize("metric", ["l1", "l2"])
def test_exact_neighbours_of_many_points(spark, metric):
    pts, names = clustered_points()
    got = {}
    for r in nb.nearest_neighbours(vectors(spark, pts, names), 30, metric=metric).collect():
        got.setdefault(r.station, []).append((r.rank, r.other))
    for i in range(0, len(pts), 50):
        gaps = np.abs(pts - pts[i])
        order = np.argsort(gaps.sum(axis=1) if metric == "l1" else (gaps**2).sum(axis=1))
        assert sorted(got[names[i]]) == [(k, names[order[k]]) for k in range(1, 31)]


def test_far_cells_are_not_compared(spark):
    pts, names = clustered_points()
    members, first, _, further = nb.cells_to_search(nb.materialize(vectors(spark, pts, names)), 30, "l2", len(pts))
    sizes = members.groupBy("cell").count()
    pairs = first.select("cell").unionByName(further.select("cell")).join(sizes, "cell").agg(F.sum("count")).first()[0]
    assert pairs < 0.25 * len(pts) ** 2, pairs


def test_very_common_vectors_are_searched_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    pts = np.concatenate([np.ones((400, 3)), rng.normal(0, 1, (200, 3)), np.ones((200, 3)) * 1.01])
    names = [f"s{i:03d}" for i in rng.permutation(len(pts))]
    searched = []
    search = nb._exact_neighbours
    monkeypatch.setattr(nb, "_exact_neighbours", lambda df, *rest: searched.append(df.count()) or search(df, *rest))
    got = {(r.station, r.rank): r.other for r in nb.nearest_neighbours(vectors(spark, pts, names), 5).collect()}
    assert searched == [202]
    for i, name in enumerate(names):
        distance = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        order = sorted((j for j in range(len(pts)) if j != i), key=lambda j: (distance[j], names[j]))
        assert [got[name, k] for k in range(1, 6)] == [names[j] for j in order[:5]]


def test_approximate_neighbours_of_many_points(spark):
    pts, names = clustered_points()
    got = {}
    for r in nb.nearest_neighbours(vectors(spark, pts, names), 30, approximate=True).collect():
        got.setdefault(r.station, set()).add(r.other)
    hits = 0
    for i in range(0, len(pts), 50):
        order = np.argsort(((pts - pts[i]) ** 2).sum(axis=1))
        hits += len(got[names[i]] & {names[j] for j in order[1:31]})
    assert len(got) == len(pts) and hits >= 0.95 * 30 * 200, hits / 6000
