"""k-means operators.  Points built here are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from station_profiles.functions.vectors import distances, least_distance
from station_profiles.operators import euclidean as eu
from station_profiles.operators import kmeans as km


def vectors(spark, pts):
    return spark.createDataFrame([(f"s{i}", [float(x) for x in p]) for i, p in enumerate(pts)], "station string, features array<double>")


def labels(spark, pts, cents, metric="l1"):
    return [r.cluster_id for r in km.assign_clusters(vectors(spark, pts), cents, metric).orderBy("station").collect()]


def test_manhattan_and_euclidean_disagree(spark):
    assert labels(spark, [(0, 0)], [(3, 3), (5, 0)], "l1") == [1]
    assert labels(spark, [(0, 0)], [(3, 3), (5, 0)], "l2") == [0]


def test_tie_goes_to_lowest_id(spark):
    assert labels(spark, [(1, 0)], [(0, 0), (2, 0)]) == [0]


def test_fit_worked_case(spark):
    pts = [(0, 0), (0, 2), (10, 10), (10, 12)]
    m = km.fit_kmeans(vectors(spark, pts), [[0, 0], [0, 2]], "l1")
    assert m.iterations == 3 and m.converged
    assert m.centroids == [[0.0, 1.0], [10.0, 11.0]]
    # A signed convergence test would stop after one iteration with labels 0,1,1,1.
    assert labels(spark, pts, m.centroids) == [0, 0, 1, 1]


def test_empty_cluster_keeps_centroid(spark):
    pts = [(0, 0), (0, 2), (10, 10), (10, 12)]
    m = km.fit_kmeans(vectors(spark, pts), [[0, 0], [0, 2], [100, 100]], "l1")
    assert m.centroids[2] == [100.0, 100.0]
    members = km.cluster_members(km.assign_clusters(vectors(spark, pts), m.centroids, "l1"))
    assert sorted(r.cluster_id for r in members.collect()) == [0, 1]


def test_labels_use_centroids_entering_last_iteration(spark):
    m = km.fit_kmeans(vectors(spark, [(0,), (0.001,)]), [[0.0]], "l1")
    assert m.iterations == 1 and m.centroids == [[0.0]] and m.newest[0][0] == pytest.approx(0.0005)


def test_cap_uses_newest(spark):
    pts = [(0, 0), (0, 2), (10, 10), (10, 12)]
    m = km.fit_kmeans(vectors(spark, pts), [[0, 0], [0, 2]], "l1", max_iter=1)
    assert not m.converged and m.centroids == m.newest


def test_history_written_per_iteration(spark, scratch):
    pts = [(0, 0), (0, 2), (10, 10), (10, 12)]
    km.fit_kmeans(vectors(spark, pts), [[0, 0], [0, 2]], "l1", history_dir=scratch)
    h = km.read_centroid_history(spark, scratch)
    assert sorted({r.iteration for r in h.collect()}) == [0, 1, 2, 3]
    assert h.where("iteration = 0").select("members").distinct().collect()[0].members is None


def test_resume_equals_uninterrupted(spark):
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal(c, 1.0, size=(20, 2)) for c in (0, 8, 16)])
    df = vectors(spark, pts).cache()
    init = [list(pts[0]), list(pts[1]), list(pts[2])]
    full = km.fit_kmeans(df, init, "l1", tol=1e-9, max_iter=50)
    # Stop after two iterations, then resume from the saved state.
    part = km.fit_kmeans(df, init, "l1", tol=1e-9, max_iter=2)
    resumed = km.fit_kmeans(df, part.newest, "l1", tol=1e-9, max_iter=50, start_iteration=2)
    assert np.allclose(resumed.centroids, full.centroids)
    assert resumed.iterations + 2 == full.iterations


def test_fit_matches_numpy_loop(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal(0, 5, size=(60, 3))
    init = [list(pts[i]) for i in range(4)]
    m = km.fit_kmeans(vectors(spark, pts), init, "l1", tol=0.001, max_iter=100)
    cur = np.array(init)
    for _ in range(100):
        lab = np.abs(pts[:, None, :] - cur[None]).sum(-1).argmin(1)
        new = np.array([pts[lab == j].mean(0) if (lab == j).any() else cur[j] for j in range(4)])
        if np.abs(new - cur).max() <= 0.001:
            break
        cur = new
    assert np.allclose(np.array(m.centroids), cur)


def test_sample_centroids(spark):
    df = vectors(spark, [(i, i) for i in range(10)])
    a = km.sample_centroids(df, 4, seed=1).collect()
    b = km.sample_centroids(df, 4, seed=1).collect()
    assert a == b and [r.cluster_id for r in a] == [0, 1, 2, 3]
    assert [r.station for r in a] == sorted(r.station for r in a)
    assert len({r.station for r in a}) == 4
    with pytest.raises(ValueError):
        km.sample_centroids(vectors(spark, [(0, 0), (1, 1), (2, 2)]), 4, seed=0)


def test_centroid_shift(spark):
    old = km.centroids_frame(spark, [[0.0, 0.0], [1.0, 1.0]])
    new = km.centroids_frame(spark, [[0.0, 0.001], [1.0, 3.0]])
    rows = {r.cluster_id: r for r in km.centroid_shift(old, new, 0.001).collect()}
    assert rows[0].converged and not rows[1].converged and rows[1].max_shift == 2.0


def test_elbow_worked_case(spark):
    df = vectors(spark, [(0, 0), (0, 2), (10, 10), (10, 12)])
    curve = {r.k: r.inertia for r in eu.elbow_curve(df, range(1, 15), seed=0).collect()}
    assert sorted(curve) == [1, 2, 3, 4]
    assert curve[1] == pytest.approx(204.0) and curve[2] == pytest.approx(4.0) and curve[4] == pytest.approx(0.0)


def test_euclidean_fit_laws(spark):
    rng = np.random.default_rng(11)
    pts = np.concatenate([rng.normal(c, 1.0, size=(30, 4)) for c in (0, 5, 10, 20)])
    df = vectors(spark, pts).cache()
    m = eu.euclidean_kmeans(df, 4, seed=5)
    lab = np.array([r.cluster_id for r in eu.labelled(df, m).orderBy(F.expr("int(substr(station, 2))")).collect()])
    c = np.array(m.centroids)
    d = ((pts[:, None, :] - c[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(pts)), lab] <= d.min(1) + 1e-6)
    for j in range(4):
        if (lab == j).any():
            assert np.allclose(pts[lab == j].mean(0), c[j], atol=1e-4)
    again = eu.euclidean_kmeans(df, 4, seed=5)
    assert again.centroids == m.centroids


def test_wide_centroids_do_not_break_codegen(spark):
    rng = np.random.default_rng(2)
    pts = rng.normal(0, 1, size=(40, 24))
    curve = eu.elbow_curve(vectors(spark, pts), range(1, 15), seed=0).collect()
    total = ((pts - pts.mean(0)) ** 2).sum()
    got = {r.k: r.inertia for r in curve}
    assert got[1] == pytest.approx(total) and all(0 <= v <= total + 1e-9 for v in got.values())


def test_passes_over_many_parts_start_few_tasks_and_agree_with_spark(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 3)).round(1)
    rows = spark.createDataFrame([(f"s{i}", p.tolist()) for i, p in enumerate(points)], "station string, features array<double>").repartition(100)
    parts = km.in_few_parts(rows)
    assert parts.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert km.in_few_parts(rows, rows_a_part=5).rdd.getNumPartitions() == max(60, spark.sparkContext.defaultParallelism)

    fits = [points[:2].tolist(), points[:7].tolist()]
    for metric in ("l1", "l2"):
        least = parts.select(least_distance("features", fits[1], metric).alias("a"), F.array_min(distances("features", fits[1], metric)).alias("b"))
        assert least.where("a <> b").count() == 0
        for cents, (new, counts) in zip(fits, km._update_multi(parts, fits, metric)):
            labels = {r.station: r.cluster_id for r in km.assign_clusters(rows, cents, metric).collect()}
            ids = np.array([labels[f"s{i}"] for i in range(len(points))])
            assert counts == np.bincount(ids, minlength=len(cents)).tolist()
            assert np.allclose(new, [points[ids == c].mean(axis=0) for c in range(len(cents))])
