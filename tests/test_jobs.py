import numpy as np
import pytest
from pyspark.sql import functions as F

from station_profiles.operators import kmeans as km
from station_profiles.plans import annual, common, explore, seasonal, statistics
from station_profiles.sources import tables


def numpy_fit(X, init, metric="l1", tol=0.001, max_iter=100, start=0):
    cur = np.array(init, dtype=float)
    it = start
    while True:
        it += 1
        if metric == "l1":
            d = np.abs(X[:, None, :] - cur[None]).sum(-1)
        else:
            d = ((X[:, None, :] - cur[None]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = np.array([X[lab == j].mean(0) if (lab == j).any() else cur[j] for j in range(len(cur))])
        if np.abs(new - cur).max() <= tol:
            final = cur
            break
        if it >= max_iter:
            final = new
            break
        cur = new
    d = np.abs(X[:, None, :] - final[None]).sum(-1) if metric == "l1" else ((X[:, None, :] - final[None]) ** 2).sum(-1)
    return final, d.argmin(1), it - start


def vectors_of(df):
    rows = sorted(df.collect(), key=lambda r: r.station.encode())
    return [r.station for r in rows], np.array([r.features for r in rows], dtype=float)


def members(names, labels):
    out = {}
    for n, l in zip(names, labels):
        out.setdefault(int(l), []).append(n)
    return {k: sorted(v, key=lambda s: s.encode()) for k, v in out.items()}


@pytest.mark.parametrize("method", ["mean", "median", "min", "max"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seasonal_job_matches_numpy(spark, data_root, method, folder):
    d = f"{data_root}/{folder}"
    names, X = vectors_of(common.seasonal_vectors(spark, d, method))
    init = seasonal.preset(spark, d, "seasonal_preset")
    _, lab, _ = numpy_fit(X, init)
    got = {r.cluster_id: r.stations for r in getattr(seasonal, f"seasonal_clusters_{method}")(spark, d).collect()}
    assert got == members(names, lab)


def test_annual_job_matches_numpy(spark, sf001):
    names, X = vectors_of(common.annual_vectors(spark, sf001))
    _, lab, _ = numpy_fit(X, seasonal.preset(spark, sf001, "annual_preset"))
    got = {r.cluster_id: r.stations for r in annual.annual_clusters_preset(spark, sf001).collect()}
    assert got == members(names, lab)


def test_resume_matches_numpy(spark, sf001):
    names, X = vectors_of(common.seasonal_vectors(spark, sf001))
    seeds = tables.centroid_seeds(spark, sf001)
    start = km.collect_centroids(km.preset_centroids(seeds, "seasonal_checkpoint"))
    n = km.seed_iteration(seeds, "seasonal_checkpoint")
    _, lab, _ = numpy_fit(X, start, start=n)
    got = {r.station: r.cluster_id for r in seasonal.resume_seasonal_fit(spark, sf001).collect()}
    assert got == {s: int(l) for s, l in zip(names, lab)}


def test_history_and_summary(spark, sf001):
    names, X = vectors_of(common.seasonal_vectors(spark, sf001))
    final, lab, iters = numpy_fit(X, seasonal.preset(spark, sf001, "seasonal_preset"))
    hist = seasonal.manhattan_kmeans_history(spark, sf001)
    assert hist.agg(F.max("iteration")).first()[0] == iters
    summary = {r.cluster_id: r for r in seasonal.cluster_summary(spark, sf001).collect()}
    for j in range(4):
        m = lab == j
        assert summary[j].size == m.sum()
        if m.any():
            l1 = np.abs(X[m] - final[j]).sum(1)
            assert summary[j].mean_distance == pytest.approx(l1.mean())
            assert summary[j].max_distance == pytest.approx(l1.max())
            assert summary[j].inertia == pytest.approx(((X[m] - final[j]) ** 2).sum())


def test_random_init_laws(spark, sf001):
    out = seasonal.seasonal_clusters_random_init(spark, sf001, seed=3).collect()
    names, X = vectors_of(common.seasonal_vectors(spark, sf001))
    cents = {r.cluster_id: np.array(r.centroid) for r in out}
    by_station = {r.station: r.cluster_id for r in out}
    assert set(by_station) == set(names)
    ids = sorted(cents)
    C = np.array([cents[i] for i in ids])
    for s, x in zip(names, X):
        d = np.abs(C - x).sum(1)
        assert ids[int(d.argmin())] == by_station[s]
    again = seasonal.seasonal_clusters_random_init(spark, sf001, seed=3).collect()
    assert sorted(map(tuple, [(r.station, r.cluster_id) for r in again])) == sorted((r.station, r.cluster_id) for r in out)


def test_euclidean_preset_matches_numpy(spark, sf001):
    names, X = vectors_of(common.seasonal_vectors(spark, sf001))
    final, lab, _ = numpy_fit(X, seasonal.preset(spark, sf001, "seasonal_preset"), metric="l2")
    got = {r.station: (r.cluster_id, r.distance) for r in explore.euclidean_kmeans_preset_seeds(spark, sf001).collect()}
    for s, x, l in zip(names, X, lab):
        assert got[s][0] == l and got[s][1] == pytest.approx(np.sqrt(((x - final[l]) ** 2).sum()))


def test_elbow_laws(spark, sf001):
    names, X = vectors_of(common.seasonal_vectors(spark, sf001))
    curve = {r.k: r.inertia for r in explore.elbow_curve_seasonal(spark, sf001).collect()}
    total = ((X - X.mean(0)) ** 2).sum()
    assert sorted(curve) == list(range(1, 15))
    assert curve[1] == pytest.approx(total)
    assert all(-1e-9 <= v <= total * (1 + 1e-12) for v in curve.values())


def test_compare_mean_median_counts(spark, sf001):
    rows = seasonal.compare_mean_median_clusters(spark, sf001).collect()
    mean_names, _ = vectors_of(common.seasonal_vectors(spark, sf001, "mean"))
    med_names, _ = vectors_of(common.seasonal_vectors(spark, sf001, "median"))
    assert sum(r.stations for r in rows) == len(set(mean_names) & set(med_names))


def test_profiles_from_saved_monthly_keep_holes(spark, sf001):
    rows = statistics.seasonal_profiles_mean(spark, sf001).collect()
    assert all(len(r.temperature) == 12 and len(r.humidity) == 12 for r in rows)


def test_cluster_stability_counts(spark, sf001):
    rows = seasonal.cluster_stability(spark, sf001, runs=3, seed=1).collect()
    names, _ = vectors_of(common.seasonal_vectors(spark, sf001))
    assert sorted(r.station for r in rows) == sorted(names)
    assert all(0 <= r.agreeing_runs <= r.runs == 3 for r in rows)
    preset = {r.station: r.cluster_id for r in seasonal.seasonal_run(spark, sf001, "mean").assignments.collect()}
    assert all(preset[r.station] == r.preset_cluster for r in rows)
