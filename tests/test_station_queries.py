"""Station jobs whose results are checked by their laws or by reading them back."""

import numpy as np
import pytest

from station_profiles.operators import stats
from station_profiles.plans import annual, common, explore, incremental, saved_text, seasonal, statistics
from station_profiles.session import new_work_dir
from station_profiles.sources import profile_text, tables
from tests.helpers import spark_rows
from tests.test_jobs import members, numpy_fit, vectors_of


def check_clusters(found, names, points):
    """Centroids are their members' means, and each station is nearest its own."""
    found = {r[0]: (r[1], r[2]) for r in found}
    assert sorted(found) == sorted(names)
    centres = {c: np.array(v) for c, v in found.values()}
    assert len(centres) == min(4, len(names))
    labels = np.array([found[n][0] for n in names])
    for cluster, centre in centres.items():
        assert np.allclose(points[labels == cluster].mean(axis=0), centre, atol=0.01)
    for name, point in zip(names, points):
        nearest = min(np.linalg.norm(point - c) for c in centres.values())
        assert np.linalg.norm(point - centres[found[name][0]]) == pytest.approx(nearest, abs=0.02)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_explored_saved_profiles(spark, data_root, folder, monkeypatch):
    d, folders = f"{data_root}/{folder}", []
    monkeypatch.setattr(explore, "new_work_dir", lambda s, name: folders.append(new_work_dir(s, name)) or folders[-1])
    # The same vectors by plain Python.
    lines = {}
    for r in tables.profile_lines(spark, d, "seasonal").collect():
        lines.setdefault(r.line.partition("\t")[0], set()).add(r.line)
    listed = {r.station for r in tables.excluded_stations(spark, d).collect()}
    vectors = {}
    for name, versions in lines.items():
        try:
            values = [float(x) for half in next(iter(versions)).partition("\t")[2].split(",") for x in half.split(";")]
        except ValueError:
            continue
        if len(versions) == 1 and len(values) == 24 and np.isfinite(values).all() and name not in listed:
            vectors[name] = values
    names = sorted(vectors)
    found = explore.explore_saved_profiles(spark, d).collect()
    check_clusters(found, names, np.array([vectors[n] for n in names]))
    curve = {r.k: r.inertia for r in spark.read.parquet(f"{folders[0]}/elbow_curve").collect()}
    assert sorted(curve) == list(range(1, min(14, len(names)) + 1))
    points = np.array([vectors[n] for n in names])
    assert curve[1] == pytest.approx(((points - points.mean(axis=0)) ** 2).sum())
    assert spark.read.parquet(f"{folders[0]}/cluster_view").where("kind = 'station'").count() == len(names)
    bad = saved_text.seasonal_line_quarantine(spark, d)
    assert spark_rows(spark.read.parquet(f"{folders[0]}/quarantine")) == spark_rows(bad)


def test_explored_saved_annual_profiles(spark, sf001):
    rows = explore.explore_saved_annual_profiles(spark, sf001).collect()
    lines = {r.line for r in tables.profile_lines(spark, sf001, "annual").collect()}
    points = {line.partition("\t")[0]: [float(x) for x in line.partition("\t")[2].split(",")] for line in lines if "n/a" not in line}
    names = sorted(r.station for r in rows)
    assert set(names) <= set(points)
    check_clusters([(r.station, r.cluster_id, [r.centroid_temperature, r.centroid_humidity]) for r in rows], names, np.array([points[n] for n in names]))


def test_euclidean_clusters_and_annual_elbow(spark, sf001):
    names, points = vectors_of(common.seasonal_vectors(spark, sf001))
    check_clusters([tuple(r) for r in explore.euclidean_kmeans_seasonal(spark, sf001).collect()], names, points)
    _, points = vectors_of(common.annual_vectors(spark, sf001))
    curve = {r.k: r.inertia for r in annual.elbow_curve_annual(spark, sf001).collect()}
    assert sorted(curve) == list(range(1, 15)) and curve[1] == pytest.approx(((points - points.mean(axis=0)) ** 2).sum())


def test_annual_clusters_from_random_stations(spark, sf001):
    names, points = vectors_of(common.annual_vectors(spark, sf001))
    rows = {r.station: r for r in annual.annual_clusters_random_init(spark, sf001, seed=2).collect()}
    centres = {r.cluster_id: np.array(r.centroid) for r in rows.values()}
    for name, point in zip(names, points):
        assert np.abs(point - centres[rows[name].cluster_id]).sum() == pytest.approx(min(np.abs(point - c).sum() for c in centres.values()))


def test_clusters_of_approximate_medians(spark, sf001):
    medians = stats.approx_monthly_median(tables.observations(spark, sf001))
    names, points = vectors_of(common.feat.to_features(stats.seasonal_profiles(medians)))
    _, labels, _ = numpy_fit(points, seasonal.preset(spark, sf001, "seasonal_preset"))
    assert {r.cluster_id: r.stations for r in seasonal.approx_median_seasonal_clusters(spark, sf001).collect()} == members(names, labels)


def test_written_text_reads_back(spark, sf001):
    seasonal_lines = profile_text.parse_seasonal(saved_text.write_seasonal_profile_text(spark, sf001).select("line"))
    assert spark_rows(seasonal_lines, ["station", "temperature", "humidity"]) == spark_rows(statistics.seasonal_profiles_mean(spark, sf001))
    monthly = profile_text.parse_period(saved_text.write_monthly_stats_text(spark, sf001).select("line"), "month")
    assert spark_rows(monthly, ["station", "month", "temperature", "humidity"]) == spark_rows(statistics.monthly_mean_stats(spark, sf001))
    centroids = profile_text.parse_centroids(saved_text.write_centroids_text(spark, sf001).select("line")).collect()
    names, points = vectors_of(common.seasonal_vectors(spark, sf001))
    final, _, _ = numpy_fit(points, seasonal.preset(spark, sf001, "seasonal_preset"))
    assert np.allclose([r.centroid for r in sorted(centroids, key=lambda r: r.cluster_id)], final)


def test_refreshed_profiles_and_approximate_outliers(spark, sf001):
    assert spark_rows(incremental.incremental_profile_refresh(spark, sf001)) == spark_rows(statistics.seasonal_profiles_mean(spark, sf001))
    exact = {r.station: r.anomaly for r in explore.local_outlier_scores(spark, sf001).collect()}
    found = {r.station: r.anomaly for r in explore.approx_local_outlier_scores(spark, sf001).collect()}
    assert found.keys() == exact.keys() and sum(found[s] == exact[s] for s in exact) >= 0.9 * len(exact)
