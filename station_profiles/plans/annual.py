"""Annual clustering jobs: yearly means, 2-D profiles, Manhattan k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from station_profiles.operators import euclidean as eu
from station_profiles.plans.clustering_job import run_clustering
from station_profiles.plans.common import K, annual_vectors, with_centroid
from station_profiles.plans.seasonal import cluster_view, observations_from_lines, preset
from station_profiles.session import materialize, new_work_dir
from station_profiles.sources import tables


def annual_run(spark: SparkSession, data_dir: str, init="preset", obs=None, out=None, **kw):
    if isinstance(init, str) and init == "preset":
        init = preset(spark, data_dir, "annual_preset")
    out = out or new_work_dir(spark, "annual")
    obs = tables.observations(spark, data_dir) if obs is None else obs
    return run_clustering(spark, obs, out, "annual", "mean", init, **kw)


def annual_clusters_from_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual job from raw CSV reading lines: malformed lines
    quarantined, yearly means, annual profiles, fixed seeds, member lists."""
    out = new_work_dir(spark, "annual-lines")
    obs = observations_from_lines(spark, data_dir, out)
    return annual_run(spark, data_dir, obs=obs, out=f"{out}/job").members


def annual_clusters_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual job from the fixed seeds (0,0), (10,10), (20,20), (30,30):
    ``cluster_id, stations``."""
    return annual_run(spark, data_dir).members


def annual_clusters_random_init(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Annual job from 4 stations drawn with ``seed``:
    ``station, cluster_id, centroid``."""
    run = annual_run(spark, data_dir, init="random", k=K, seed=seed)
    return with_centroid(run.assignments.select("station", "cluster_id"), run.model.centroids)


def cluster_view_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind the annual scatter plot: stations and centroids with
    annual temperature and humidity."""
    return cluster_view(spark, annual_run(spark, data_dir), 0, 1)


def elbow_curve_annual(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Euclidean k-means inertia on the annual profiles for k = 1 to 14."""
    return eu.elbow_curve(materialize(annual_vectors(spark, data_dir)), range(1, 15), seed)
