"""The batch clustering job, seasonal or annual, from readings to members.

Stages, each saved as a table below the run folder so later stages (and a
restarted run) read small saved tables rather than the raw readings:

1. ``period_stats``  - monthly (seasonal) or yearly (annual) statistics;
2. ``profiles``      - one profile per station;
3. ``left_out``      - stations without a usable vector, and why;
4. ``centroids``     - every iteration's centroids, ``iteration=<n>``;
5. ``assignments``   - station, cluster_id, distance;
6. ``members``       - one row per non-empty cluster.

Raw readings are scanned once; the loop works on the small vector table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.operators import features as feat
from station_profiles.operators import kmeans as km
from station_profiles.operators import stats
from station_profiles.plans.common import K, MAX_ITER, TOL

KINDS = ("seasonal", "annual")


@dataclass
class ClusterRun:
    out_dir: str
    model: km.KMeansModel
    features: DataFrame
    assignments: DataFrame
    members: DataFrame
    profiles: DataFrame
    period_stats: DataFrame
    left_out: DataFrame


def _save(df: DataFrame, path: str) -> DataFrame:
    """Write a stage (failing if it exists) and continue from the saved copy."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_profiles(obs: DataFrame, kind: str, method: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    if kind == "seasonal":
        if method == "approx_median":
            monthly = stats.approx_monthly_median(obs)
        else:
            monthly = stats.monthly_stats(obs, method)
        period = _save(monthly, f"{out_dir}/period_stats")
        profiles = _save(stats.seasonal_profiles(period), f"{out_dir}/profiles")
    elif kind == "annual":
        if method != "mean":
            raise ValueError("the annual job uses yearly means only")
        period = _save(stats.yearly_stats(obs, "mean"), f"{out_dir}/period_stats")
        profiles = _save(stats.annual_profiles(period), f"{out_dir}/profiles")
    else:
        raise ValueError(f"unknown kind {kind!r}; use one of {KINDS}")
    return period, profiles


def prepare_features(profiles: DataFrame, out_dir: str, exclude: DataFrame | list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Usable vectors (cached, read from the saved profiles) and the saved
    report of stations left out."""
    tagged = feat.with_features(profiles)
    left_out = _save(
        tagged.where(F.col("problem").isNotNull()).select("station", F.col("problem").alias("reason")),
        f"{out_dir}/left_out",
    )
    vectors = tagged.where(F.col("problem").isNull()).select("station", "features")
    if exclude is not None:
        vectors = feat.exclude_stations(vectors, exclude)
    return vectors.persist(StorageLevel.MEMORY_AND_DISK), left_out


def run_clustering(
    spark: SparkSession,
    obs: DataFrame,
    out_dir: str,
    kind: str = "seasonal",
    method: str = "mean",
    init: str | list[list[float]] = "random",
    k: int = K,
    seed: int = 0,
    metric: str = "l1",
    tol: float = TOL,
    max_iter: int = MAX_ITER,
    start_iteration: int = 0,
    exclude: DataFrame | list[str] | None = None,
) -> ClusterRun:
    """Run the whole job into ``out_dir`` (which must not exist yet).

    ``init`` is a list of starting centroids (ids in list order) or
    ``"random"`` for k stations drawn with ``seed``.  ``method`` is a monthly
    statistic, or ``approx_median`` for medians with a bounded rank error.
    """
    if method != "approx_median":
        stats.check_method(method)
    if isinstance(init, str) and init != "random":
        raise ValueError(f"unknown init {init!r}; pass centroids or 'random'")
    period, profiles = build_profiles(obs, kind, method, out_dir)
    vectors, left_out = prepare_features(profiles, out_dir, exclude)
    if isinstance(init, str):
        start = km.collect_centroids(km.sample_centroids(vectors, k, seed))
    else:
        start = [list(map(float, c)) for c in init]
    model = km.fit_kmeans(
        vectors, start, metric, tol, max_iter, start_iteration, history_dir=f"{out_dir}/centroids"
    )
    assignments = _save(km.assign_clusters(vectors, model.centroids, metric), f"{out_dir}/assignments")
    members = _save(km.cluster_members(assignments), f"{out_dir}/members")
    return ClusterRun(out_dir, model, vectors, assignments, members, profiles, period, left_out)
