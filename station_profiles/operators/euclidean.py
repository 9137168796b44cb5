"""Euclidean k-means for exploration: seeded k-means++ starts, the fit and
the elbow curve.

Seeding follows Arthur and Vassilvitskii, "k-means++: The Advantages of
Careful Seeding" (SODA 2007): the first centre is drawn uniformly, each next
one with probability proportional to the squared distance to the nearest
centre chosen so far.  Each draw is one distributed pass: every row gets the
key ``-ln(u) / d^2`` with ``u`` a seeded hash of the station, and the row with
the smallest key wins (an exponential race, which samples exactly in
proportion to ``d^2``).  Only the winning row reaches the driver.

The first k centres of a run seeded for 14 clusters are a valid k-means++
start for every smaller k, so one seeding serves the whole elbow sweep, and
all its fits then iterate together in one pass per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_profiles.functions.vectors import least_distance
from station_profiles.operators import kmeans as km

# Exploration fits iterate until no coordinate moves by more than this, so
# each centre is its members' mean and each station is nearest its own centre.
FINE_TOL = 1e-9
FINE_MAX_ITER = 300


def _uniform(seed: int, draw: int) -> F.Column:
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(draw)), F.col("station"))
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / float(2**53)


def kmeanspp_seeds(features: DataFrame, k: int, seed: int = 0) -> list[km.Vector]:
    """k starting centres drawn by seeded k-means++.  When fewer than k
    distinct vectors exist, the last centre is repeated; repeats never win a
    station (ties go to the lower id) and keep their position."""
    features = km.in_few_parts(features)
    first = (
        features.select("station", "features")
        .orderBy(_uniform(seed, 0), F.col("station"))
        .limit(1)
        .collect()
    )
    if not first:
        raise ValueError("no feature vectors to seed from")
    centres = [list(map(float, first[0].features))]
    for draw in range(1, k):
        key = F.when(F.col("d2") > 0, -F.log(_uniform(seed, draw)) / F.col("d2"))
        pick = (
            features.select("station", "features", least_distance("features", centres, "l2").alias("d2"))
            .orderBy(key.asc_nulls_last(), F.col("station"))
            .limit(1)
            .collect()[0]
        )
        centres.append(list(map(float, pick.features)) if pick.d2 > 0 else list(centres[-1]))
    return centres


def euclidean_kmeans(
    features: DataFrame,
    k: int = 4,
    seed: int = 0,
    init: list[km.Vector] | None = None,
    tol: float = FINE_TOL,
    max_iter: int = FINE_MAX_ITER,
) -> km.KMeansModel:
    """Standard (Lloyd) k-means with Euclidean assignment, seeded."""
    n = features.limit(k).count()
    if n < k:
        raise ValueError(f"need at least {k} stations, found {n}")
    start = init if init is not None else kmeanspp_seeds(features, k, seed)
    return km.fit_many(features, [start], "l2", tol, max_iter)[0]


def elbow_curve(
    features: DataFrame,
    ks=range(1, 15),
    seed: int = 0,
    tol: float = FINE_TOL,
    max_iter: int = FINE_MAX_ITER,
) -> DataFrame:
    """``k, inertia``: the sum of squared Euclidean distances to the nearest
    centre after fitting each k.  Values of k above the number of stations
    are skipped."""
    ks = sorted(set(int(k) for k in ks))
    if not ks or ks[0] < 1:
        raise ValueError("k values must be at least 1")
    n = features.limit(ks[-1]).count()
    ks = [k for k in ks if k <= n]
    spark = features.sparkSession
    if not ks:
        return spark.createDataFrame([], "k int, inertia double")
    seeds = kmeanspp_seeds(features, ks[-1], seed)
    models = km.fit_many(features, [seeds[:k] for k in ks], "l2", tol, max_iter)
    sums = []
    for k, m in zip(ks, models):
        best = least_distance("features", m.centroids, "l2")
        sums.append(F.sum(best).alias(f"k{k}"))
    row = km.in_few_parts(features).agg(*sums).collect()[0]
    return spark.createDataFrame([(k, float(row[f"k{k}"])) for k in ks], "k int, inertia double")


def labelled(features: DataFrame, model: km.KMeansModel) -> DataFrame:
    """``station, cluster_id, distance`` under the model's labelling centres."""
    return km.assign_clusters(features, model.centroids, model.metric).select("station", "cluster_id", "distance")
