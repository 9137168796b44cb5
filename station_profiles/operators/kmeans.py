"""k-means over ``station, features`` tables with a driver-side loop.

Only centroids travel to the driver (k rows per iteration); every distance
and mean is computed by the executors.  Centroids travel with the assignment,
which needs no join and no shuffle.  In an update every task assigns its vectors
in blocks and adds them up by cluster, which keeps the shuffle at k rows per task.

Assignment is by Manhattan (``l1``) or Euclidean (``l2``) distance with the
lowest cluster id winning ties; the update is always the element-wise mean
of a cluster's members, and a cluster without members keeps its centroid.
A fit stops after the first iteration that moves no coordinate by more than
``tol``; the labels then come from the centroids that entered that
iteration.  At ``max_iter`` the newest centroids label.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.functions.vectors import check_metric, distance_table, nearest, points_of

Vector = list[float]

# Largest number of centroids a fit may carry: they are inlined as literals.
MAX_CENTROIDS = 4096


@dataclass
class KMeansModel:
    centroids: list[Vector]
    metric: str
    iterations: int
    converged: bool
    newest: list[Vector]
    history: list[tuple[int, int, Vector, int | None]] = field(default_factory=list)

    def centroids_df(self, spark: SparkSession) -> DataFrame:
        return centroids_frame(spark, self.centroids)

    def history_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(it, cid, [float(x) for x in c], m) for it, cid, c, m in self.history],
            "iteration int, cluster_id int, centroid array<double>, members bigint",
        )


def centroids_frame(spark: SparkSession, centroids: list[Vector]) -> DataFrame:
    return spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centroids)],
        "cluster_id int, centroid array<double>",
    )


def collect_centroids(centroids: DataFrame, limit: int = MAX_CENTROIDS) -> list[Vector]:
    """Bring a ``cluster_id, centroid`` table to the driver, ordered by id.

    Ids must be 0..k-1.  The table is checked to be small before collecting.
    """
    rows = centroids.select("cluster_id", "centroid").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} centroids")
    rows.sort(key=lambda r: r.cluster_id)
    ids = [r.cluster_id for r in rows]
    if ids != list(range(len(rows))):
        raise ValueError(f"centroid ids must be 0..k-1 without repeats, got {ids}")
    cents = [list(map(float, r.centroid)) for r in rows]
    _check_vectors(cents)
    return cents


def _check_vectors(cents: list[Vector]) -> None:
    if not cents:
        raise ValueError("no centroids")
    widths = {len(c) for c in cents}
    if len(widths) != 1:
        raise ValueError(f"centroids differ in width: {sorted(widths)}")
    for c in cents:
        if any(x is None or x != x or x in (float("inf"), float("-inf")) for x in c):
            raise ValueError("centroids must be finite")


def _check_width(features: DataFrame, width: int) -> None:
    bad = features.where(F.size("features") != width).limit(1).count()
    if bad:
        raise ValueError(f"feature vectors must have {width} values, like the centroids")


def preset_centroids(seeds: DataFrame, seed_set: str) -> DataFrame:
    """``cluster_id, centroid`` of one named seed set, unchanged."""
    sets = [r.seed_set for r in seeds.select("seed_set").distinct().collect()]
    if seed_set not in sets:
        raise ValueError(f"unknown seed set {seed_set!r}; known: {sorted(sets)}")
    return (
        seeds.where(F.col("seed_set") == seed_set)
        .select("cluster_id", "centroid")
        .dropDuplicates(["cluster_id"])
    )


def seed_iteration(seeds: DataFrame, seed_set: str) -> int:
    """The iteration number saved with a seed set (0 for presets)."""
    row = seeds.where(F.col("seed_set") == seed_set).agg(F.max("iteration").alias("it")).collect()[0]
    return int(row.it or 0)


def sample_centroids(features: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """``cluster_id, station, centroid``: k distinct stations drawn by a seeded
    hash over all eligible stations, numbered 0..k-1 in ascending station
    order.  ``orderBy().limit(k)`` keeps only k rows per task (no full sort)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    drawn = (
        features.select("station", "features")
        .orderBy(F.xxhash64(F.lit(int(seed)), F.col("station")), F.col("station"))
        .limit(k)
        .collect()
    )
    if len(drawn) < k:
        raise ValueError(f"need at least {k} eligible stations, found {len(drawn)}")
    drawn.sort(key=lambda r: r.station.encode("utf-8"))
    spark = features.sparkSession
    return spark.createDataFrame(
        [(i, r.station, list(map(float, r.features))) for i, r in enumerate(drawn)],
        "cluster_id int, station string, centroid array<double>",
    )


def assign_clusters(features: DataFrame, centroids: list[Vector], metric: str = "l1") -> DataFrame:
    """Add ``cluster_id`` (nearest centroid, lowest id on ties) and
    ``distance`` (Manhattan sum, or Euclidean distance for ``l2``)."""
    check_metric(metric)
    _check_vectors(centroids)
    idx, best = nearest("features", centroids, metric)
    dist = best if metric == "l1" else F.sqrt(best)
    return features.withColumn("cluster_id", idx).withColumn("distance", dist)


def in_few_parts(features: DataFrame, rows_a_part: int = 50_000) -> DataFrame:
    """The vectors for repeated passes, in no more parts than there are cores as long
    as these stay small.  Starting hundreds of tasks for a few rows each would take
    most of a pass."""
    cores = features.sparkSession.sparkContext.defaultParallelism
    return features.coalesce(max(cores, features.count() // rows_a_part))


def _partial_sums(fits: list[list[Vector]], metric: str, rows_at_once: int = 2000):
    """A task's part of an update: assigns its vectors under every fit and adds up
    each cluster's, so that a few rows leave the task."""
    centres = [np.array(cents, dtype=float) for cents in fits]
    flat = np.concatenate(centres)
    ends = np.cumsum([len(c) for c in centres])
    width = flat.shape[1]

    def add_up(batches):
        counts, sums = np.zeros(len(flat), dtype=np.int64), np.zeros((len(flat), width))
        for batch in batches:
            every = points_of(batch.column(0), width)
            for start in range(0, len(every), rows_at_once):
                points = every[start : start + rows_at_once]
                distance = distance_table(points, flat, metric)
                for end, cents in zip(ends, centres):
                    first = end - len(cents)
                    nearest_id = distance[first:end].argmin(axis=0)
                    counts[first:end] += np.bincount(nearest_id, minlength=len(cents))
                    for i in range(width):
                        sums[first:end, i] += np.bincount(nearest_id, points[:, i], len(cents))
        used = np.flatnonzero(counts)
        fit = np.searchsorted(ends, used, side="right")
        cluster = used - np.array([0, *ends])[fit]
        yield pa.RecordBatch.from_arrays(
            [pa.array(fit, pa.int32()), pa.array(cluster, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.float64()))],
            ["fit", "cluster_id", "n", "sums"])

    return add_up


def _update_multi(
    features: DataFrame, fits: list[list[Vector]], metric: str
) -> list[tuple[list[Vector], list[int]]]:
    """One assignment plus mean update for several fits in a single pass."""
    for cents in fits:
        _check_vectors(cents)
    width = len(fits[0][0])
    parts = features.select("features").mapInArrow(
        _partial_sums(fits, metric), "fit int, cluster_id int, n bigint, sums array<double>")
    totals = [F.sum("n").alias("n")] + [F.sum(F.col("sums")[i]).alias(f"c{i}") for i in range(width)]
    out = [([list(c) for c in cents], [0] * len(cents)) for cents in fits]
    for r in parts.groupBy("fit", "cluster_id").agg(*totals).collect():
        new, counts = out[r.fit]
        counts[r.cluster_id] = int(r.n)
        new[r.cluster_id] = [r[f"c{i}"] / r.n for i in range(width)]
    return out


def update_centroids(features: DataFrame, centroids: list[Vector], metric: str = "l1") -> DataFrame:
    """One k-means update as a table: ``cluster_id, centroid, members``, the
    element-wise mean of each cluster's vectors after assignment; a cluster
    without members keeps its centroid and has ``members`` 0."""
    check_metric(metric)
    _check_vectors(centroids)
    (new, counts), = _update_multi(features, [centroids], metric)
    return features.sparkSession.createDataFrame(
        [(i, [float(x) for x in c], int(n)) for i, (c, n) in enumerate(zip(new, counts))],
        "cluster_id int, centroid array<double>, members bigint",
    )


def max_shift(old: list[Vector], new: list[Vector]) -> list[float]:
    return [max(abs(a - b) for a, b in zip(o, n)) for o, n in zip(old, new)]


def fit_many(
    features: DataFrame,
    inits: list[list[Vector]],
    metric: str = "l1",
    tol: float = 0.001,
    max_iter: int = 100,
    start_iteration: int = 0,
    on_iteration=None,
) -> list[KMeansModel]:
    """Fit several k-means models over the same features in lockstep.

    Each pass assigns every vector under every still-running fit and updates
    all of them with one aggregation keyed by (fit, cluster).  A fit leaves
    the pass once it has converged.  ``start_iteration`` resumes numbering
    after a saved iteration; the cap counts from iteration 1.
    ``on_iteration(fit_index, iteration, centroids, counts)`` sees each new
    set of centroids as it is made (for example, to save it).
    """
    check_metric(metric)
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    for cents in inits:
        _check_vectors(cents)
        if len(cents) > MAX_CENTROIDS:
            raise ValueError(f"at most {MAX_CENTROIDS} centroids per fit")
    width = len(inits[0][0])
    features = in_few_parts(features)
    _check_width(features, width)
    current = [[list(c) for c in cents] for cents in inits]
    history = [[(start_iteration, i, list(c), None) for i, c in enumerate(cents)] for cents in inits]
    done: dict[int, KMeansModel] = {}
    if start_iteration >= max_iter:
        return [KMeansModel(c, metric, 0, False, c, h) for c, h in zip(current, history)]
    iteration = start_iteration
    while len(done) < len(inits):
        iteration += 1
        active = [f for f in range(len(inits)) if f not in done]
        results = _update_multi(features, [current[f] for f in active], metric)
        for f, (new, counts) in zip(active, results):
            if on_iteration is not None:
                on_iteration(f, iteration, new, counts)
            history[f].extend((iteration, i, c, counts[i]) for i, c in enumerate(new))
            converged = max(max_shift(current[f], new)) <= tol
            if converged:
                done[f] = KMeansModel(current[f], metric, iteration - start_iteration, True, new, history[f])
            elif iteration >= max_iter:
                done[f] = KMeansModel(new, metric, iteration - start_iteration, False, new, history[f])
            else:
                current[f] = new
    return [done[f] for f in range(len(inits))]


def fit_kmeans(
    features: DataFrame,
    init: list[Vector],
    metric: str = "l1",
    tol: float = 0.001,
    max_iter: int = 100,
    start_iteration: int = 0,
    history_dir: str | None = None,
) -> KMeansModel:
    """Fit one model from the given starting centroids (ids in list order).

    With ``history_dir`` every iteration's centroids are written as soon as
    they exist, to ``history_dir/iteration=<n>``, so a stopped fit can resume
    from the last saved iteration.
    """
    spark = features.sparkSession
    if history_dir is None:
        return fit_many(features, [init], metric, tol, max_iter, start_iteration)[0]
    # Saving runs on a background thread (Spark accepts jobs from several
    # threads), so the next iteration computes while the last one is written.
    with ThreadPoolExecutor(max_workers=4) as pool:
        pending = []

        def save(_fit, iteration, cents, counts):
            pending.append(pool.submit(write_centroid_iteration, spark, history_dir, iteration, cents, counts))

        if start_iteration == 0:
            save(0, 0, init, [None] * len(init))
        model = fit_many(features, [init], metric, tol, max_iter, start_iteration, save)[0]
        for p in pending:
            p.result()
    return model


def write_centroid_iteration(spark, history_dir, iteration, cents, counts) -> None:
    """Save one iteration's centroids to ``history_dir/iteration=<n>``.
    Overwriting makes a retried iteration idempotent."""
    spark.createDataFrame(
        [(i, [float(x) for x in c], None if n is None else int(n)) for i, (c, n) in enumerate(zip(cents, counts))],
        "cluster_id int, centroid array<double>, members bigint",
    ).coalesce(1).write.mode("overwrite").parquet(f"{history_dir}/iteration={iteration}")


def read_centroid_history(spark, history_dir: str) -> DataFrame:
    """``iteration, cluster_id, centroid, members`` saved by ``fit_kmeans``."""
    return spark.read.parquet(history_dir).select(
        F.col("iteration").cast("int"), "cluster_id", "centroid", "members"
    )


def cluster_members(assignments: DataFrame) -> DataFrame:
    """``cluster_id, stations``: one row per non-empty cluster, names in
    ascending byte order.  This compact report holds a whole cluster's names
    in one row; the assignments table is the scalable form."""
    return assignments.groupBy("cluster_id").agg(F.sort_array(F.collect_list("station")).alias("stations"))


def centroid_shift(old: DataFrame, new: DataFrame, tol: float = 0.001) -> DataFrame:
    """``cluster_id, max_shift, converged``: the largest absolute coordinate
    change of each centroid, converged when at most ``tol``."""
    o = old.select("cluster_id", F.col("centroid").alias("_old"))
    n = new.select("cluster_id", F.col("centroid").alias("_new"))
    diffs = F.zip_with("_old", "_new", lambda a, b: F.abs(a - b))
    return (
        o.join(n, "cluster_id")
        .select("cluster_id", F.array_max(diffs).alias("max_shift"))
        .withColumn("converged", F.col("max_shift") <= F.lit(tol))
    )
