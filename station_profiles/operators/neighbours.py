"""Nearest neighbours, Local Outlier Factor and an exact distributed percentile.

Neighbours are found without comparing all pairs.  Some vectors, drawn at random,
serve as pivots, and every vector belongs to the cell of its nearest pivot.  The
nearest vectors of its own cell already bound how far away the true neighbours can
be.  By the triangle inequality no vector of a cell is nearer than the distance to
its pivot leaves open, given the cell's smallest and largest radius, so that only
cells within the bound are searched.  Equal vectors are searched for once.

``approximate=True`` bounds the work on very many stations at the price of
occasionally missing a true neighbour.  Random projections halve the vectors
again and again into small cells, in several independent ways, and vectors
that share a cell are compared.  More ways follow until they hardly find
nearer vectors, so the share of true neighbours holds at any size.

Local Outlier Factor follows Breunig, Kriegel, Ng and Sander, "LOF:
Identifying Density-Based Local Outliers" (SIGMOD 2000).
"""

from __future__ import annotations

import math
import random
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from station_profiles.functions.vectors import check_metric, distances, vector_literal
from station_profiles.session import materialize

LRD_EPSILON = 1e-10
#: Pivots of the exact search at most, and how many of the nearest cells are searched first.
MOST_PIVOTS, FIRST_CELLS = 1000, 4
#: Ways to halve the vectors that are tried at a time, and the share of nearer
#: vectors among all neighbours at which a further time is the last.
WAYS, STILL_NEARER = 8, 0.01


def _in_cells(features: DataFrame, n: int, total: int, seed: int) -> DataFrame:
    """``station, other, distance``: the n nearest in each cell a vector is in."""
    width = features.select(F.size("features").alias("w")).first().w
    rng = random.Random(seed)
    cells = features.select("station", "features", F.explode(F.array(*map(F.lit, range(WAYS)))).alias("way")).withColumn("cell", F.lit(0).cast("long"))
    for level in range(max(0, int(math.log2(total / (8 * (n + 1)))))):
        ways = F.array(*[vector_literal([rng.gauss(0, 1) for _ in range(width)]) for _ in range(WAYS)])
        along = F.aggregate(F.zip_with("features", ways[F.col("way")], lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
        placed = materialize(cells.withColumn("along", along))
        middle = placed.groupBy("way", "cell").agg(F.percentile_approx("along", 0.5, 1000).alias("middle"))
        # Equal vectors are dealt out by name, so that no cell stays large.
        coin = F.pmod(F.xxhash64("station", "way", F.lit(seed + level)), F.lit(2)) == 1
        upper = (F.col("along") > F.col("middle")) | ((F.col("along") == F.col("middle")) & coin)
        cells = placed.join(F.broadcast(middle), ["way", "cell"]).select("station", "features", "way", (F.col("cell") * 2 + upper.cast("long")).alias("cell"))

    def nearest(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("station")
        names, points, found = cell["station"].to_numpy(object), np.stack(cell["features"].to_numpy()), []
        for start in range(0, len(points), 500):
            some = points[start : start + 500]
            distance = np.zeros((len(some), len(points)))
            for k in range(points.shape[1]):
                gap = some[:, k, None] - points[:, k]
                distance += gap * gap
            np.sqrt(distance, out=distance)
            rows = np.arange(len(some))
            distance[rows, start + rows] = np.inf
            order = np.argsort(distance, axis=1, kind="stable")[:, : min(n, len(points) - 1)]
            found.append((np.repeat(names[start : start + 500], order.shape[1]), names[order].ravel(), np.take_along_axis(distance, order, 1).ravel()))
        return pd.DataFrame(dict(zip(("station", "other", "distance"), map(np.concatenate, zip(*found)))))

    return cells.groupBy("way", "cell").applyInPandas(nearest, "station string, other string, distance double")


def _approximate_neighbours(features: DataFrame, n: int, total: int) -> DataFrame:
    order = Window.partitionBy("station").orderBy("distance", "other")
    found, seed = None, 0
    while True:
        more = _in_cells(features, n, total, seed).withColumn("new", F.lit(found is not None))
        every = more if found is None else more.unionByName(found.withColumn("new", F.lit(False)).drop("rank"))
        best = every.groupBy("station", "other").agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
        last = found
        found = materialize(ranked)
        if last is not None:
            reach = last.groupBy("station").agg(F.max("distance").alias("reach"))
            nearer = found.where("new").join(reach, "station").where(F.col("distance") < F.col("reach") * (1 - 1e-9)).count()
            if nearer <= STILL_NEARER * n * total:
                return found.select("station", "other", "distance", F.col("rank").cast("int"))
        seed += 1000


def _draw_pivots(features: DataFrame, n: int, total: int) -> DataFrame:
    """``pivot, features`` of vectors drawn by a seeded hash, one for each few times n
    up to ``MOST_PIVOTS``.  Dense regions have more of them and so smaller cells."""
    count = max(1, min(total // (2 * (n + 1)), MOST_PIVOTS))
    rows = features.orderBy(F.xxhash64(F.lit(1), "station"), "station").limit(count).select("features").collect()
    return features.sparkSession.createDataFrame([(i, r.features) for i, r in enumerate(rows)], "pivot int, features array<double>")


def cells_to_search(features: DataFrame, n: int, metric: str, total: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What to compare, as tables: every vector's cell (``cell, other, of``);
    the cells of its nearest pivots, which are searched first, and the n nearest
    found there; and the further cells that may hold nearer ones."""
    pivots = _draw_pivots(features, n, total)
    centres = [r.features for r in pivots.orderBy("pivot").collect()]
    gaps = distances("features", centres, metric)
    to_pivots = F.transform(gaps, F.sqrt) if metric == "l2" else gaps
    by_distance = F.array_sort(F.transform("to_pivots", lambda d, i: F.struct(d.alias("d"), i.alias("i"))))
    placed = materialize(features.withColumn("to_pivots", to_pivots).withColumn("near", F.slice(by_distance, 1, FIRST_CELLS)).select(
        "station", "features", F.col("near")[0]["d"].alias("radius"), F.col("near")[0]["i"].alias("own"), F.col("near")["i"].alias("first")))
    members = placed.select(F.col("own").alias("cell"), F.col("station").alias("other"), F.col("features").alias("of"))
    first = placed.select("station", "features", F.lit(float("inf")).alias("bound"), F.explode("first").alias("cell"))
    near = materialize(_ranked(nearest_in_cells(first, members, n, metric), n))

    bounds = near.groupBy("station").agg(F.max("distance").alias("bound"), F.count(F.lit(1)).alias("found"))
    reach = F.when(F.col("found") >= n, F.col("bound") * (1 + 1e-9) + 1e-12).otherwise(float("inf"))
    radii = {r.own: (r.least, r.most) for r in placed.groupBy("own").agg(F.min("radius").alias("least"), F.max("radius").alias("most")).collect()}
    least, most = (vector_literal([radii.get(c, (0.0, -1.0))[k] for c in range(len(centres))]) for k in (0, 1))
    sides = F.arrays_zip(to_pivots.alias("d"), least.alias("least"), most.alias("most"), F.col("between").alias("between"))
    d, radius = (lambda x: x["d"]), F.col("radius")
    # A cell's vectors are nearer to its pivot than to the own one: half of what the
    # own pivot is nearer by lies between, or more by the plane between the two.
    beyond = (lambda x: (d(x) * d(x) - radius * radius) / (2 * x["between"] + 1e-300)) if metric == "l2" else (lambda x: (d(x) - radius) / 2)
    nearest = F.transform(sides, lambda x: F.when(x["most"] >= 0, F.greatest(d(x) - x["most"], x["least"] - d(x), beyond(x))))
    further = (placed.join(bounds, "station", "left").join(pivots.select(F.col("pivot").alias("own"), to_pivots.alias("between")), "own")
               .select("station", "features", "first", reach.alias("bound"), F.posexplode(nearest).alias("cell", "nearest"))
               .where((F.col("nearest") <= F.col("bound")) & ~F.array_contains("first", F.col("cell"))))
    return members, first, near, further.select("station", "features", "bound", "cell")


def nearest_in_cells(searches: DataFrame, members: DataFrame, n: int, metric: str, at_once: int = 50_000) -> DataFrame:
    """``station, other, distance``: the n nearest within ``bound`` in each cell that a
    vector searches.  A cell that very many search is dealt to several tasks."""
    parts = searches.select("station").distinct().count() // at_once + 1
    searches = searches.withColumn("part", F.pmod(F.xxhash64("station"), F.lit(parts)))
    members = members.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def compare(searching: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("other")
        names, found = cell["other"].to_numpy(object), []
        of = np.stack(cell["of"].to_numpy()) if len(cell) else np.empty((0, 0))
        for start in range(0, len(searching) if len(cell) else 0, 1000):
            some = searching.iloc[start : start + 1000]
            points, stations = np.stack(some["features"].to_numpy()), some["station"].to_numpy(object)
            distance = np.zeros((len(some), len(of)))
            for k in range(of.shape[1]):
                gap = points[:, k, None] - of[:, k]
                distance += np.abs(gap) if metric == "l1" else gap * gap
            if metric == "l2":
                np.sqrt(distance, out=distance)
            distance[(distance > some["bound"].to_numpy()[:, None]) | (stations[:, None] == names)] = np.inf
            order = np.argsort(distance, axis=1, kind="stable")[:, :n]
            rows, columns = np.nonzero(np.isfinite(np.take_along_axis(distance, order, 1)))
            others = order[rows, columns]
            found.append((stations[rows], names[others], distance[rows, others]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, object), np.empty(0, object), np.empty(0)]
        return pd.DataFrame({c: pd.Series(v, dtype=v.dtype) for c, v in zip(("station", "other", "distance"), columns)})

    return searches.groupBy("cell", "part").cogroup(members.groupBy("cell", "part")).applyInPandas(
        compare, "station string, other string, distance double")


def _ranked(pairs: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("station").orderBy("distance", "other")
    return pairs.select("station", "other", "distance").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _exact_neighbours(features: DataFrame, n: int, total: int, metric: str) -> DataFrame:
    members, _, near, further = cells_to_search(features, n, metric, total)
    return _ranked(near.drop("rank").unionByName(nearest_in_cells(further, members, n, metric)), n)


def _neighbours_with_twins(features: DataFrame, n: int, metric: str) -> DataFrame:
    """Neighbours where vectors repeat: those of each distinct vector, then the
    first names that have it."""
    by_name = Window.partitionBy("features").orderBy("station")
    first = materialize(features.withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= n + 1))
    distinct = materialize(first.where("place = 1").select("station", "features"))
    total = distinct.count()
    own = distinct.select("station", F.col("station").alias("other"), F.lit(0.0).alias("distance"))
    if total > 1:
        own = own.unionByName(_exact_neighbours(distinct, min(n, total - 1), total, metric).drop("rank"))
    names = first.join(distinct.select("features", F.col("station").alias("twin")), "features").select("twin", F.col("station").alias("name"))
    around = _ranked(own.join(names, own.other == names.twin).select("station", F.col("name").alias("other"), "distance"), n + 1)
    member = features.join(distinct.select("features", F.col("station").alias("twin")), "features").select(F.col("station").alias("name"), "twin")
    pairs = member.join(around, member.twin == around.station).where("name <> other")
    return _ranked(pairs.select(F.col("name").alias("station"), "other", "distance"), n)


def nearest_neighbours(features: DataFrame, n: int, approximate: bool = False, metric: str = "l2") -> DataFrame:
    """``station, other, distance, rank`` (rank 1..n): each station's n nearest
    other stations, ties broken by station, by Euclidean or Manhattan (``l1``)
    distance.  The approximate search knows Euclidean distance only."""
    check_metric(metric)
    features = materialize(features.select("station", "features"))
    total = features.count()
    n = min(n, total - 1)
    if n < 1:
        return features.sparkSession.createDataFrame([], "station string, other string, distance double, rank int")
    names, vectors = features.agg(F.countDistinct("station"), F.countDistinct("features")).first()
    if names < total:
        raise ValueError("station names must be unique")
    if approximate:
        if metric != "l2":
            raise ValueError("the approximate search uses Euclidean distance")
        return _approximate_neighbours(features, n, total)
    found = _exact_neighbours(features, n, total, metric) if vectors == total else _neighbours_with_twins(features, n, metric)
    return materialize(found.select("station", "other", "distance", F.col("rank").cast("int")))


def local_outlier_factor(features: DataFrame, n_neighbors: int = 30, approximate: bool = False) -> DataFrame:
    """``station, lof`` with ``n = min(n_neighbors, stations - 1)``:

    * ``reach(p, o) = max(d(p, o), kdist(o))``, kdist = distance to o's n-th neighbour;
    * ``lrd(p) = 1 / (mean reach(p, o) + 1e-10)``;
    * ``lof(p) = mean lrd(o) over p's neighbours / lrd(p)``.
    """
    nb = nearest_neighbours(features, n_neighbors, approximate).persist(StorageLevel.MEMORY_AND_DISK)
    kdist = nb.groupBy("station").agg(F.max("distance").alias("kdist"))
    reach = nb.join(kdist.select(F.col("station").alias("other"), "kdist"), "other").select(
        "station", "other", F.greatest("distance", "kdist").alias("reach")
    )
    lrd = reach.groupBy("station").agg((F.lit(1.0) / (F.avg("reach") + F.lit(LRD_EPSILON))).alias("lrd"))
    neigh_lrd = nb.join(lrd.select(F.col("station").alias("other"), F.col("lrd").alias("olrd")), "other")
    mean_lrd = neigh_lrd.groupBy("station").agg(F.avg("olrd").alias("mean_olrd"))
    return mean_lrd.join(lrd, "station").select("station", (F.col("mean_olrd") / F.col("lrd")).alias("lof"))


def exact_percentile(df: DataFrame, col: str, q: float) -> float | None:
    """Exact percentile with linear interpolation between ranks, computed
    without gathering the column in one place.

    An approximate quantile summary brackets the wanted ranks, a count gives
    the rank of the bracket's lower end, and only the values inside the
    bracket (a small fraction of the column) are sorted, equal ones as one row
    with their count.  If the bracket misses, it widens and tries again.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must be within [0, 1]")
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    total = vals.count()
    if total == 0:
        return None
    pos = q * (total - 1)
    lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
    frac = pos - lo_rank
    delta = 0.002
    while True:
        qlo, qhi = max(0.0, q - delta), min(1.0, q + delta)
        a, b = vals.agg(F.percentile_approx("v", [qlo, qhi], 10000).alias("p")).first().p
        if qlo == 0.0:
            a = vals.agg(F.min("v")).first()[0]
        if qhi == 1.0:
            b = vals.agg(F.max("v")).first()[0]
        below = vals.where(F.col("v") < F.lit(a)).count()
        inside = vals.where((F.col("v") >= F.lit(a)) & (F.col("v") <= F.lit(b))).groupBy("v").count().orderBy("v").collect()
        ends = list(accumulate((r["count"] for r in inside), initial=below))
        if below <= lo_rank and ends[-1] > hi_rank:
            v_lo, v_hi = (inside[bisect_right(ends, rank) - 1].v for rank in (lo_rank, hi_rank))
            return v_lo + frac * (v_hi - v_lo)
        delta *= 4


def outlier_labels(features: DataFrame, n_neighbors: int = 30, contamination: float = 0.05, approximate: bool = False) -> DataFrame:
    """``station, lof, anomaly``: -1 when lof is strictly above the
    ``1 - contamination`` percentile of all scores, else 1."""
    scores = local_outlier_factor(features, n_neighbors, approximate).persist(StorageLevel.MEMORY_AND_DISK)
    cut = exact_percentile(scores, "lof", 1.0 - contamination)
    return scores.select(
        "station", "lof", F.when(F.col("lof") > F.lit(cut), F.lit(-1)).otherwise(F.lit(1)).alias("anomaly")
    )


def outlier_counts(labels: DataFrame) -> DataFrame:
    """``anomaly, n``: stations per label."""
    return labels.groupBy("anomaly").agg(F.count(F.lit(1)).alias("n"))
