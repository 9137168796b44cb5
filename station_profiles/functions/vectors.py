"""Distance expressions between a vector column and a few centroids.

Centroids are a handful of short vectors (k times d numbers), so they travel
inside the expression as one constant array: executors evaluate distances
without a join, a broadcast or a shuffle.  The constant is held by
reference rather than spliced into generated code, so an iterative fit
whose centroids change every iteration reuses the same compiled plan, and
wide or many centroids cannot overflow the generated-method size limit.

The constant is written as one JSON text (Python's shortest round-trip
digits, which read back exactly) and parsed with ``from_json``; the
optimizer folds it into a single literal.  Building thousands of literal
columns one by one, or analysing them as SQL array constructors, costs
seconds per iteration.  Sums run in coordinate order so that results are
reproducible.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship the functions tasks run by value, so that workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS = ("l1", "l2")


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; use one of {METRICS}")
    return metric


def _number(x: float) -> str:
    x = float(x)
    if not math.isfinite(x):
        raise ValueError("centroid coordinates must be finite")
    return repr(x)


def _vector_json(centroid: Sequence[float]) -> str:
    return "[" + ",".join(_number(x) for x in centroid) + "]"


def vector_sql(centroid: Sequence[float]) -> str:
    return f"from_json('{_vector_json(centroid)}', 'array<double>')"


def vector_literal(centroid: Sequence[float]) -> Column:
    return F.expr(vector_sql(centroid))


def centroids_sql(centroids: Sequence[Sequence[float]]) -> str:
    text = "[" + ",".join(_vector_json(c) for c in centroids) + "]"
    return f"from_json('{text}', 'array<array<double>>')"


def centroids_literal(centroids: Sequence[Sequence[float]]) -> Column:
    return F.expr(centroids_sql(centroids))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _distance_sql(features: str, centroid_sql: str, metric: str) -> str:
    term = "abs(a - b)" if metric == "l1" else "(a - b) * (a - b)"
    return f"aggregate(zip_with({features}, {centroid_sql}, (a, b) -> {term}), 0D, (acc, x) -> acc + x)"


def distance(features: str, centroid: Sequence[float], metric: str) -> Column:
    """Manhattan distance, or squared Euclidean distance for ``l2``, between
    the array column named ``features`` and one centroid."""
    check_metric(metric)
    return F.expr(_distance_sql(_quote(features), vector_sql(centroid), metric))


def sq_euclidean(features: str, centroid: Sequence[float]) -> Column:
    return distance(features, centroid, "l2")


def distances(features: str, centroids: Sequence[Sequence[float]], metric: str) -> Column:
    """Array of distances to each centroid, in centroid order (squared for ``l2``)."""
    check_metric(metric)
    body = _distance_sql(_quote(features), "c", metric)
    return F.expr(f"transform({centroids_sql(centroids)}, c -> {body})")


def nearest(features: str, centroids: Sequence[Sequence[float]], metric: str) -> tuple[Column, Column]:
    """(index of the nearest centroid, its distance); the lowest index wins ties.

    For ``l2`` the returned distance is squared; callers take ``sqrt``.
    """
    dists = distances(features, centroids, metric)
    best = F.array_min(dists)
    idx = (F.array_position(dists, best) - 1).cast("int")
    return idx, best


def points_of(vectors: pa.Array, width: int) -> np.ndarray:
    """A batch of a vector column as one row of numbers a vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def distance_table(points: np.ndarray, centroids: np.ndarray, metric: str) -> np.ndarray:
    """The numbers of ``distances`` for a block of vectors inside a task: one row a
    centroid, one column a vector, added up in the same order."""
    total = np.zeros((len(centroids), len(points)))
    for i in range(centroids.shape[1]):
        gap = points[:, i] - centroids[:, i, None]
        total += np.abs(gap) if metric == "l1" else gap * gap
    return total


def least_distance(features: str, centroids: Sequence[Sequence[float]], metric: str, at_once: int = 2000) -> Column:
    """The distance to the nearest centroid (squared for ``l2``), block by block:
    for passes over very many vectors."""
    check_metric(metric)
    centres = np.array(centroids, dtype=float)

    @F.arrow_udf("double")
    def least(vectors: pa.Array) -> pa.Array:
        points = points_of(vectors, centres.shape[1])
        blocks = [distance_table(points[i : i + at_once], centres, metric).min(axis=0) for i in range(0, len(points), at_once)]
        return pa.array(np.concatenate(blocks) if blocks else [], pa.float64())

    return least(F.col(features))
