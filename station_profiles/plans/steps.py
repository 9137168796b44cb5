"""Single k-means steps against the saved centroid sets, without fitting:
labelling, one update, one convergence test, member lists."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from station_profiles.operators import kmeans as km
from station_profiles.plans.common import seasonal_vectors
from station_profiles.plans.seasonal import preset


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_vectors(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def _label(spark: SparkSession, data_dir: str, seed_set: str, metric: str) -> DataFrame:
    cents = preset(spark, data_dir, seed_set)
    return km.assign_clusters(seasonal_vectors(spark, data_dir), cents, metric).select("station", "cluster_id", "distance")


def assign_preset_clusters_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest seasonal preset centroid by Manhattan distance."""
    return _label(spark, data_dir, "seasonal_preset", "l1")


def assign_preset_clusters_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest seasonal preset centroid by Euclidean distance."""
    return _label(spark, data_dir, "seasonal_preset", "l2")


def label_with_checkpoint_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label stations with the saved centroids of an earlier fit (Manhattan)."""
    return _label(spark, data_dir, "seasonal_checkpoint", "l1")


def cluster_members_preset_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member lists after labelling with the seasonal preset centroids."""
    return km.cluster_members(assign_preset_clusters_l1(spark, data_dir))


def _one_update(spark: SparkSession, data_dir: str):
    start = preset(spark, data_dir, "seasonal_preset")
    return start, km.update_centroids(_vectors(spark, data_dir), start, "l1")


def update_centroids_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Manhattan assignment and mean update from the preset centroids:
    ``cluster_id, centroid, members``."""
    return _one_update(spark, data_dir)[1]


def centroid_shift_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each preset centroid moved in its first update:
    ``cluster_id, max_shift, converged``."""
    start, new = _one_update(spark, data_dir)
    return km.centroid_shift(km.centroids_frame(spark, start), new.select("cluster_id", "centroid"), 0.001)


# Reference SQL (DuckDB) for the single steps, over views named like the tables.
def _vectors_sql() -> str:
    from station_profiles.plans.statistics import FEATURE_VECTORS_SQL

    return FEATURE_VECTORS_SQL


def _distances_sql(seed_set: str, metric: str) -> str:
    term = "abs(f[i] - c[i])" if metric == "l1" else "(f[i] - c[i]) * (f[i] - c[i])"
    total = f"list_reduce(list_transform(range(1, len(f) + 1), lambda i: {term}), lambda a, b: a + b)"
    dist = total if metric == "l1" else f"sqrt({total})"
    return f"""
WITH v AS ({_vectors_sql()}),
     c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_seeds WHERE seed_set = '{seed_set}'),
     d AS (SELECT v.station, c.cluster_id, {dist} AS distance
           FROM (SELECT station, features AS f FROM v) v, (SELECT cluster_id, centroid AS c FROM c) c)
SELECT station, cluster_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance, cluster_id) AS rn FROM d
) WHERE rn = 1
"""


ASSIGN_PRESET_L1_SQL = _distances_sql("seasonal_preset", "l1")
ASSIGN_PRESET_L2_SQL = _distances_sql("seasonal_preset", "l2")
LABEL_WITH_CHECKPOINT_SQL = _distances_sql("seasonal_checkpoint", "l1")

CLUSTER_MEMBERS_PRESET_SQL = f"""
SELECT cluster_id, list(station ORDER BY station) AS stations FROM ({ASSIGN_PRESET_L1_SQL}) GROUP BY cluster_id
"""

UPDATE_CENTROIDS_ONCE_SQL = f"""
WITH a AS ({ASSIGN_PRESET_L1_SQL}),
     v AS ({_vectors_sql()}),
     m AS (SELECT a.cluster_id, count(*) AS members,
                  [{", ".join(f"avg(v.features[{i}])" for i in range(1, 25))}] AS centroid
           FROM a JOIN v USING (station) GROUP BY a.cluster_id),
     c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_seeds WHERE seed_set = 'seasonal_preset')
SELECT c.cluster_id, coalesce(m.centroid, c.centroid) AS centroid, coalesce(m.members, 0) AS members
FROM c LEFT JOIN m USING (cluster_id)
"""

CENTROID_SHIFT_ONCE_SQL = f"""
WITH u AS ({UPDATE_CENTROIDS_ONCE_SQL}),
     c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_seeds WHERE seed_set = 'seasonal_preset')
SELECT cluster_id, max_shift, max_shift <= 0.001 AS converged FROM (
  SELECT u.cluster_id,
         list_max(list_transform(range(1, len(u.centroid) + 1), lambda i: abs(u.centroid[i] - c.centroid[i]))) AS max_shift
  FROM u JOIN c USING (cluster_id)
)
"""
