"""From a folder of raw CSV files to saved climate clusters, in one call.

The files may come from any feed and write times either way; files delivered
twice count once.  Each stage is a table below the run folder, in this order:

1. ``settings``      - what the run was asked for;
2. ``repeated``      - files left out because an equal one is there;
3. ``readings``      - parsed lines of the other files;
4. ``quarantine``    - malformed lines and the reason;
5. ``monthly_stats`` - one row per station and month of the year;
6. ``profiles``      - one seasonal profile per station;
7. ``centroids``     - every iteration's centroids;
8. ``assignments``   - station, cluster_id, distance;
9. ``members``       - one row per non-empty cluster.

Calling the job again with the same run folder takes up saved stages, and the
fit goes on from its last saved centroids, so that a stopped run costs only what
it had not saved.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.functions.calendar import DAY_FIRST_MINUTE, ISO_MINUTE
from station_profiles.operators import features as feat
from station_profiles.operators import kmeans as km
from station_profiles.operators import quality, stats
from station_profiles.plans.common import MAX_ITER, TOL
from station_profiles.plans.seasonal import preset
from station_profiles.session import new_work_dir
from station_profiles.sources import reading_lines, tables
from station_profiles.sources.stages import SavedStages
from station_profiles.sources.store import new_load_id, path_exists

HISTORY = "cluster_id int, centroid array<double>, members bigint, attempt string, iteration int"


def _parsed(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Lines of all files but the repeated ones.  Only malformed lines keep their text."""
    kept = lines.select("batch_id", "line_no", "line").join(repeated, "batch_id", "left_anti")
    parsed = reading_lines.parse_lines(kept, (ISO_MINUTE, DAY_FIRST_MINUTE))
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def saved_centroids(spark: SparkSession, folder: str, k: int) -> tuple[int, list[list[list[float]]]]:
    """The last iteration up to which a run saved all centroids, with those of
    the iteration before (if any) and its own; -1 and none without a save."""
    if not path_exists(spark, folder):
        return -1, []
    history = spark.read.schema(HISTORY).parquet(folder)
    whole = history.groupBy("iteration", "attempt").count().where(F.col("count") == k)
    by_iteration = {r.iteration: r.attempt for r in whole.groupBy("iteration").agg(F.max("attempt").alias("attempt")).collect()}
    last = -1
    while last + 1 in by_iteration:
        last += 1
    return last, [
        km.collect_centroids(history.where((F.col("iteration") == i) & (F.col("attempt") == by_iteration[i])))
        for i in range(max(last - 1, 0), last + 1)]


def continue_fit(vectors: DataFrame, start: list[list[float]], folder: str, tol: float = TOL, max_iter: int = MAX_ITER) -> list[list[float]]:
    """The labelling centroids of a fit that saves every iteration below
    ``folder`` and takes up what earlier calls saved there."""
    last, saved = saved_centroids(vectors.sparkSession, folder, len(start))
    if len(saved) == 2 and max(km.max_shift(*saved)) <= tol:
        return saved[0]  # the fit had converged
    history_dir = f"{folder}/attempt={new_load_id()}"
    return km.fit_kmeans(vectors, saved[-1] if saved else start, "l1", tol, max_iter, max(last, 0), history_dir).centroids


def cluster_files(
    spark: SparkSession,
    lines: DataFrame | str,
    run_dir: str,
    start: list[list[float]],
    method: str = "mean",
    tol: float = TOL,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Cluster the stations of raw files; returns ``cluster_id, stations``.

    ``lines`` is the folder of the files or a table ``batch_id, line_no, line``,
    ``start`` the first centroids and ``method`` the monthly statistic.  A run
    that stopped continues when it is called again with the same ``run_dir``;
    other settings in the same folder are an error.  Files that arrive later
    need a new run folder."""
    stats.check_method(method)
    stages = SavedStages(spark, run_dir)
    asked = json.dumps([method, [list(map(float, c)) for c in start], tol, max_iter])
    settings = stages.save("settings", lambda: spark.createDataFrame([(asked,)], "settings string").coalesce(1))
    if settings.first().settings != asked:
        raise ValueError(f"{run_dir} holds a run with other settings")
    if isinstance(lines, str):
        lines = reading_lines.read_line_files(spark, lines)

    repeated = stages.save("repeated", lambda: quality.duplicate_files(lines))
    parsed = stages.save("readings", lambda: _parsed(lines, repeated))
    stages.save("quarantine", lambda: reading_lines.quarantined(parsed))
    monthly = stages.save("monthly_stats", lambda: stats.monthly_stats(reading_lines.accepted(parsed), method))
    profiles = stages.save("profiles", lambda: stats.seasonal_profiles(monthly))

    def assign() -> DataFrame:
        vectors = feat.to_features(profiles).persist(StorageLevel.MEMORY_AND_DISK)
        return km.assign_clusters(vectors, continue_fit(vectors, start, f"{stages.path}/centroids", tol, max_iter)).drop("features")

    assignments = stages.save("assignments", assign)
    return stages.save("members", lambda: km.cluster_members(assignments))


def cluster_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's raw files clustered by monthly means from the preset
    centroids: ``cluster_id, stations`` of each non-empty cluster."""
    start = preset(spark, data_dir, "seasonal_preset")
    return cluster_files(spark, tables.archive_lines(spark, data_dir), new_work_dir(spark, "file-archive"), start)
