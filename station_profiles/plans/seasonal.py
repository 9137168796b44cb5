"""Seasonal clustering jobs: monthly profiles, Manhattan k-means, members.

Each public function takes ``(spark, data_dir)``, writes its stages into a
fresh folder below the session's checkpoint folder and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.operators import kmeans as km
from station_profiles.plans.clustering_job import run_clustering
from station_profiles.functions.vectors import nearest
from station_profiles.plans.common import K, with_centroid
from station_profiles.session import new_work_dir
from station_profiles.sources import tables


def preset(spark: SparkSession, data_dir: str, seed_set: str) -> list[list[float]]:
    return km.collect_centroids(km.preset_centroids(tables.centroid_seeds(spark, data_dir), seed_set))


def seasonal_run(spark: SparkSession, data_dir: str, method: str = "mean", init="preset", obs=None, out=None, **kw):
    if isinstance(init, str) and init == "preset":
        init = preset(spark, data_dir, "seasonal_preset")
    out = out or new_work_dir(spark, f"seasonal-{method}")
    obs = tables.observations(spark, data_dir) if obs is None else obs
    return run_clustering(spark, obs, out, "seasonal", method, init, **kw)


def observations_from_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse every raw reading line; the malformed ones are saved with their
    reason to ``out_dir/quarantine`` and the accepted ones returned."""
    from station_profiles.sources import reading_lines

    parsed = reading_lines.parse_lines(tables.reading_lines(spark, data_dir))
    parsed.write.parquet(f"{out_dir}/parsed_lines")
    saved = spark.read.parquet(f"{out_dir}/parsed_lines")
    reading_lines.quarantined(saved).select("batch_id", "line_no", "line", "reason").write.parquet(f"{out_dir}/quarantine")
    return reading_lines.accepted(saved).select("station", "ts", "temperature", "humidity")


def seasonal_clusters_from_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal mean job from raw CSV reading lines: malformed lines
    quarantined, then monthly means, preset seeds, member lists."""
    out = new_work_dir(spark, "seasonal-lines")
    obs = observations_from_lines(spark, data_dir, out)
    return seasonal_run(spark, data_dir, "mean", obs=obs, out=f"{out}/job").members


def approx_median_seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal job on approximate monthly medians (bounded rank error, fixed
    memory per group) with the preset seeds: ``cluster_id, stations``."""
    return seasonal_run(spark, data_dir, "approx_median").members


def seasonal_clusters(spark: SparkSession, data_dir: str, method: str = "mean") -> DataFrame:
    """Members of each non-empty cluster after the seasonal job with the
    preset seeds and the given monthly statistic."""
    return seasonal_run(spark, data_dir, method).members


def seasonal_clusters_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal job on monthly mean profiles: ``cluster_id, stations``."""
    return seasonal_clusters(spark, data_dir, "mean")


def seasonal_clusters_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal job on exact monthly median profiles: ``cluster_id, stations``."""
    return seasonal_clusters(spark, data_dir, "median")


def seasonal_clusters_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal job on monthly minimum profiles: ``cluster_id, stations``."""
    return seasonal_clusters(spark, data_dir, "min")


def seasonal_clusters_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal job on monthly maximum profiles: ``cluster_id, stations``."""
    return seasonal_clusters(spark, data_dir, "max")


def labelled_with_centroids(run) -> DataFrame:
    return with_centroid(run.assignments.select("station", "cluster_id"), run.model.centroids)


def seasonal_clusters_random_init(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Seasonal mean job from k = 4 stations drawn with ``seed``:
    ``station, cluster_id, centroid`` (the centroid that labelled it)."""
    run = seasonal_run(spark, data_dir, "mean", init="random", k=K, seed=seed)
    return labelled_with_centroids(run)


def resume_seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish an interrupted seasonal mean fit from its saved centroids:
    ``station, cluster_id``.  Numbering continues after the saved iteration
    and the iteration cap still counts from iteration 1."""
    seeds = tables.centroid_seeds(spark, data_dir)
    start = km.collect_centroids(km.preset_centroids(seeds, "seasonal_checkpoint"))
    done = km.seed_iteration(seeds, "seasonal_checkpoint")
    run = seasonal_run(spark, data_dir, "mean", init=start, start_iteration=done)
    return run.assignments.select("station", "cluster_id")


def seasonal_clusters_excluding_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mean job without the stations on the exclusion list
    (exact names): ``cluster_id, stations``."""
    excluded = tables.excluded_stations(spark, data_dir)
    return seasonal_run(spark, data_dir, "mean", exclude=excluded).members


def manhattan_kmeans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every iteration's centroids of the seasonal mean fit, iteration 0
    holding the presets: ``iteration, cluster_id, centroid, members``."""
    run = seasonal_run(spark, data_dir, "mean")
    return km.read_centroid_history(spark, f"{run.out_dir}/centroids")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cluster quality of the seasonal mean fit: size, mean and largest
    Manhattan distance to the labelling centroid, squared-error inertia.
    Empty clusters appear with size 0."""
    run = seasonal_run(spark, data_dir, "mean")
    from station_profiles.functions.vectors import sq_euclidean

    cents = run.model.centroids
    sq = F.lit(None).cast("double")
    for i, c in enumerate(cents):
        sq = F.when(F.col("cluster_id") == i, sq_euclidean("features", c)).otherwise(sq)
    labelled = km.assign_clusters(run.features, cents, "l1").withColumn("sq", sq)
    per = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        F.sum("sq").alias("inertia"),
    )
    ids = spark.createDataFrame([(i,) for i in range(len(cents))], "cluster_id int")
    return ids.join(per, "cluster_id", "left").select(
        "cluster_id",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        "mean_distance",
        "max_distance",
        F.coalesce("inertia", F.lit(0.0)).alias("inertia"),
    )


def cluster_view_month(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    """Rows behind a per-month scatter plot of the seasonal mean fit: each
    station (``kind`` station) and each centroid (``kind`` centroid) with the
    temperature and humidity of month ``month``."""
    if not 1 <= month <= 12:
        raise ValueError("month must be 1-12")
    run = seasonal_run(spark, data_dir, "mean")
    return cluster_view(spark, run, month - 1, month + 11)


def cluster_view(spark: SparkSession, run, t_slot: int, h_slot: int) -> DataFrame:
    lab = km.assign_clusters(run.features, run.model.centroids, "l1")
    points = lab.select(
        F.lit("station").alias("kind"),
        "station",
        "cluster_id",
        F.col("features").getItem(t_slot).alias("temperature"),
        F.col("features").getItem(h_slot).alias("humidity"),
    )
    cents = spark.createDataFrame(
        [("centroid", None, i, float(c[t_slot]), float(c[h_slot])) for i, c in enumerate(run.model.centroids)],
        "kind string, station string, cluster_id int, temperature double, humidity double",
    )
    return points.unionByName(cents)


def compare_mean_median_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulation of the mean and median seasonal clusterings:
    ``mean_cluster, median_cluster, stations``."""
    mean = seasonal_run(spark, data_dir, "mean").assignments
    median = seasonal_run(spark, data_dir, "median").assignments
    return (
        mean.select("station", F.col("cluster_id").alias("mean_cluster"))
        .join(median.select("station", F.col("cluster_id").alias("median_cluster")), "station")
        .groupBy("mean_cluster", "median_cluster")
        .agg(F.count(F.lit(1)).alias("stations"))
    )


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network of the station registry: stations registered, reporting
    (named byte for byte in readings), eligible for clustering (complete
    seasonal mean vector) and labelled into each cluster of the seasonal mean
    fit: ``network, registered, reporting, eligible, cluster_0 .. cluster_3``."""
    run = seasonal_run(spark, data_dir, "mean")
    registry = tables.stations(spark, data_dir).select("station", "network")
    reporting = tables.readings(spark, data_dir).select("station").distinct().withColumn("_reports", F.lit(1))
    labels = run.assignments.select("station", "cluster_id")
    joined = registry.join(reporting, "station", "left").join(labels, "station", "left")
    k = len(run.model.centroids)
    return joined.groupBy("network").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count("_reports").alias("reporting"),
        F.count("cluster_id").alias("eligible"),
        *[F.count(F.when(F.col("cluster_id") == i, 1)).alias(f"cluster_{i}") for i in range(k)],
    )


def cluster_stability(spark: SparkSession, data_dir: str, runs: int = 5, seed: int = 0) -> DataFrame:
    """How settled the preset seasonal mean clustering is: ``runs`` fits from
    seeded random starts run together with the preset fit; each run's
    cluster ids are matched to the preset fit's by the permutation with the
    largest overlap, and per station ``agreeing_runs`` counts the runs that
    put it in its preset cluster.  Columns ``station, preset_cluster,
    agreeing_runs, runs``."""
    import itertools

    run = seasonal_run(spark, data_dir, "mean")
    vectors = run.features
    k = len(run.model.centroids)
    starts = [km.collect_centroids(km.sample_centroids(vectors, k, seed + r)) for r in range(runs)]
    models = km.fit_many(vectors, starts, "l1")
    preset_idx, _ = nearest("features", run.model.centroids, "l1")
    labelled = vectors.select("station", preset_idx.alias("preset_cluster"),
                              *[nearest("features", m.centroids, "l1")[0].alias(f"r{i}") for i, m in enumerate(models)]).persist()
    # Overlap of every run's clusters with the preset clusters: runs * k * k counts.
    pairs = F.inline(F.array(*[F.struct(F.lit(i).alias("run"), F.col(f"r{i}").alias("c")) for i in range(runs)]))
    overlap = {
        (r.run, r.preset_cluster, r.c): r["count"]
        for r in labelled.select("preset_cluster", pairs).groupBy("run", "preset_cluster", "c").count().collect()
    }
    agree = F.lit(0)
    for i in range(runs):
        best = max(itertools.permutations(range(k)),
                   key=lambda perm: sum(overlap.get((i, perm[c], c), 0) for c in range(k)))
        mapped = F.element_at(F.array(*[F.lit(p) for p in best]), F.col(f"r{i}") + 1)
        agree = agree + (mapped == F.col("preset_cluster")).cast("int")
    return labelled.select("station", "preset_cluster", agree.alias("agreeing_runs"), F.lit(runs).alias("runs"))
