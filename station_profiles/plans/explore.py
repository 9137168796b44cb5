"""Exploration jobs: Euclidean k-means, elbow curves, cluster views and
density-based outlier scores, on profiles from readings or saved text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.operators import euclidean as eu
from station_profiles.operators import features as feat
from station_profiles.operators import kmeans as km
from station_profiles.plans.common import K, seasonal_vectors, with_centroid
from station_profiles.plans.seasonal import preset
from station_profiles.session import materialize, new_work_dir
from station_profiles.sources import profile_text, tables


def _cached(df: DataFrame) -> DataFrame:
    """Save the vectors in the shared checkpoint folder before iterating, so
    a lost executor recomputes them from the saved copy, not the readings."""
    return materialize(df)


def euclidean_kmeans_seasonal(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Seeded Euclidean k-means (k = 4) on the seasonal mean vectors:
    ``station, cluster_id, centroid``."""
    vectors = _cached(seasonal_vectors(spark, data_dir))
    model = eu.euclidean_kmeans(vectors, K, seed)
    return with_centroid(eu.labelled(vectors, model).select("station", "cluster_id"), model.centroids)


def euclidean_kmeans_preset_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean k-means from the seasonal preset centroids with the 0.001
    stopping rule: ``station, cluster_id, distance``."""
    vectors = _cached(seasonal_vectors(spark, data_dir))
    model = km.fit_kmeans(vectors, preset(spark, data_dir, "seasonal_preset"), "l2", 0.001, 100)
    return eu.labelled(vectors, model)


def elbow_curve_seasonal(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Euclidean k-means inertia on the seasonal vectors for k = 1 to 14."""
    return eu.elbow_curve(_cached(seasonal_vectors(spark, data_dir)), range(1, 15), seed)


def exclude_listed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed saved seasonal profiles without the listed stations
    (exact names; null names kept; repeats kept)."""
    parsed = profile_text.parse_seasonal(tables.profile_lines(spark, data_dir, "seasonal"))
    rows = profile_text.well_formed(parsed, "station", "temperature", "humidity")
    return feat.exclude_stations(rows, tables.excluded_stations(spark, data_dir))


def consistent_once(rows: DataFrame, value_cols: list[str], line_col: str = "line") -> DataFrame:
    """One row per station whose saved lines are all the same text; a
    station whose lines differ is left out."""
    per = rows.groupBy("station").agg(
        F.count_distinct(F.col(line_col)).alias("_versions"),
        F.first(F.struct(*value_cols)).alias("_v"),
    )
    return per.where(F.col("_versions") == 1).select("station", *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def saved_seasonal_vectors(spark: SparkSession, data_dir: str, exclude: bool = True) -> tuple[DataFrame, DataFrame]:
    """(vectors, quarantine) from saved seasonal profile lines."""
    parsed = profile_text.parse_seasonal(tables.profile_lines(spark, data_dir, "seasonal"))
    rows = profile_text.well_formed(parsed, "station", "temperature", "humidity", "line")
    profiles = consistent_once(rows, ["temperature", "humidity"])
    vectors = feat.to_features(profiles)
    if exclude:
        vectors = feat.exclude_stations(vectors, tables.excluded_stations(spark, data_dir))
    return vectors, profile_text.malformed(parsed)


def explore_profiles(
    spark: SparkSession, vectors: DataFrame, quarantine: DataFrame, out_dir: str, k: int = K, seed: int = 0, view_slots=(0, 12)
):
    """Fit, elbow curve and cluster view of saved profiles, saved below
    ``out_dir``; returns (labelled rows, model).  With fewer stations than
    ``k`` every station gets its own cluster, as the elbow curve skips k
    above the station count."""
    quarantine.write.parquet(f"{out_dir}/quarantine")
    vectors = _cached(vectors)
    k = min(k, vectors.limit(k).count())
    if k == 0:
        empty = vectors.sparkSession.createDataFrame([], "station string, cluster_id int")
        return empty, km.KMeansModel([], "l2", 0, True, [])
    model = eu.euclidean_kmeans(vectors, k, seed)
    eu.elbow_curve(vectors, range(1, 15), seed).write.parquet(f"{out_dir}/elbow_curve")
    labels = eu.labelled(vectors, model).select("station", "cluster_id")
    t, h = view_slots
    view = (
        labels.join(vectors, "station")
        .select(
            F.lit("station").alias("kind"), "station", "cluster_id",
            F.col("features").getItem(t).alias("temperature"), F.col("features").getItem(h).alias("humidity"),
        )
        .unionByName(
            spark.createDataFrame(
                [("centroid", None, i, float(c[t]), float(c[h])) for i, c in enumerate(model.centroids)],
                "kind string, station string, cluster_id int, temperature double, humidity double",
            )
        )
    )
    view.write.parquet(f"{out_dir}/cluster_view")
    return labels, model


def explore_saved_profiles(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Saved seasonal profiles, minus excluded stations, clustered by
    Euclidean k-means: ``station, cluster_id, centroid``.  Also saves the
    quarantine, the elbow curve and the January cluster view."""
    vectors, quarantine = saved_seasonal_vectors(spark, data_dir)
    out = new_work_dir(spark, "explore-seasonal")
    labels, model = explore_profiles(spark, vectors, quarantine, out, K, seed)
    return with_centroid(labels, model.centroids)


def explore_saved_annual_profiles(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Saved annual profiles clustered by Euclidean k-means:
    ``station, cluster_id, centroid_temperature, centroid_humidity``."""
    parsed = profile_text.parse_annual(tables.profile_lines(spark, data_dir, "annual"))
    rows = profile_text.well_formed(parsed, "station", "temperature", "humidity", "line")
    vectors = feat.to_features(consistent_once(rows, ["temperature", "humidity"]))
    out = new_work_dir(spark, "explore-annual")
    labels, model = explore_profiles(spark, vectors, profile_text.malformed(parsed), out, K, seed, (0, 1))
    return with_centroid(labels, model.centroids).select(
        "station", "cluster_id",
        F.col("centroid").getItem(0).alias("centroid_temperature"),
        F.col("centroid").getItem(1).alias("centroid_humidity"),
    )


def local_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local Outlier Factor of the seasonal mean vectors (30 neighbours,
    contamination 0.05): ``station, lof, anomaly``."""
    from station_profiles.operators import neighbours

    return neighbours.outlier_labels(_cached(seasonal_vectors(spark, data_dir)), 30, 0.05)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per outlier label: ``anomaly, n``."""
    from station_profiles.operators import neighbours

    return neighbours.outlier_counts(local_outlier_scores(spark, data_dir))


def approx_local_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local Outlier Factor from approximate neighbours, which share cells of random
    projections, for very many stations: ``station, lof, anomaly``."""
    from station_profiles.operators import neighbours

    return neighbours.outlier_labels(_cached(seasonal_vectors(spark, data_dir)), 30, 0.05, approximate=True)


def similar_stations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n stations whose seasonal mean profile is nearest to each station's own
    by Manhattan distance: ``station, rank, similar_station, distance``."""
    from station_profiles.operators import neighbours

    found = neighbours.nearest_neighbours(seasonal_vectors(spark, data_dir), n, metric="l1")
    return found.select("station", "rank", F.col("other").alias("similar_station"), "distance")
