"""Climate clusters beyond the stations and years that a fit saw: stations with
missing months, a later period, and the published station registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.functions.vectors import centroids_sql
from station_profiles.operators import features as feat
from station_profiles.operators import kmeans as km
from station_profiles.operators import merge, quality, stats
from station_profiles.operators.readings import MEASURES, drop_missing, with_period
from station_profiles.plans.seasonal import preset, seasonal_run
from station_profiles.session import materialize, new_work_dir
from station_profiles.sources import tables


def assign_by_known_slots(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """``station, slots, cluster_id, distance`` for vectors with holes.

    A slot is usable if it holds a finite number.  The nearest centroid is the
    one with the least mean absolute difference over the usable slots, the lowest
    id on ties; a vector without any has neither cluster nor distance."""
    known = F.transform("features", lambda x: F.when(F.abs(x) < float("inf"), x))
    slots = F.size(F.filter("known", lambda x: x.isNotNull()))
    means = F.expr(f"transform({centroids_sql(centroids)}, c -> aggregate(zip_with(known, c, (a, b) -> "
                   "coalesce(abs(a - b), 0D)), 0D, (total, x) -> total + x) / slots)")
    least = F.array_min("means")
    return (vectors.select("station", known.alias("known")).withColumn("slots", slots)
            .withColumn("means", F.when(F.col("slots") > 0, means))
            .select("station", "slots", (F.array_position("means", least) - 1).cast("int").alias("cluster_id"), least.alias("distance")))


def label_incomplete_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the stations that the seasonal mean fit left out, judged by
    the months they have: ``station, slots, cluster_id, distance``."""
    run = seasonal_run(spark, data_dir, "mean")
    others = feat.with_features(run.profiles).where(F.col("problem").isNotNull())
    return assign_by_known_slots(others, run.model.centroids)


def period_profiles(obs: DataFrame, split: str) -> DataFrame:
    """Seasonal mean profiles before and from ``split`` on, side by side:
    ``station`` and two 12-slot arrays for each period, from one aggregation."""
    early = F.col("ts") < F.lit(split).cast("timestamp_ntz")
    monthly = with_period(drop_missing(obs), "month").groupBy("station", "month").agg(
        *[F.avg(F.when(early, F.col(m))).alias(f"early_{m}") for m in MEASURES],
        *[F.avg(F.when(~early, F.col(m))).alias(f"late_{m}") for m in MEASURES])
    return stats.seasonal_profiles(monthly, tuple(f"{p}_{m}" for p in ("early", "late") for m in MEASURES))


def zone_shifts(obs: DataFrame, start: list[list[float]], out_dir: str, split: str = "2020-01-01 00:00") -> DataFrame:
    """Fit the profiles before ``split`` and label those since with the same
    centroids: ``station, early_cluster, late_cluster, shift`` for stations with
    a whole profile in both periods.  ``shift`` is the summed absolute difference
    of the two.  The fit's centroids are saved to ``out_dir/early_centroids``."""
    path = f"{out_dir}/profiles"
    period_profiles(obs, split).write.parquet(path)
    profiles = obs.sparkSession.read.parquet(path)
    early, late = (feat.to_features(profiles, tuple(f"{p}_{m}" for m in MEASURES)) for p in ("early", "late"))
    early = materialize(early)
    model = km.fit_kmeans(early, start, history_dir=f"{out_dir}/centroids")
    model.centroids_df(obs.sparkSession).coalesce(1).write.parquet(f"{out_dir}/early_centroids")
    labelled = [km.assign_clusters(v, model.centroids).select("station", F.col("cluster_id").alias(f"{p}_cluster"), F.col("features").alias(p))
                for p, v in (("early", early), ("late", late))]
    shift = F.aggregate(F.zip_with("early", "late", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda total, x: total + x)
    return labelled[0].join(labelled[1], "station").select("station", "early_cluster", "late_cluster", shift.alias("shift"))


def climate_zone_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and their clusters before and since 2020, by the earlier fit."""
    return zone_shifts(tables.observations(spark, data_dir), preset(spark, data_dir, "seasonal_preset"), new_work_dir(spark, "zone-shifts"))


def resolve_stations(readings: DataFrame, registry: DataFrame, out_dir: str) -> DataFrame:
    """Readings under their registered station names.

    A name stands for the registered one that equals it, else for the only one
    that does after normalisation; readings under other names are left out and
    those names saved to ``out_dir/unknown_names``."""
    quality.unregistered_station_names(readings, registry).write.parquet(f"{out_dir}/other_names")
    others = readings.sparkSession.read.parquet(f"{out_dir}/other_names")
    others.where("likely_match is null").select("station", "rows").write.parquet(f"{out_dir}/unknown_names")
    names = (registry.select("station", F.col("station").alias("registered")).distinct()
             .union(others.where("likely_match is not null").select("station", "likely_match")))
    return readings.join(names, "station").drop("station").withColumnRenamed("registered", "station")


def publish_catalogue(readings: DataFrame, registry: DataFrame, start: list[list[float]], out_dir: str) -> DataFrame:
    """The registry with each station's climate cluster, from corrected readings.

    Names are resolved before versions are merged, so a correction sent under a
    misspelt name still replaces the first delivery.  Saves the corrected
    readings and the catalogue below ``out_dir`` and returns the latter:
    ``station, network, readings, months, cluster_id``."""
    spark = readings.sparkSession
    merge.latest_versions(resolve_stations(readings, registry, out_dir)).write.parquet(f"{out_dir}/corrected_readings")
    corrected = spark.read.parquet(f"{out_dir}/corrected_readings")
    stats.monthly_stats(corrected, "mean", with_count=True).write.parquet(f"{out_dir}/monthly_stats")
    monthly = spark.read.parquet(f"{out_dir}/monthly_stats")
    vectors = materialize(feat.to_features(stats.seasonal_profiles(monthly)))
    clusters = km.assign_clusters(vectors, km.fit_kmeans(vectors, start, history_dir=f"{out_dir}/centroids").centroids)
    used = monthly.groupBy("station").agg(F.sum("n").alias("readings"), F.count(F.lit(1)).cast("int").alias("months"))
    catalogue = (registry.select("station", "network").join(used, "station", "left")
                 .join(clusters.select("station", "cluster_id"), "station", "left").fillna(0, ["readings", "months"]))
    catalogue.write.parquet(f"{out_dir}/catalogue")
    return spark.read.parquet(f"{out_dir}/catalogue")


def station_climate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station registry with readings used, months covered and cluster."""
    return publish_catalogue(tables.readings(spark, data_dir), tables.stations(spark, data_dir),
                             preset(spark, data_dir, "seasonal_preset"), new_work_dir(spark, "catalogue"))


def climate_trends(obs: DataFrame, start: list[list[float]], out_dir: str) -> DataFrame:
    """``cluster_id, year, stations, temperature, humidity`` of each cluster of the
    seasonal mean fit.

    A station's year counts by how far its months depart from the station's own
    normals, so stations and months that come and go don't shift a cluster's
    level.  The readings are aggregated once, by station, year and month."""
    sums = [F.sum(m).alias(m) for m in MEASURES]
    with_period(drop_missing(obs), "both").groupBy("station", "year", "month").agg(*sums, F.count(F.lit(1)).alias("n")).write.parquet(f"{out_dir}/sums")
    yearly = obs.sparkSession.read.parquet(f"{out_dir}/sums")
    normals = materialize(yearly.groupBy("station", "month").agg(*[(F.sum(m) / F.sum("n")).alias(m) for m in MEASURES]))
    vectors = materialize(feat.to_features(stats.seasonal_profiles(normals)))
    clusters = materialize(km.assign_clusters(vectors, km.fit_kmeans(vectors, start, history_dir=f"{out_dir}/centroids").centroids).select("station", "cluster_id"))
    levels = normals.join(clusters, "station").groupBy("cluster_id").agg(*[F.avg(m).alias(f"normal_{m}") for m in MEASURES])
    departures = (yearly.join(normals.select("station", "month", *[F.col(m).alias(f"normal_{m}") for m in MEASURES]), ["station", "month"])
                  .groupBy("station", "year").agg(*[F.avg(F.col(m) / F.col("n") - F.col(f"normal_{m}")).alias(m) for m in MEASURES]))
    years = departures.join(clusters, "station").groupBy("cluster_id", "year").agg(F.count(F.lit(1)).alias("stations"), *[F.avg(m).alias(m) for m in MEASURES])
    return years.join(levels, "cluster_id").select("cluster_id", "year", "stations", *[(F.col(m) + F.col(f"normal_{m}")).alias(m) for m in MEASURES])


def cluster_climate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each climate cluster's temperature and humidity develop over the years."""
    return climate_trends(tables.observations(spark, data_dir), preset(spark, data_dir, "seasonal_preset"), new_work_dir(spark, "trends"))
