"""Jobs that add to the readings or take some back, and bring the profiles along."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.functions.calendar import DAY_FIRST_MINUTE, ISO_MINUTE
from station_profiles.operators import features as feat
from station_profiles.operators import kmeans as km
from station_profiles.operators import merge, stats
from station_profiles.operators.readings import MEASURES, drop_missing, with_period
from station_profiles.plans.seasonal import preset
from station_profiles.session import materialize, new_work_dir
from station_profiles.sources import reading_lines, tables

OBSERVATION = ("station", "ts", *MEASURES)


def backfill(readings: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Add the readings of raw archive lines at times for which a station has no
    complete reading.  Returns the combined readings with the mark ``added``.

    Saves the malformed lines to ``out_dir/quarantine`` and the result to
    ``out_dir/combined``.  Lines that repeat a reading add it once.  A further run on
    the combined readings adds nothing, as their times are taken."""
    spark = readings.sparkSession
    reading_lines.parse_lines(lines, (ISO_MINUTE, DAY_FIRST_MINUTE)).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    reading_lines.quarantined(parsed).write.parquet(f"{out_dir}/quarantine")
    complete = drop_missing(readings).select(*OBSERVATION)
    archived = drop_missing(reading_lines.accepted(parsed)).select(*OBSERVATION).distinct()
    new = archived.join(complete.select("station", "ts").distinct(), ["station", "ts"], "left_anti")
    combined = complete.withColumn("added", F.lit(False)).unionByName(new.withColumn("added", F.lit(True)))
    combined.write.parquet(f"{out_dir}/combined")
    return spark.read.parquet(f"{out_dir}/combined")


def backfill_gains(combined: DataFrame, start: list[list[float]], out_dir: str) -> DataFrame:
    """What each station gained, and its cluster in a fit of the combined readings:
    ``station, added, months_before, months_after, cluster_id``.  Saves the members
    of the clusters to ``out_dir/members``."""
    monthly = materialize(with_period(combined, "month").groupBy("station", "month").agg(
        *[F.avg(m).alias(m) for m in MEASURES], F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("before")))
    vectors = materialize(feat.to_features(stats.seasonal_profiles(monthly)))
    clusters = km.assign_clusters(vectors, km.fit_kmeans(vectors, start, history_dir=f"{out_dir}/centroids").centroids)
    km.cluster_members(clusters).write.parquet(f"{out_dir}/members")
    gains = monthly.groupBy("station").agg(
        F.sum("added").alias("added"), F.count_if(F.col("before") > 0).cast("int").alias("months_before"), F.count(F.lit(1)).cast("int").alias("months_after"))
    return gains.join(clusters.select("station", "cluster_id"), "station", "left")


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the readings' gaps from the archive's raw files."""
    out = new_work_dir(spark, "backfill")
    combined = backfill(tables.readings(spark, data_dir), tables.archive_lines(spark, data_dir), out)
    return backfill_gains(combined, preset(spark, data_dir, "seasonal_preset"), out)


def withdraw(readings: DataFrame, start: str, end: str, out_dir: str) -> DataFrame:
    """Take back what arrived from ``start`` up to ``end`` and return to the older
    versions: ``station, withdrawn_rows, times_lost, times_kept, temperature,
    humidity`` for each station concerned, with its corrected profile.

    Saves the withdrawn rows to ``out_dir/quarantine``, the current version of all
    other readings to ``out_dir/current`` and the corrected profiles to
    ``out_dir/profiles``; profiles of other stations stay as they are.  One
    aggregation by station and time gives both the versions and the losses."""
    spark = readings.sparkSession
    withdrawn = (F.col("ingested_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ingested_at") < F.lit(end).cast("timestamp_ntz"))
    readings.where(withdrawn).write.parquet(f"{out_dir}/quarantine")
    version = F.struct(*[F.col(c) for c in merge.ORDER])
    readings.groupBy("station", "ts").agg(
        F.max(F.when(~withdrawn, version)).alias("current"), F.count_if(withdrawn).alias("withdrawn")).write.parquet(f"{out_dir}/versions")
    versions = spark.read.parquet(f"{out_dir}/versions")
    versions.where("current is not null").select("station", "ts", "current.*").select(*merge.STORE_COLUMNS).write.parquet(f"{out_dir}/current")
    kept = F.col("current").isNotNull()
    touched = materialize(versions.where("withdrawn > 0").groupBy("station").agg(
        F.sum("withdrawn").alias("withdrawn_rows"), F.count_if(~kept).alias("times_lost"), F.count_if(kept).alias("times_kept")))
    current = spark.read.parquet(f"{out_dir}/current").join(touched, "station", "left_semi")
    profiles = stats.seasonal_profiles(stats.monthly_stats(current))
    holes = F.array_repeat(F.lit(None).cast("double"), 12)
    touched.join(profiles, "station", "left").select(
        *touched.columns, *[F.coalesce(m, holes).alias(m) for m in MEASURES]).write.parquet(f"{out_dir}/profiles")
    return spark.read.parquet(f"{out_dir}/profiles")


def withdraw_faulty_deliveries(spark: SparkSession, data_dir: str, start: str = "2021-03-01 00:00", end: str = "2021-04-01 00:00") -> DataFrame:
    """Take back the deliveries of a faulty period."""
    return withdraw(tables.readings(spark, data_dir), start, end, new_work_dir(spark, "withdrawal"))


WITHDRAWAL_SQL = """
WITH marked AS (SELECT *, ingested_at >= TIMESTAMP '2021-03-01' AND ingested_at < TIMESTAMP '2021-04-01' AS gone FROM readings),
     now AS (SELECT DISTINCT ON (station, ts) station, ts, temperature, humidity FROM marked WHERE NOT gone
             ORDER BY station, ts, ingested_at DESC, batch_id DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST),
     times AS (SELECT station, ts, count(*) AS n FROM marked WHERE gone GROUP BY station, ts),
     losses AS (SELECT t.station, CAST(sum(t.n) AS BIGINT) AS withdrawn_rows, count(*) FILTER (WHERE now.ts IS NULL) AS times_lost, count(now.ts) AS times_kept
                FROM times t LEFT JOIN now USING (station, ts) GROUP BY t.station),
     means AS (SELECT station, month(ts) AS m, avg(temperature) AS t, avg(humidity) AS h FROM now
               WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY station, month(ts))
SELECT l.*, list(t ORDER BY g.m) AS temperature, list(h ORDER BY g.m) AS humidity
FROM losses l CROSS JOIN range(1, 13) g(m) LEFT JOIN means ON means.station = l.station AND means.m = g.m GROUP BY ALL
"""
