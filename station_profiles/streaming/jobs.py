"""Streaming statistics, merges, loads and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from station_profiles.functions.calendar import ISO_MINUTE
from station_profiles.operators import features as feat
from station_profiles.operators import kmeans as km
from station_profiles.operators import merge, stats
from station_profiles.operators.readings import is_complete
from station_profiles.plans.incremental import ingest_lines
from station_profiles.sources.store import LoadStore, epoch_kind, path_exists


def read_landing(spark: SparkSession, path: str, schema: StructType | str, files_per_trigger: int = 1) -> DataFrame:
    """Stream parquet files as they land in ``path``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def _run(writer, checkpoint: str) -> None:
    """Process everything available, then stop (``availableNow``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made its checkpoint folder; a
    new checkpoint, even in the same place, has another."""
    return spark.read.json(f"{checkpoint}/metadata").first().id


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def latest_per_key(updates: DataFrame, key: list[str]) -> DataFrame:
    """Latest row per key among epoch folders of updated rows."""
    cols = [c for c in updates.columns if c not in key and c != "epoch"]
    best = F.max_by(F.struct(*cols), F.col("epoch")).alias("_v")
    return updates.groupBy(*key).agg(best).select(*key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def read_epochs(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return latest_per_key(spark.read.parquet(path), key)


def stream_period_means(readings: DataFrame, out_path: str, checkpoint: str, period: str = "month") -> None:
    """Keep ``station, <period>, temperature, humidity, n`` (means and count of
    complete readings) current as readings stream in, however late.  State is
    one row per station and period, so it stays small without a watermark."""
    if period not in ("month", "year"):
        raise ValueError("period must be month or year")
    key = F.month("ts") if period == "month" else F.year("ts")
    agg = (
        readings.where(is_complete())
        .groupBy("station", key.cast("int").alias(period))
        .agg(F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"), F.count(F.lit(1)).alias("n"))
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, epoch: _write_epoch(df, out_path, epoch))
    _run(writer, checkpoint)


def period_means_table(spark: SparkSession, out_path: str, period: str = "month") -> DataFrame:
    return read_epochs(
        spark, out_path, ["station", period],
        f"station string, {period} int, temperature double, humidity double, n bigint",
    )


def stream_latest_readings(readings: DataFrame, store_path: str, checkpoint: str) -> None:
    """Merge each micro-batch of deliveries into a store keeping the latest
    version per station and time.  A delivery batch may arrive spread over
    several micro-batches, so the store records the stream's epochs: one it
    already committed is skipped when retried.  Several streams can feed a store.
    Once all that has arrived is in, the merged versions are saved in place of
    the micro-batches."""

    def merge_batch(df: DataFrame, epoch: int) -> None:
        store = LoadStore(df.sparkSession, store_path)
        stream = stream_id(df.sparkSession, checkpoint)
        if not store.has_epoch(stream, epoch):
            store.append(merge.latest_versions(df), [epoch], kind=epoch_kind(stream))

    _run(readings.writeStream.foreachBatch(merge_batch), checkpoint)
    store = LoadStore(readings.sparkSession, store_path)
    if len(store.active_loads()) > 1:
        store.compact(merge.latest_versions(store.read().drop("load")))


def merged_store(spark: SparkSession, store_path: str) -> DataFrame:
    current = LoadStore(spark, store_path).read()
    if current is None:
        return spark.createDataFrame([], "station string, ts timestamp_ntz, temperature double, humidity double, "
                                         "wind_kmh double, feed string, batch_id bigint, ingested_at timestamp_ntz")
    return merge.latest_versions(current.drop("load"))


def stream_ingest_lines(lines: DataFrame, store_path: str, checkpoint: str, time_layout: str = ISO_MINUTE) -> None:
    """Parse raw reading files as they land; accepted rows and the
    quarantine go to the reading store, one committed load per micro-batch.
    The lines of a file may land in several micro-batches."""

    def load(df: DataFrame, epoch: int) -> None:
        ingest_lines(df.sparkSession, df, store_path, time_layout, (stream_id(df.sparkSession, checkpoint), epoch))

    _run(lines.writeStream.foreachBatch(load), checkpoint)


def stream_preset_labels(readings: DataFrame, centroids: list[list[float]], out_path: str, checkpoint: str) -> None:
    """Keep monthly means and each station's nearest centroid (Manhattan)
    current: every micro-batch updates the monthly state and relabels only
    the stations it touched."""
    spark = readings.sparkSession
    monthly_path = f"{out_path}/monthly"
    labels_path = f"{out_path}/labels"
    agg = (
        readings.where(is_complete())
        .groupBy("station", F.month("ts").cast("int").alias("month"))
        .agg(F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"), F.count(F.lit(1)).alias("n"))
    )

    def relabel(df: DataFrame, epoch: int) -> None:
        _write_epoch(df, monthly_path, epoch)
        touched = df.select("station").distinct()
        monthly = period_means_table(spark, monthly_path).join(touched, "station")
        tagged = feat.with_features(stats.seasonal_profiles(monthly))
        usable = tagged.where(F.col("problem").isNull())
        labelled = km.assign_clusters(usable.select("station", "features"), centroids, "l1")
        rows = tagged.select("station").join(labelled.select("station", "cluster_id", "distance"), "station", "left")
        _write_epoch(rows, labels_path, epoch)

    _run(agg.writeStream.outputMode("update").foreachBatch(relabel), checkpoint)


def preset_labels_table(spark: SparkSession, out_path: str) -> DataFrame:
    rows = read_epochs(spark, f"{out_path}/labels", ["station"], "station string, cluster_id int, distance double")
    return rows.where(F.col("cluster_id").isNotNull())


def stream_station_coverage(readings: DataFrame, registry: DataFrame, out_path: str, checkpoint: str, limit_days: int = 60) -> None:
    """Keep the first and last complete reading of each registered station in every
    span of ``limit_days`` current as readings stream in, however late.

    Two readings in one span are never further apart than the limit, so these
    few rows hold all that outages depend on.  Rows that say nothing about a
    registered station count under no name: they still tell how far the readings go."""
    names = registry.select(F.col("station").alias("registered")).distinct()
    known = readings.join(names, readings.station == names.registered, "left")
    span = F.floor(F.datediff(F.col("ts"), F.lit("1970-01-01")) / limit_days)
    name = F.coalesce(F.when(is_complete(), F.col("registered")), F.lit(""))
    agg = known.groupBy(name.alias("station"), (F.col("registered").isNotNull() & is_complete()).alias("named"), span.alias("span")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    _run(agg.writeStream.outputMode("update").foreachBatch(lambda df, epoch: _write_epoch(df, out_path, epoch)), checkpoint)


def outages_table(spark: SparkSession, out_path: str, limit_days: int = 60) -> DataFrame:
    """``station, last_ts, next_ts, days``: times of more than ``limit_days`` without a
    reading.  ``next_ts`` is null while a station is out.  Late readings
    take away or split an outage reported before."""
    spans = read_epochs(spark, out_path, ["station", "named", "span"],
                        "station string, named boolean, span bigint, first_ts timestamp_ntz, last_ts timestamp_ntz")
    latest = spans.agg(F.max("last_ts").alias("latest"))
    following = F.lead("first_ts").over(Window.partitionBy("station").orderBy("span"))
    gaps = spans.where("named").withColumn("next_ts", following).join(F.broadcast(latest))
    gap = F.coalesce("next_ts", "latest") - F.col("last_ts")
    return gaps.where(gap > F.expr(f"INTERVAL '{int(limit_days)}' DAY")).select(
        "station", "last_ts", "next_ts", F.extract(F.lit("DAY"), gap).cast("int").alias("days"))


OUTAGES_SQL = """
WITH seen AS (SELECT DISTINCT station, ts FROM readings SEMI JOIN stations USING (station) WHERE temperature IS NOT NULL AND humidity IS NOT NULL),
     gaps AS (SELECT station, ts AS last_ts, lead(ts) OVER (PARTITION BY station ORDER BY ts) AS next_ts FROM seen),
     ends AS (SELECT *, coalesce(next_ts, (SELECT max(ts) FROM readings)) - last_ts AS gap FROM gaps)
SELECT station, last_ts, next_ts, CAST(floor(epoch(gap) / 86400) AS INTEGER) AS days FROM ends WHERE epoch(gap) > 60 * 86400
"""


# Reference SQL (DuckDB) for the final state of the period-mean streams.
def period_means_sql(period: str) -> str:
    part = "month" if period == "month" else "year"
    return f"""
SELECT station, CAST({part}(ts) AS INTEGER) AS {period}, avg(temperature) AS temperature,
       avg(humidity) AS humidity, count(*) AS n
FROM readings WHERE temperature IS NOT NULL AND humidity IS NOT NULL
GROUP BY station, {part}(ts)
"""


MONTHLY_MEANS_SQL = period_means_sql("month")
YEARLY_MEANS_SQL = period_means_sql("year")
