"""Loading and merging that resumes where it stopped.

Each job keeps a ``LoadStore`` below a store folder and applies only the
batches its commit log does not list yet, so rerunning after a stop neither
loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.functions.calendar import DAY_FIRST_MINUTE, ISO_MINUTE
from station_profiles.operators import merge, stats
from station_profiles.session import new_work_dir
from station_profiles.sources import reading_lines, tables
from station_profiles.sources.store import LoadStore, batch_chunks, epoch_kind


def pending_batches(rows: DataFrame, store: LoadStore) -> DataFrame:
    """Rows of batches the store has not applied yet."""
    return rows.join(store.applied_batches(), "batch_id", "left_anti")


def pending_lines(lines: DataFrame, store: LoadStore) -> DataFrame:
    """Lines the store holds neither as readings nor in its quarantine.  Lines
    count one by one, as a file may arrive in parts."""
    for part in ("data", "quarantine"):
        loaded = store.read(part)
        if loaded is not None:
            lines = lines.join(loaded.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
    return lines


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    store_path: str,
    time_layout: str = ISO_MINUTE,
    stream_epoch: tuple[str, int] | None = None,
) -> LoadStore:
    """Parse the not-yet-loaded ``lines`` and append their accepted rows, with
    the malformed lines as the ``quarantine`` side output, as one committed
    load.  A stream gives its id and epoch; an epoch counts once."""
    store = LoadStore(spark, store_path)
    if stream_epoch and store.has_epoch(*stream_epoch):
        return store
    todo = pending_lines(lines, store)
    parsed = reading_lines.parse_lines(todo, time_layout).persist()
    store.append(
        reading_lines.accepted(parsed),
        [stream_epoch[1]] if stream_epoch else todo.select("batch_id"),
        kind=epoch_kind(stream_epoch[0]) if stream_epoch else "delta",
        extra={"quarantine": reading_lines.quarantined(parsed).select("batch_id", "line_no", "line", "reason")},
    )
    parsed.unpersist()
    return store


def _ingest(spark: SparkSession, lines: DataFrame, layout: str) -> DataFrame:
    store = ingest_lines(spark, lines, new_work_dir(spark, "reading-store"), layout)
    return store.read().select(*reading_lines.ACCEPTED_COLUMNS)


def ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw reading files into a fresh reading store and return
    its accepted rows (the malformed lines go to its quarantine)."""
    return _ingest(spark, tables.reading_lines(spark, data_dir), ISO_MINUTE)


def ingest_dayfirst_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy feed's files, whose times read ``d/M/yyyy H:mm``."""
    lines = tables.reading_lines(spark, data_dir).where(F.col("feed") == "legacy")
    return _ingest(spark, lines, DAY_FIRST_MINUTE)


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, store_path: str, chunks: int = 4) -> LoadStore:
    """Merge delivered readings into the store in batch_id order, a range of
    batches per load, then compact the store to one current version per
    station and time."""
    store = LoadStore(spark, store_path)
    # Only the store's columns are kept in the cache (not long remarks).
    todo = pending_batches(deliveries.select(*merge.STORE_COLUMNS), store).persist()
    for lo, hi in batch_chunks(todo, chunks):
        part = todo.where(F.col("batch_id").between(lo, hi))
        store.append(merge.latest_versions(part), part.select("batch_id"))
    todo.unpersist()
    current = store.read()
    if current is not None:
        store.compact(merge.latest_versions(current.drop("load")))
    return store


def merge_readings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every delivered reading into a fresh store keeping the latest
    version per station and time; returns the merged store."""
    store = merge_deliveries(spark, tables.readings(spark, data_dir), new_work_dir(spark, "merged-readings"))
    return store.read().select(*merge.STORE_COLUMNS)


def _catch_up_profiles(sums_store: LoadStore, prof_store: LoadStore) -> None:
    """Add new profiles of the stations whose monthly sums changed in loads
    the profile table does not reflect yet (also after a stop between the
    two commits).  Profiles of other stations are not written again."""
    lag = sums_store.applied_batches().join(prof_store.applied_batches(), "batch_id", "left_anti").persist()
    if lag.limit(1).count() == 0:
        lag.unpersist()
        return
    lag_loads = sums_store.commits().join(lag, "batch_id").select("load").distinct()
    sums_all = sums_store.read()
    touched = sums_all.join(lag_loads, "load").select("station").distinct()
    sums = merge.combine_sums(sums_all.drop("load").join(touched, "station"))
    prof_store.append(stats.seasonal_profiles(stats.monthly_means_from_sums(sums)), lag)
    lag.unpersist()


def latest_profiles(saved: DataFrame) -> DataFrame:
    """Each station's profile from the latest load that has one."""
    return saved.groupBy("station").agg(F.max_by(F.struct("temperature", "humidity"), F.col("load").cast("string")).alias("p")).select("station", "p.*")


def refresh_profiles(spark: SparkSession, readings: DataFrame, store_path: str, chunks: int = 4) -> DataFrame:
    """Apply new reading batches, in batch_id order, to running monthly sums
    and write new seasonal mean profiles of the stations they touch.
    Returns the current profiles."""
    sums_store = LoadStore(spark, f"{store_path}/monthly_sums")
    prof_store = LoadStore(spark, f"{store_path}/profiles")
    _catch_up_profiles(sums_store, prof_store)
    todo = pending_batches(readings, sums_store).persist()
    for lo, hi in batch_chunks(todo, chunks):
        part = todo.where(F.col("batch_id").between(lo, hi))
        sums_store.append(merge.monthly_sums(part), part.select("batch_id"))
        _catch_up_profiles(sums_store, prof_store)
    todo.unpersist()
    current = prof_store.read()
    if current is None:
        return spark.createDataFrame([], "station string, temperature array<double>, humidity array<double>")
    return latest_profiles(current)


def incremental_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mean profiles built batch by batch from a fresh store; equal
    to a full rebuild."""
    readings = tables.readings(spark, data_dir).select("station", "ts", "temperature", "humidity", "batch_id")
    return refresh_profiles(spark, readings, new_work_dir(spark, "profile-refresh"))


# Reference SQL (DuckDB): the latest delivered version of every station and time.
MERGE_LATEST_SQL = """
SELECT DISTINCT ON (station, ts) station, ts, temperature, humidity, wind_kmh, feed, batch_id, ingested_at
FROM readings
ORDER BY station, ts, ingested_at DESC, batch_id DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST,
         wind_kmh DESC NULLS LAST, feed DESC NULLS LAST
"""
