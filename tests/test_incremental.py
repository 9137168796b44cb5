"""Resumable loads, merges and streams.  Rows built here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from station_profiles.operators import merge
from station_profiles.plans import incremental, statistics
from station_profiles.sources import tables
from station_profiles.sources.store import LoadStore, new_load_id
from station_profiles.streaming import jobs
from tests.helpers import spark_rows


def test_merge_order_does_not_matter(spark, sf001, scratch):
    r = tables.readings(spark, sf001)
    a = incremental.merge_deliveries(spark, r, f"{scratch}/a", chunks=3).read().drop("load")
    # Same deliveries applied newest batches first.
    store_b = LoadStore(spark, f"{scratch}/b")
    hi = r.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for part in (r.where(F.col("batch_id") > hi), r.where(F.col("batch_id") <= hi)):
        store_b.append(merge.latest_versions(part), part.select("batch_id"))
    b = merge.latest_versions(store_b.read().drop("load"))
    assert spark_rows(a) == spark_rows(b.select(*a.columns))
    assert a.count() == r.select("station", "ts").distinct().count()


def test_latest_version_rules(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [
        ("A", t, 1.0, 1.0, None, "synop", 1, dt.datetime(2020, 1, 2)),
        ("A", t, 2.0, 1.0, None, "synop", 1, dt.datetime(2020, 1, 3)),   # later arrival wins
        ("B", t, 1.0, None, None, "synop", 5, dt.datetime(2020, 1, 2)),
        ("B", t, float("nan"), 3.0, None, "synop", 5, dt.datetime(2020, 1, 2)),  # NaN above numbers
    ]
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz, temperature double, humidity double, "
                                     "wind_kmh double, feed string, batch_id bigint, ingested_at timestamp_ntz")
    got = {r.station: r for r in merge.latest_versions(df).collect()}
    assert got["A"].temperature == 2.0 and got["B"].humidity == 3.0


def test_ingest_skips_loaded_batches_and_orphans(spark, sf001, scratch):
    lines = tables.reading_lines(spark, sf001)
    first_batch = lines.agg(F.min("batch_id")).first()[0]
    store = incremental.ingest_lines(spark, lines.where(F.col("batch_id") == first_batch), scratch)
    # A load that stopped before its commit leaves data that readers ignore.
    lines.limit(5).write.parquet(f"{scratch}/data/load={new_load_id()}")
    incremental.ingest_lines(spark, lines, scratch)
    incremental.ingest_lines(spark, lines, scratch)  # nothing left to load
    from station_profiles.sources import reading_lines

    want = reading_lines.accepted(reading_lines.parse_lines(lines))
    got = store.read().select(*reading_lines.ACCEPTED_COLUMNS)
    assert spark_rows(got) == spark_rows(want)
    q = store.read("quarantine")
    assert q.count() == reading_lines.quarantined(reading_lines.parse_lines(lines)).count()


def test_refresh_equals_rebuild(spark, sf001, scratch):
    r = tables.readings(spark, sf001).select("station", "ts", "temperature", "humidity", "batch_id")
    lo = r.agg(F.percentile_approx("batch_id", 0.3)).first()[0]
    incremental.refresh_profiles(spark, r.where(F.col("batch_id") <= lo), scratch, chunks=2)
    got = incremental.refresh_profiles(spark, r, scratch, chunks=2)
    want = statistics.seasonal_profiles_mean(spark, sf001)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_streaming_means_equal_batch(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    tables.readings(spark, sf001).repartitionByRange(3, "ingested_at").write.parquet(landing)
    schema = spark.read.parquet(landing).schema
    jobs.stream_period_means(jobs.read_landing(spark, landing, schema), f"{scratch}/out", f"{scratch}/cp", "month")
    got = jobs.period_means_table(spark, f"{scratch}/out", "month")
    want = statistics.monthly_mean_stats(spark, sf001)
    assert spark_rows(got.drop("n")) == spark_rows(want.select("station", "month", "temperature", "humidity"))
    # A restart with nothing new changes nothing.
    jobs.stream_period_means(jobs.read_landing(spark, landing, schema), f"{scratch}/out", f"{scratch}/cp", "month")
    assert spark_rows(jobs.period_means_table(spark, f"{scratch}/out", "month")) == spark_rows(got)


def test_streaming_merge_equals_batch(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    tables.readings(spark, sf001).repartitionByRange(4, "ingested_at").write.parquet(landing)
    schema = spark.read.parquet(landing).schema
    jobs.stream_latest_readings(jobs.read_landing(spark, landing, schema), f"{scratch}/store", f"{scratch}/cp")
    got = jobs.merged_store(spark, f"{scratch}/store")
    want = merge.latest_versions(tables.readings(spark, sf001))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_refresh_writes_only_changed_stations(spark, scratch):
    at = dt.datetime(2020, 3, 1)
    rows = [(station, at, 1.0 * batch, 50.0, batch) for station, batch in (("A", 1), ("B", 1), ("A", 2))]
    readings = spark.createDataFrame(rows, "station string, ts timestamp_ntz, temperature double, humidity double, batch_id bigint")
    incremental.refresh_profiles(spark, readings.where("batch_id = 1"), scratch)
    got = {r.station: r.temperature[2] for r in incremental.refresh_profiles(spark, readings, scratch).collect()}
    assert got == {"A": 1.5, "B": 1.0}
    saved = LoadStore(spark, f"{scratch}/profiles").read()
    assert sorted(r["count"] for r in saved.groupBy("load").count().collect()) == [1, 2]


def test_commit_reads_the_ids_of_deliveries_in_parallel(spark, scratch):
    # The deliveries already lie by batch, as after a join on it.
    deliveries = spark.range(1000).selectExpr("id % 50 batch_id").repartition(4, "batch_id").persist()
    assert deliveries.count() == 1000
    store, context = LoadStore(spark, scratch), spark.sparkContext
    context.setJobGroup(scratch, "commit")
    store._commit("first", store._batch_rows(deliveries, "delta"))
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numCompletedTasks for s in stages if s) == 4
    assert sorted(r.batch_id for r in store.applied_batches().collect()) == list(range(50))
    deliveries.unpersist()
