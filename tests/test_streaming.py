"""Streams into a shared store: nothing is lost, nothing counts twice."""

import datetime

import pytest

from station_profiles.operators import kmeans, quality
from station_profiles.plans.incremental import ingest_lines
from station_profiles.sources.store import LoadStore
from station_profiles.streaming import jobs
from tests.helpers import duck_rows, spark_rows

READING = ("station string, ts timestamp_ntz, temperature double, humidity double, wind_kmh double, "
           "feed string, batch_id bigint, ingested_at timestamp_ntz, remark string")


def _readings(spark, station, batch):
    at = datetime.datetime(2020, 1, 1)
    return spark.createDataFrame([(station, at + datetime.timedelta(hours=h), 1.0 * h, 50.0, None, "synop", batch, at, None) for h in range(5)], READING)


def test_two_streams_into_one_store_keep_every_key(spark, scratch):
    for name, batch in (("north", 1), ("south", 1)):
        landing = f"{scratch}/{name}"
        _readings(spark, name, batch).write.parquet(landing)
        jobs.stream_latest_readings(jobs.read_landing(spark, landing, READING), f"{scratch}/store", f"{scratch}/checkpoint-{name}")
    assert len(LoadStore(spark, f"{scratch}/store").active_loads()) == 1  # saved as one table
    merged = jobs.merged_store(spark, f"{scratch}/store")
    assert {(r.station, r["count"]) for r in merged.groupBy("station").count().collect()} == {("north", 5), ("south", 5)}


LINES = "batch_id bigint, line_no bigint, line string, feed string"


def _lines(spark, numbers):
    # Invented lines; every third is malformed.
    return spark.createDataFrame([(7, n, "bad" if n % 3 == 0 else f"A,2020-01-01 {n:02d}:00,1.5,60", "synop") for n in numbers], LINES)


def _loaded(spark, path):
    store = LoadStore(spark, path)
    return sorted(r.line_no for part in ("data", "quarantine") for r in store.read(part).collect())


def test_a_file_that_lands_in_two_parts_keeps_every_line(spark, scratch):
    landing = f"{scratch}/landing"
    for part in (range(1, 6), range(6, 15)):
        _lines(spark, part).write.mode("append").parquet(landing)
        jobs.stream_ingest_lines(jobs.read_landing(spark, landing, LINES), f"{scratch}/store", f"{scratch}/checkpoint")
    assert _loaded(spark, f"{scratch}/store") == list(range(1, 15))


def test_a_retried_epoch_and_a_repeated_file_count_once(spark, scratch):
    for epoch in (0, 0, 1):
        ingest_lines(spark, _lines(spark, range(1, 8)), scratch, stream_epoch=("s", epoch))
    ingest_lines(spark, _lines(spark, range(1, 10)), scratch)
    assert _loaded(spark, scratch) == list(range(1, 10))


def test_late_arrival_ignores_clock_changes(spark):
    rows = spark.createDataFrame([("synop", datetime.datetime(2020, 3, 8, 2, 30), datetime.datetime(2020, 3, 8, 5, 0))],
                                 "feed string, ts timestamp_ntz, ingested_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert quality.late_arrival_report(rows).first().max_delay_seconds == 9000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("start,passes", [(99, 1), (100, 0)])
def test_a_resumed_fit_stops_at_the_cap(spark, start, passes):
    points = spark.createDataFrame([(str(i), [float(i), 0.0]) for i in range(8)], "station string, features array<double>")
    model = kmeans.fit_kmeans(points, [[0.0, 0.0], [1.0, 0.0]], start_iteration=start)
    assert model.iterations == passes and not model.converged


def test_late_readings_correct_outages(spark, odd, scratch):
    readings, registry = spark.read.parquet(f"{odd}/readings.parquet"), spark.read.parquet(f"{odd}/stations.parquet")
    landing, reported = f"{scratch}/landing", []
    # The middle years come last, so outages reported at first are filled or split.
    middle = readings.ts.between("2018-01-01", "2021-12-31")
    for part in (readings.where(~middle), readings.where(middle)):
        part.write.mode("append").parquet(landing)
        jobs.stream_station_coverage(jobs.read_landing(spark, landing, readings.schema), registry, f"{scratch}/out", f"{scratch}/checkpoint")
        reported.append(spark_rows(jobs.outages_table(spark, f"{scratch}/out")))
    expected = duck_rows(jobs.OUTAGES_SQL, odd, ["readings", "stations"], ["station", "last_ts", "next_ts", "days"])
    assert reported[0] != expected and reported[1] == expected
