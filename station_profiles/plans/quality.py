"""Data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from station_profiles.operators import quality as q
from station_profiles.plans.common import seasonal_profiles_from_readings
from station_profiles.plans.explore import consistent_once
from station_profiles.sources import profile_text, reading_lines, tables


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: volume, completeness, time range, months and years with data."""
    return q.station_coverage(tables.readings(spark, data_dir).select("station", "ts", "temperature", "humidity"))


def profile_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose seasonal profile would have holes, with the months missing."""
    return q.profile_holes(tables.observations(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: rows, distinct rows, distinct times, times with conflicting values."""
    return q.duplicate_readings_report(tables.readings(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str, threshold_seconds: int = 86400) -> DataFrame:
    """Per feed: rows, rows later than the threshold, the largest delay."""
    return q.late_arrival_report(tables.readings(spark, data_dir).select("feed", "ts", "ingested_at"), threshold_seconds)


def unregistered_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading names missing from the registry, with their likely registered name."""
    return q.unregistered_station_names(tables.readings(spark, data_dir).select("station"), tables.stations(spark, data_dir))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: lines, accepted, accepted with a missing measure, malformed."""
    return q.line_quality_report(reading_lines.parse_lines(tables.reading_lines(spark, data_dir)))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files delivered more than once, each with its earliest twin."""
    return q.duplicate_files(tables.reading_lines(spark, data_dir))


def station_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: how far the year's monthly means drift from the
    station's pooled seasonal profile."""
    return q.station_drift(tables.observations(spark, data_dir))


def profiles_saved_vs_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved seasonal profiles against profiles recomputed from readings."""
    computed = seasonal_profiles_from_readings(tables.observations(spark, data_dir), "mean")
    parsed = profile_text.parse_seasonal(tables.profile_lines(spark, data_dir, "seasonal"))
    saved = consistent_once(
        profile_text.well_formed(parsed, "station", "temperature", "humidity", "line"), ["temperature", "humidity"]
    )
    return q.profiles_compared(computed, saved)


# Reference SQL (DuckDB) for the reports above, over views named like the tables.
STATION_COVERAGE_SQL = """
SELECT station, count(*) AS rows,
       count(*) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) AS complete_rows,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(DISTINCT month(ts)) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) AS INTEGER) AS months_present,
       CAST(count(DISTINCT year(ts)) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) AS INTEGER) AS years_present
FROM readings GROUP BY station
"""

PROFILE_HOLES_SQL = """
WITH m AS (
  SELECT station, list(DISTINCT CAST(month(ts) AS INTEGER)) AS months FROM readings
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY station
)
SELECT station, list_filter(range(1, 13), lambda x: NOT list_contains(months, x))::INTEGER[] AS missing_months
FROM m WHERE len(months) < 12
"""

DUPLICATE_READINGS_SQL = """
WITH d AS (SELECT station, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM readings) GROUP BY station),
     r AS (SELECT station, count(*) AS rows FROM readings GROUP BY station),
     v AS (SELECT station, ts, count(*) AS versions
           FROM (SELECT DISTINCT station, ts, temperature, humidity FROM readings) GROUP BY station, ts),
     t AS (SELECT station, count(*) AS times, count(*) FILTER (WHERE versions > 1) AS conflicting_times
           FROM v GROUP BY station)
SELECT r.station, r.rows, d.distinct_rows, t.times, t.conflicting_times
FROM r JOIN d USING (station) JOIN t USING (station)
"""

LATE_ARRIVAL_SQL = """
SELECT feed, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 86400000000) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(ts)) // 1000000 AS max_delay_seconds
FROM readings GROUP BY feed
"""

UNREGISTERED_NAMES_SQL = """
WITH names AS (SELECT station, count(*) AS rows FROM readings GROUP BY station),
     unreg AS (SELECT * FROM names WHERE station NOT IN (SELECT station FROM stations WHERE station IS NOT NULL)),
     keys AS (SELECT lower(trim(nfc_normalize(station))) AS key, count(*) AS n, min(station) AS match
              FROM (SELECT DISTINCT station FROM stations WHERE station IS NOT NULL) GROUP BY 1)
SELECT u.station, u.rows, CASE WHEN k.n = 1 THEN k.match END AS likely_match
FROM unreg u LEFT JOIN keys k ON lower(trim(nfc_normalize(u.station))) = k.key
"""

DUPLICATE_FILES_SQL = """
WITH f AS (SELECT batch_id, list(struct_pack(n := line_no, l := line) ORDER BY line_no) AS content
           FROM reading_lines GROUP BY batch_id)
SELECT a.batch_id, min(b.batch_id) AS same_as
FROM f a JOIN f b ON a.content = b.content AND b.batch_id < a.batch_id
GROUP BY a.batch_id
"""

STATION_DRIFT_SQL = """
WITH y AS (SELECT station, year(ts) AS year, month(ts) AS month, avg(temperature) AS t, avg(humidity) AS h
           FROM readings WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY 1, 2, 3),
     p AS (SELECT station, month(ts) AS month, avg(temperature) AS t, avg(humidity) AS h
           FROM readings WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY 1, 2)
SELECT y.station, CAST(y.year AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS months,
       avg(abs(y.t - p.t)) AS temperature_drift, avg(abs(y.h - p.h)) AS humidity_drift
FROM y JOIN p USING (station, month) GROUP BY y.station, y.year
"""
