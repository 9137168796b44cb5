"""Data-quality reports.  Station names, readings and files built here are made up for the tests."""

import datetime as dt

import pytest

from station_profiles.operators import quality as q
from station_profiles.plans import quality as plans
from tests.helpers import duck_rows, spark_rows

READ = ("station string, ts timestamp_ntz, temperature double, humidity double, wind_kmh double, "
        "feed string, batch_id bigint, ingested_at timestamp_ntz, remark string")


def t(s):
    return dt.datetime.fromisoformat(s)


def readings(spark, rows):
    full = [(s, t(ts), a, b, None, feed, batch, t(arr), None) for s, ts, a, b, feed, batch, arr in rows]
    return spark.createDataFrame(full, READ)


def test_coverage_and_holes(spark):
    df = readings(spark, [
        ("A", "2020-01-01 00:00", 1.0, 2.0, "synop", 1, "2020-01-01 00:10"),
        ("A", "2021-03-01 00:00", 1.0, None, "synop", 1, "2021-03-01 00:10"),
        ("A", "2021-05-01 00:00", 1.0, 2.0, "synop", 2, "2021-05-03 00:00"),
        ("B", "2020-02-01 00:00", None, None, "mesonet", 3, "2020-02-01 00:00"),
    ])
    cov = {r.station: r for r in q.station_coverage(df).collect()}
    assert (cov["A"].rows, cov["A"].complete_rows, cov["A"].months_present, cov["A"].years_present) == (3, 2, 2, 2)
    assert (cov["B"].rows, cov["B"].complete_rows, cov["B"].months_present, cov["B"].years_present) == (1, 0, 0, 0)
    holes = {r.station: r.missing_months for r in q.profile_holes(df).collect()}
    assert holes == {"A": [2, 3, 4, 6, 7, 8, 9, 10, 11, 12]}


def test_duplicates_and_conflicts(spark):
    nan = float("nan")
    df = readings(spark, [
        ("A", "2020-01-01 00:00", 1.0, 2.0, "synop", 1, "2020-01-01 00:10"),
        ("A", "2020-01-01 00:00", 1.0, 2.0, "synop", 1, "2020-01-01 00:10"),  # exact repeat
        ("A", "2020-01-01 00:00", 1.0, 2.0, "synop", 2, "2020-01-05 00:10"),  # re-delivery
        ("A", "2020-01-02 00:00", nan, None, "synop", 1, "2020-01-02 00:10"),
        ("A", "2020-01-02 00:00", nan, None, "synop", 3, "2020-01-09 00:10"),  # NaN equals NaN
        ("A", "2020-01-03 00:00", 1.0, 2.0, "synop", 1, "2020-01-03 00:10"),
        ("A", "2020-01-03 00:00", 5.0, 2.0, "synop", 4, "2020-01-09 00:10"),  # correction
    ])
    r = q.duplicate_readings_report(df).first()
    assert (r.rows, r.distinct_rows, r.times, r.conflicting_times) == (7, 6, 3, 1)


def test_late_arrivals(spark):
    df = readings(spark, [
        ("A", "2020-01-01 00:00", 1.0, 2.0, "synop", 1, "2020-01-02 00:00"),      # exactly one day
        ("A", "2020-01-01 00:00", 1.0, 2.0, "synop", 1, "2020-01-02 00:00:01.5"),  # just over
    ])
    r = q.late_arrival_report(df).first()
    assert (r.rows, r.late_rows, r.max_delay_seconds) == (2, 1, 86401)


def test_unregistered_names(spark):
    reg = spark.createDataFrame([("Saint Ségène",), ("North Field",), ("Twin",), ("TWIN",)], "station string")
    decomposed = "Saint Ségène"
    obs = spark.createDataFrame([(decomposed,), ("north field ",), ("North Field",), ("twin",), ("Nowhere",)], "station string")
    got = {r.station: (r.rows, r.likely_match) for r in q.unregistered_station_names(obs, reg).collect()}
    assert got == {decomposed: (1, "Saint Ségène"), "north field ": (1, "North Field"), "twin": (1, None), "Nowhere": (1, None)}


def test_duplicate_files_matches_brute_force(spark, sf001):
    from station_profiles.sources import tables

    lines = tables.reading_lines(spark, sf001)
    got = sorted((r.batch_id, r.same_as) for r in q.duplicate_files(lines).collect())
    files = {}
    for r in lines.collect():
        files.setdefault(r.batch_id, set()).add((r.line_no, r.line))
    want = []
    for b in files:
        twins = [o for o in files if o < b and files[o] == files[b]]
        if twins:
            want.append((b, min(twins)))
    assert got == sorted(want)


def test_duplicate_files_small(spark):
    rows = [(b, i, l) for b, ls in [(5, ["x", "y"]), (3, ["x", "y"]), (9, ["y", "x"]), (7, ["x", "y", ""]), (8, ["x", "y"])]
            for i, l in enumerate(ls)]
    df = spark.createDataFrame(rows, "batch_id bigint, line_no bigint, line string")
    assert sorted((r.batch_id, r.same_as) for r in q.duplicate_files(df).collect()) == [(5, 3), (8, 3)]


def test_line_quality(spark, sf001):
    rep = plans.line_quality_report(spark, sf001)
    for r in rep.collect():
        assert r.lines == r.accepted + r.malformed and r.with_missing <= r.accepted


COVERAGE_SQL = """
SELECT station, count(*) AS rows,
       count(*) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) AS complete_rows,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT month(ts)) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) AS months_present,
       count(DISTINCT year(ts)) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) AS years_present
FROM readings GROUP BY station
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = plans.station_coverage(spark, d)
    assert spark_rows(got) == duck_rows(COVERAGE_SQL, d, ["readings"], got.columns)
