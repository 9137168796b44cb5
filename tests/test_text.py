"""Parsing and printing text layouts.  The lines built here, including the
deliberately malformed ones, are made up for the tests."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from station_profiles.functions.numbers import _java_text
from station_profiles.sources import profile_text, reading_lines, text


def lines(spark, items):
    return spark.createDataFrame([(1, i + 1, s, "synop") for i, s in enumerate(items)], "batch_id bigint, line_no bigint, line string, feed string")


def parse(spark, items, layout="yyyy-MM-dd HH:mm"):
    return {r.line_no: r for r in reading_lines.parse_lines(lines(spark, items), layout).collect()}


def test_reading_line_rules(spark):
    got = parse(spark, [
        "M,2020-01-01 00:00,1,2",            # a station literally named M
        "A,2020-01-01 00:00,1,2,extra,9",    # extra fields ignored
        "A,bad,M,2",                          # missing measure: bad time tolerated
        "station,valid,tmpc,relh",            # header
        "A,2020-01-01 00:00,,2",              # empty measure
        "A,2021-02-30 10:00,1,2",             # impossible day
        "A,2021-01-01 24:00,1,2",             # impossible hour
        "A,2021-01-01 10:00,1",               # three fields
        "",                                   # empty line
        "A,2021-01-01 10:00, 1.5,2\r",        # space and carriage return
        "A,2021-01-01 10:00,NaN,-Infinity",   # special numbers
        "A,2021-01-01 10:00,12..5,2",         # not a number
        "A,2021-01-01 10:00,M\r,2",           # not exactly M
    ])
    assert got[1].reason is None and got[1].station == "M"
    assert got[2].reason is None and got[2].humidity == 2.0
    assert got[3].reason is None and got[3].ts is None and got[3].temperature is None
    assert got[4].reason == "bad_temperature"
    assert got[5].reason == "bad_temperature"
    assert got[6].reason == "bad_time" and got[7].reason == "bad_time"
    assert got[8].reason == "too_few_fields" and got[9].reason == "too_few_fields"
    assert got[10].reason is None and got[10].temperature == 1.5 and got[10].ts == dt.datetime(2021, 1, 1, 10, 0)
    assert got[11].reason is None and math.isnan(got[11].temperature) and got[11].humidity == -math.inf
    assert got[12].reason == "bad_temperature" and got[13].reason == "bad_temperature"


def test_a_line_is_split_once_and_its_time_read_once(spark, capsys):
    reading_lines.parse_lines(lines(spark, ["A,2021-01-01 10:00,1,2"])).explain()
    plan = capsys.readouterr().out
    assert plan.count("split(line") == 1 and plan.count("([0-9]{4})-([0-9]{2})") == 2  # its shape, then its value


@pytest.mark.parametrize("layout,time,want", [
    ("yyyy-MM-dd HH:mm", "0001-01-01 00:00", dt.datetime(1, 1, 1)), ("yyyy-MM-dd HH:mm", "0000-01-01 00:00", None),
    ("yyyy-MM-dd HH:mm", "2020-1-01 00:00", None), ("d/M/yyyy H:mm", "29/2/2020 7:05", dt.datetime(2020, 2, 29, 7, 5)),
    ("d/M/yyyy H:mm", "29/2/2021 7:05", None), ("d/M/yyyy H:mm", "2/13/2020 7:05", None)])
def test_times_are_real_minutes_in_the_layout(spark, layout, time, want):
    assert parse(spark, [f"A,{time},1,2"], layout)[1].ts == want


def test_day_first_layout(spark):
    got = parse(spark, ["A,5/3/2020 7:05,1,2", "A,2020-03-05 07:05,1,2", "A,31/4/2020 7:05,1,2"], "d/M/yyyy H:mm")
    assert got[1].ts == dt.datetime(2020, 3, 5, 7, 5)
    assert got[2].reason == "bad_time" and got[3].reason == "bad_time"


def test_seasonal_line_parsing(spark):
    good = "A b\t" + ";".join(["1"] * 11 + ["null"]) + "," + ";".join(["2"] * 11 + ["null"])
    bad_count = "A\t" + ";".join(["1"] * 11) + "," + ";".join(["2"] * 12)
    bad_num = "A\t" + ";".join(["1"] * 11 + ["n/a"]) + "," + ";".join(["2"] * 12)
    df = spark.createDataFrame([(good,), (bad_count,), (bad_num,), ("no tab",)], "line string")
    rows = profile_text.parse_seasonal(df).collect()
    assert rows[0].reason is None and rows[0].station == "A b" and rows[0].temperature[11] is None
    assert [r.reason for r in rows[1:]] == ["bad_shape", "bad_number", "no_tab"]


def test_period_key_splits_at_last_comma(spark):
    df = spark.createDataFrame([("Cape, North,7\t1.5,2",), ("A,13\t1,2",), ("A,2020\t1,2",)], "line string")
    m = profile_text.parse_period(df, "month").collect()
    assert (m[0].station, m[0].month) == ("Cape, North", 7) and m[1].reason == "bad_month"
    y = profile_text.parse_period(df, "year").collect()
    assert y[2].year == 2020 and y[0].reason == "bad_year"


@pytest.mark.parametrize("value,expected", [
    (28.0, "28.0"), (1e-4, "1.0E-4"), (0.001, "0.001"), (1e7, "1.0E7"), (9999999.0, "9999999.0"),
    (2.82879384806159e17, "2.82879384806159E17"), (1e23, "1.0E23"), (-0.5, "-0.5"), (float("nan"), "NaN"),
    (123456789.123, "1.23456789123E8"), (-1.5e-7, "-1.5E-7"),
])
def test_java_text(value, expected):
    assert _java_text(value) == expected


@settings(max_examples=300, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_java_text_round_trips(v):
    assert float(_java_text(v)) == v


def test_profile_text_round_trip(spark, scratch):
    rows = [("Harbour", [28.0, None] + [0.1 + 0.2] * 10, [1e-5, 3.0e8] + [64.5] * 10)]
    df = spark.createDataFrame(rows, "station string, temperature array<double>, humidity array<double>")
    out = df.select(text.seasonal_line(df.station, df.temperature, df.humidity).alias("line"))
    text.write_lines(out, f"{scratch}/profiles")
    back = profile_text.read_layout_text(spark, f"{scratch}/profiles", "seasonal").first()
    assert back.reason is None
    assert (back.station, back.temperature, back.humidity) == rows[0]
    with pytest.raises(Exception):
        text.write_lines(out, f"{scratch}/profiles")


def test_centroid_text_round_trip(spark):
    cents = spark.createDataFrame([(0, [1.5] * 12 + [60.25] * 12), (1, [10.0, 20.0])], "cluster_id int, centroid array<double>")
    lines_df = cents.select(text.centroid_line(cents.cluster_id, cents.centroid).alias("line"))
    back = {r.cluster_id: r.centroid for r in profile_text.parse_centroids(lines_df).collect()}
    assert back == {0: [1.5] * 12 + [60.25] * 12, 1: [10.0, 20.0]}


def test_number_tokens(spark):
    from station_profiles.functions.numbers import is_number

    toks = ["1", "-2.5", "+3.", "1e5", "2.5E-3", " 7 ", "NaN", "-Infinity", ".5", "12..5", "n/a", "", "1,5", "0x10"]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    got = {r.t: r.ok for r in df.select("t", is_number(df.t).alias("ok")).collect()}
    assert [t for t in toks if got[t]] == ["1", "-2.5", "+3.", "1e5", "2.5E-3", " 7 ", "NaN", "-Infinity"]


def test_saved_duplicates_compare_line_text(spark):
    from station_profiles.plans.explore import consistent_once

    a = "A\t" + ";".join(["1.0"] * 12) + "," + ";".join(["2"] * 12)
    b = "A\t" + ";".join(["1.00"] * 12) + "," + ";".join(["2"] * 12)
    c = "B\t" + ";".join(["1"] * 12) + "," + ";".join(["2"] * 12)
    df = spark.createDataFrame([(a,), (b,), (c,), (c,)], "line string")
    rows = profile_text.well_formed(profile_text.parse_seasonal(df), "station", "temperature", "humidity", "line")
    assert [r.station for r in consistent_once(rows, ["temperature", "humidity"]).collect()] == ["B"]


def test_observation_files_and_layout_writer(spark, scratch):
    from station_profiles.sources.reading_lines import read_observations

    path = f"{scratch}/raw"
    spark.createDataFrame([("North Field,2020-01-15 06:00,-3.5,81.25",), ("North Field,2020-01-15 07:00,M,80.0",),
                           ("Harbour,2021-07-01 12:30,28.0,64.5",)], "value string").coalesce(1).write.text(path)
    rows = {(r.station, r.temperature) for r in read_observations(spark, path).where("reason IS NULL").collect()}
    assert rows == {("North Field", -3.5), ("North Field", None), ("Harbour", 28.0)}
    monthly = spark.createDataFrame([("Harbour", 7, 28.0, 64.5)], "station string, month int, temperature double, humidity double")
    text.write_table(monthly, f"{scratch}/monthly", "monthly", "text")
    assert [r.value for r in spark.read.text(f"{scratch}/monthly").collect()] == ["Harbour,7\t28.0,64.5"]
    back = profile_text.read_layout_text(spark, f"{scratch}/monthly", "monthly").first()
    assert (back.station, back.month, back.temperature, back.humidity) == ("Harbour", 7, 28.0, 64.5)
