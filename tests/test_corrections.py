"""Backfilled, withdrawn and filled readings and profiles, against SQL and plain Python."""

import collections
import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from station_profiles.plans import corrections, filling
from station_profiles.plans.seasonal import preset
from station_profiles.sources import tables
from tests.helpers import duck_rows, spark_rows
from tests.test_archive import NUMBER, month_of
from tests.test_jobs import numpy_fit


def complete_readings(folder):
    """``(station, ts, temperature, humidity)`` of the complete readings."""
    return duckdb.sql(f"""SELECT station, strftime(ts, '%Y-%m-%d %H:%M'), temperature, humidity, strftime(ts, '%S') FROM read_parquet('{folder}/readings.parquet')
                          WHERE temperature IS NOT NULL AND humidity IS NOT NULL""").fetchall()


def iso(text):
    if "/" not in text:
        return text
    date, time = text.split(" ")
    day, month, year = date.split("/")
    return f"{year}-{int(month):02}-{int(day):02} {time.zfill(5)}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    before, added = collections.defaultdict(list), set()
    taken = set()
    for station, ts, t, h, _ in complete_readings(d):
        before[station, int(ts[5:7])].append((t, h))
        taken.add((station, ts))
    for (line,) in duckdb.sql(f"SELECT line FROM read_parquet('{d}/archive_lines.parquet')").fetchall():
        f = line.split(",")
        if len(f) >= 4 and NUMBER.fullmatch(f[2]) and NUMBER.fullmatch(f[3]) and month_of(f[1]) and (f[0], iso(f[1])) not in taken:
            added.add((f[0], iso(f[1]), str(float(f[2])), str(float(f[3]))))
    after = collections.defaultdict(list, {k: list(v) for k, v in before.items()})
    for station, ts, t, h in added:
        after[station, int(ts[5:7])].append((float(t), float(h)))
    names = sorted({s for s, _ in after})
    vectors = {}
    for s in names:
        v = np.array([np.mean(after[s, m], axis=0) if (s, m) in after else [np.nan] * 2 for m in range(1, 13)]).T.reshape(-1)
        if np.isfinite(v).all():
            vectors[s] = v
    _, labels, _ = numpy_fit(np.array(list(vectors.values())), preset(spark, d, "seasonal_preset"))
    cluster = dict(zip(vectors, map(int, labels)))
    gained = collections.Counter(a[0] for a in added)
    months = lambda table, s: sum((s, m) in table for m in range(1, 13))
    expected = [(s, gained[s], months(before, s), months(after, s), cluster.get(s)) for s in names]
    assert sorted(map(tuple, corrections.archive_backfill(spark, d).collect())) == expected


def test_backfill_adds_nothing_twice(spark, sf001, scratch):
    lines = tables.archive_lines(spark, sf001)
    once = corrections.backfill(tables.readings(spark, sf001), lines, f"{scratch}/once")
    again = corrections.backfill(once.drop("added"), lines, f"{scratch}/again")
    assert once.where("added").count() > 0 and again.where("added").isEmpty() and once.count() == again.count()
    assert spark.read.parquet(f"{scratch}/once/quarantine").where("reason is null").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawal(spark, data_root, scratch, folder):
    d = f"{data_root}/{folder}"
    readings = tables.readings(spark, d)
    found = corrections.withdraw(readings, "2021-03-01 00:00", "2021-04-01 00:00", scratch)
    assert spark_rows(found) == duck_rows(corrections.WITHDRAWAL_SQL, d, ["readings"], found.columns)
    gone = spark.read.parquet(f"{scratch}/quarantine")
    assert gone.count() == found.agg(F.sum("withdrawn_rows")).first()[0]
    current = spark.read.parquet(f"{scratch}/current")
    assert current.where("ingested_at >= '2021-03-01' and ingested_at < '2021-04-01'").isEmpty()
    assert current.count() == current.select("station", "ts").distinct().count()


def ground_distance(a, b):
    (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
    return 2 * math.asin(math.sqrt(min(1, math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2)))


@pytest.mark.parametrize("folder,near,few", [("sf0.01", 32, 100), ("sf0.01", 6, 0), ("odd", 32, 100)])
def test_filled_profiles(spark, data_root, scratch, folder, near, few):
    d = f"{data_root}/{folder}"
    places = {s: (a, b) for s, a, b in duckdb.sql(f"SELECT station, latitude, longitude FROM read_parquet('{d}/stations.parquet')").fetchall()}
    real = {s for s, (a, b) in places.items() if abs(a) <= 90 and abs(b) <= 180}
    sums = collections.defaultdict(list)
    for s, ts, t, h, _ in complete_readings(d):
        if s in places:
            sums[s, int(ts[5:7])].append((t, h))
    own = {(*k, i): v for k, rows in sums.items() for i, v in enumerate(np.mean(rows, axis=0)) if np.isfinite(v)}
    found = {r.station: r for r in filling.fill_profiles(tables.observations(spark, d), tables.stations(spark, d), scratch, 5, near, few).collect()}
    assert found.keys() == places.keys()
    for s, place in places.items():
        filled = set()
        by_distance = sorted((ground_distance(place, places[o]), o) for o in real if o != s) if s in real else []
        for month in range(1, 13):
            for i, value in enumerate((found[s].temperature[month - 1], found[s].humidity[month - 1])):
                expected = own.get((s, month, i))
                if expected is None:
                    lent = [own[o, month, i] for _, o in by_distance if (o, month, i) in own][:5]
                    expected = np.mean(lent) if lent else None
                    filled |= {month} if lent else set()
                assert value == (expected if expected is None else pytest.approx(expected)), (s, month, i)
        assert found[s].filled_months == sorted(filled)
