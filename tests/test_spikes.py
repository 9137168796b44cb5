"""Exact medians of groups by bracketing, and spikes set aside by them."""

import math
import random
import statistics as st

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from station_profiles.operators import medians
from station_profiles.plans import spikes
from station_profiles.sources import tables
from tests.helpers import duck_rows, spark_rows


def groups():
    rng = random.Random(5)
    made = {"hot": [rng.gauss(0, 10) for _ in range(20_001)], "even": [rng.gauss(0, 1) for _ in range(4_000)],
            "ties": [1.0] * 700 + [2.0] * 700, "one": [3.5], "two": [1.0, 2.0], "steps": [float(rng.randrange(5)) for _ in range(999)]}
    return made


@pytest.mark.parametrize("margin", [2.0, 0.0])  # 0 makes brackets miss
def test_medians_are_exact(spark, margin):
    odd = [("one", None), ("one", math.nan), ("one", math.inf), ("none", None)]
    table = spark.createDataFrame([(k, v) for k, vs in groups().items() for v in vs] + odd, "k string, v double").repartition(7)
    got = {r.k: (r.n, r.median) for r in medians.exact_medians(table, ["k"], "v", accuracy=200, margin=margin).collect()}
    assert got == {k: (len(v), pytest.approx(st.median(v), abs=1e-12)) for k, v in groups().items()}


def test_only_values_near_the_middle_are_ordered(spark, monkeypatch):
    seen = []
    middle = medians._middle
    monkeypatch.setattr(medians, "_middle", lambda rows, brackets, keys: seen.append((rows, brackets)) or middle(rows, brackets, keys))
    table = spark.createDataFrame([("hot", v) for v in groups()["hot"]], "k string, v double")
    medians.exact_medians(table, ["k"], "v", accuracy=1000).collect()
    (rows, brackets), = seen
    inside = rows.join(brackets, "k").where("value between lower and upper").count()
    assert inside < 20_001 * 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spikes_match_sql_and_other_readings_stay(spark, data_root, scratch, folder):
    d = f"{data_root}/{folder}"
    found = spikes.quarantine_temperature_spikes(spark, d)
    assert spark_rows(found) == duck_rows(spikes.SPIKES_SQL, d, ["readings"], found.columns)
    readings = tables.readings(spark, d)
    quarantine, cleaned = spikes.split_spikes(readings, scratch)
    assert cleaned.columns == readings.columns
    both = cleaned.unionByName(quarantine.drop("median"))
    code = lambda df: df.select(F.xxhash64(*readings.columns).alias("c")).groupBy("c").count()
    assert code(both).exceptAll(code(readings)).isEmpty() and code(readings).exceptAll(code(both)).isEmpty()


def test_readings_meet_their_medians_once(spark, sf001, scratch, monkeypatch):
    writes, parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: writes.append(path) or parquet(self, path, *a, **k))
    quarantine, cleaned = spikes.split_spikes(tables.readings(spark, sf001), scratch)
    assert len(writes) == 2  # the medians, and all readings in one pass
    assert quarantine.count() + cleaned.count() == tables.readings(spark, sf001).count()


def test_no_readings_give_two_empty_stores(spark, sf001, scratch):
    quarantine, cleaned = spikes.split_spikes(tables.readings(spark, sf001).limit(0), scratch)
    assert quarantine.columns == [*cleaned.columns, "median"] and quarantine.isEmpty() and cleaned.isEmpty()
