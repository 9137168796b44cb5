"""Whole seasonal profiles for all registered stations: missing months are taken
from the nearest stations that have them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from station_profiles.operators import stats
from station_profiles.operators.neighbours import nearest_neighbours
from station_profiles.operators.readings import MEASURES
from station_profiles.session import materialize, new_work_dir
from station_profiles.sources import tables

SLOT = ["month", "measure"]


def _on_sphere(registry: DataFrame) -> DataFrame:
    """``station, features``: a point on the unit sphere for every real position.
    The straight distance of two points orders stations as that on the ground does,
    and knows neither poles nor a date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return registry.where("abs(latitude) <= 90 and abs(longitude) <= 180").select("station", point.alias("features"))


def _straight(a: str, b: str) -> Column:
    gaps = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x))


def lent_values(missing: DataFrame, values: DataFrame, points: DataFrame, neighbours: int, near: int = 32, few: int = 100) -> DataFrame:
    """``station, month, measure, lent``: the mean over the nearest ``neighbours``
    stations that have the value, or over all if fewer do.

    The ``near`` nearest stations are asked first and four times as many in each
    further round, until enough have answered.  Values that only ``few``
    stations have are compared with those directly."""
    nearest = Window.partitionBy("station", *SLOT).orderBy("distance", "other")
    lenders = materialize(values.join(points, "station").select(*SLOT, F.col("station").alias("other"), F.col("features").alias("of"), "value"))
    rare = materialize(lenders.groupBy(*SLOT).count().where(F.col("count") <= few + neighbours).select(*SLOT))
    missing = missing.join(points, "station")

    def lent(pairs: DataFrame) -> DataFrame:
        ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
        return materialize(ranked.groupBy("station", *SLOT).agg(F.avg("value").alias("lent"), F.count(F.lit(1)).alias("n")))

    direct = missing.join(rare, SLOT).join(lenders, SLOT).where("station <> other")
    found = [lent(direct.withColumn("distance", _straight("features", "of")))]
    open_, total = materialize(missing.join(rare, SLOT, "left_anti").select("station", *SLOT)), points.count()
    while not open_.isEmpty():
        around = nearest_neighbours(points, near).select("station", "other", "distance")
        answers = lent(open_.join(around, "station").join(lenders, ["other", *SLOT]))
        done = answers if near >= total - 1 else answers.where(F.col("n") >= neighbours)
        found.append(done)
        if near >= total - 1:
            break
        open_, near = materialize(open_.join(done, ["station", *SLOT], "left_anti")), near * 4
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.drop("n")


def fill_profiles(readings: DataFrame, registry: DataFrame, out_dir: str, neighbours: int = 5, near: int = 32, few: int = 100) -> DataFrame:
    """``station, temperature, humidity, filled_months`` for every registered station.

    A station's own monthly means stay; a missing or non-finite one becomes the mean
    of the nearest stations' own ones, never of filled ones.  Stations without a real
    position neither lend nor borrow.  The result is saved to ``out_dir/profiles``."""
    monthly = stats.monthly_stats(readings.join(registry.select("station"), "station", "left_semi"))
    own = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
    values = materialize(monthly.select("station", "month", own).where(F.abs("value") < float("inf")))
    slots = registry.select("station", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")).select("*", F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    missing = slots.join(values, ["station", *SLOT], "left_anti")
    lent = lent_values(missing, values, materialize(_on_sphere(registry)), neighbours, near, few)
    whole = slots.join(values, ["station", *SLOT], "left").join(lent, ["station", *SLOT], "left")
    months = lambda m: F.array(*[F.max(F.when((F.col("month") == i) & (F.col("measure") == m), F.coalesce("value", "lent"))) for i in range(1, 13)])
    profiles = whole.groupBy("station").agg(
        *[months(m).alias(m) for m in MEASURES], F.sort_array(F.collect_set(F.when(F.col("lent").isNotNull(), F.col("month")))).alias("filled_months"))
    profiles.write.parquet(f"{out_dir}/profiles")
    return readings.sparkSession.read.parquet(f"{out_dir}/profiles")


def fill_profiles_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profiles of the whole station registry without holes."""
    return fill_profiles(tables.observations(spark, data_dir), tables.stations(spark, data_dir), new_work_dir(spark, "filled-profiles"))
