"""Exact medians of groups of any size, in bounded memory.

A median by sorting or by counting every value keeps a whole group in one task.
Here a quantile summary of fixed size first brackets the middle of each group;
then values below the bracket are only counted, and those inside are counted by
value.  Both passes combine rows before their shuffle, and what is left of a
group to order is the small share inside its bracket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _middle(rows: DataFrame, brackets: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n, below, found, low, high``: the two middle values of each group,
    right where the bracket holds them, and how many values lie below and inside."""
    inside = F.when(F.col("value") >= F.col("lower"), F.col("value"))
    counted = (rows.join(brackets, keys).where(F.col("value") <= F.col("upper"))
               .groupBy(*keys, "n", inside.alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    so_far = F.sum("rows").over(Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first()))
    at = lambda rank: F.min(F.when(F.col("so_far") >= rank, F.col("value")))
    return (counted.withColumn("so_far", so_far).groupBy(*keys, "n").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("below"),
        F.sum("rows").alias("found"), at(F.ceil(F.col("n") / 2)).alias("low"), at(F.floor(F.col("n") / 2) + 1).alias("high")))


def exact_medians(table: DataFrame, keys: list[str], value: str, accuracy: int = 1000, margin: float = 2.0) -> DataFrame:
    """``keys, n, median``: the exact median of a group's finite values, the mean
    of the middle two for an even count, and how many values there are.

    The bracket reaches ``margin`` times the summary's rank error, ``n / accuracy``,
    to either side of the middle.  Groups whose bracket missed the middle are
    counted by value from end to end, so the result is exact in any case.  Null,
    NaN and infinite values are left out; groups of nothing else have no row."""
    number = F.col(value).cast("double")
    rows = table.select(*keys, number.alias("value")).where(F.abs(number) < float("inf"))
    share = margin / accuracy
    ends = F.percentile_approx("value", [max(0.5 - share, 0.0), min(0.5 + share, 1.0)], accuracy)
    groups = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), ends.alias("ends"), F.min("value").alias("least"), F.max("value").alias("most")).persist()
    near = _middle(rows, groups.select(*keys, "n", F.col("ends")[0].alias("lower"), F.col("ends")[1].alias("upper")), keys).persist()
    hit = (F.col("below") < F.ceil(F.col("n") / 2)) & (F.col("found") > F.floor(F.col("n") / 2))
    missed = near.where(~hit).select(*keys)
    found = near.where(hit)
    if not missed.isEmpty():
        whole = groups.join(missed, keys, "left_semi").select(*keys, "n", F.col("least").alias("lower"), F.col("most").alias("upper"))
        found = found.unionByName(_middle(rows, whole, keys))
    return found.select(*keys, "n", ((F.col("low") + F.col("high")) / 2).alias("median"))
