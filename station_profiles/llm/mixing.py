"""Mixing sources to target weights by capped water-filling.

All sources together keep their total number of words.  Each gets a share in
proportion to its weight, but at most ``max_epochs`` times its own words; what
it can't take goes to the others by weight, until none is above its limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from station_profiles.llm.tables import free_name, saved

#: Places that the seeded order of documents has, in two steps of STEP.
STEP = 256


def word_count(text: Column) -> Column:
    """Number of runs of ``[^\\x20\\x09-\\x0D]``; 0 for a missing text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def fill_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``, one row per source.

    Weights go to the sources in code point order, a missing name last, and
    repeat.  Order the sources by how early they reach their limit: if those
    before one are full, the level of the rest is what they leave over their
    weight.  The true level is the highest of these."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    fills = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before, rest = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    return (sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_epochs))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "target"))


def _last_taken(parts: DataFrame, place: str) -> DataFrame:
    """Of parts of sources with ``words`` each and the words still ``wanted``:
    the words before each part in the order of ``place``."""
    before = Window.partitionBy("source").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))


def plan_mix(documents: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, cut``.

    ``documents`` has ``source, size, place``.  The mix takes every document
    ``epochs`` times and those placed before ``cut`` once more.  Words are summed
    by ranges of places first, then inside the range where the target is met, so
    no step sorts the documents of a source."""
    step = documents.groupBy("source", F.floor(F.col("place") / STEP).alias("high")).agg(F.sum("size").alias("words"))
    step = saved(step, "mix-parts")
    targets = (fill_targets(step.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("wanted", F.col("target") - F.col("epochs") * F.col("source_size")))
    targets = saved(targets, "mix-targets")
    named = targets.select(F.col("source").alias("of"), "wanted")
    # The range that holds the last wanted word; none if every range fits.
    edge = (_last_taken(step, "high").join(named, F.col("source").eqNullSafe(F.col("of")))
            .where(F.col("before") + F.col("words") > F.col("wanted"))
            .groupBy("of").agg(F.min_by(F.struct("high", (F.col("wanted") - F.col("before")).alias("left")), "high").alias("edge"))
            .select("of", "edge.high", "edge.left"))
    fine = (documents.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.floor(F.col("place") / STEP) == F.col("high")))
            .groupBy("source", "place", "left").agg(F.sum("size").alias("words")))
    inside = (_last_taken(fine, "place").where(F.col("before") + F.col("words") / 2 <= F.col("left"))
              .groupBy(F.col("source").alias("in")).agg(F.max("place").alias("last")))
    return (targets.join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
            .join(inside, F.col("source").eqNullSafe(F.col("in")), "left")
            .select("source", "source_size", "target", "epochs",
                    F.when((F.col("wanted") <= 0) & (F.col("source_size") > 0), 0).when(F.col("high").isNull(), STEP * STEP)
                    .otherwise(F.coalesce(F.col("last") + 1, F.col("high") * STEP)).alias("cut")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 7) -> DataFrame:
    """All rows and columns of ``documents`` (``doc_id, text, source`` at least)
    with a struct ``mix`` of ``size, source_size, target, copies``.

    ``copies`` is how often the mix takes the document: each source's whole
    repetitions, and one more for a seeded choice that ends with the document
    next to the target.  A missing text has no words; a missing source is a
    source of its own, the last.  Equal rows are taken alike.  If the table has
    a column ``mix``, the new one gets underscores added."""
    size, place, out = (free_name(documents, n) for n in ("size", "place", "mix"))
    rows = documents.withColumns({
        size: word_count(F.col("text")),
        place: F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(STEP * STEP)),
    })
    slim = saved(rows.select("source", F.col(size).alias("size"), F.col(place).alias("place")), "mix-sizes")
    plan = plan_mix(slim, weights, max_epochs)
    plan = saved(plan, "mix-plan").select(F.struct("*").alias(free_name(rows, "plan")))
    p = F.col(plan.columns[0])
    copies = (p["epochs"] + F.when(F.col(place) < p["cut"], 1).otherwise(0)).cast("int")
    return (rows.join(plan, F.col("source").eqNullSafe(p["source"]))
            .select(*documents.columns, F.struct(F.col(size).alias("size"), p["source_size"].alias("source_size"),
                                                 p["target"].alias("target"), copies.alias("copies")).alias(out)))
