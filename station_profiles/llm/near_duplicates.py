"""Near-duplicate texts by one-permutation MinHash with optimal densification.

One hash deals the word shingles of a text into bins and keeps the smallest in
each; an empty bin copies a bin that the text's own bins decide, chosen alike for
all texts.  Bands of bins are the buckets in which similar texts meet.  Inside a
bucket candidates form a star around one text, so their number grows with the
bucket's size, not its square.  Candidates are compared by their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from station_profiles.llm.components import connected_components
from station_profiles.llm.tables import saved
from station_profiles.llm.words import mix, shingle_codes

#: At a similarity of 0.8, texts miss each other in all bands with a probability of 1 in 10,000; at 0.85, of 1 in a million.
BANDS, ROWS = 30, 6
BINS = BANDS * ROWS


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest code per bin, with empty bins filled.  ``shingles`` must not be empty."""
    codes = mix(shingles)
    bins = (codes % np.uint64(BINS)).astype(np.int64)
    least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, bins, codes)
    full = np.zeros(BINS, bool)
    full[bins] = True
    empty = np.flatnonzero(~full)
    attempt = np.uint64(0)
    source = np.arange(BINS)
    while len(empty):
        attempt += np.uint64(1)
        pick = (mix(empty.astype(np.uint64) * np.uint64(1_000_003) + attempt) % np.uint64(BINS)).astype(np.int64)
        hit = full[pick]
        source[empty[hit]] = pick[hit]
        empty = empty[~hit]
    return least[source]


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def _sketches(size: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, keys = [], [], []
            for text in batch.column(1):
                shingles = shingle_codes(text.as_py(), size)
                counts.append(len(shingles))
                # Two sums of scrambled codes name the whole set.
                names.append(mix(shingles).sum().tobytes() + mix(shingles + np.uint64(1)).sum().tobytes() if len(shingles) else None)
                keys.append(band_keys(signature(shingles)).astype(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "name", "bands"])

    return sketch


def _compare(size: int, percent: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, None
        for batch in batches:
            a, b, text_a, text_b = batch.columns
            keep = []
            for i, node in enumerate(a.to_pylist()):
                if node != last:
                    last, centre = node, shingle_codes(text_a[i].as_py(), size)
                other = shingle_codes(text_b[i].as_py(), size)
                small, large = sorted((len(centre), len(other)))
                if 100 * small < percent * large:
                    continue
                both = len(np.intersect1d(centre, other, assume_unique=True))
                if 100 * both >= percent * (small + large - both):
                    keep.append(i)
            rows = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays([a.take(rows), b.take(rows)], names=["a", "b"])

    return compare


def _differences(size: int, percent: int):
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        lengths = [len(codes) for *_, codes in rows]
        columns = [np.repeat(np.array(column), lengths) for column in list(zip(*rows))[:-1]]
        columns.append(np.concatenate([codes for *_, codes in rows]).astype(np.int64))
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["centre", "node", "part", "seeks", "excess", "size", "shown", "code"])

    def differ(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre, rows, held = None, None, [], 0
        for batch in batches:
            for a, b, part, text_a, text_b in zip(*batch.columns):
                if a != last:
                    last, centre = a, shingle_codes(text_a.as_py(), size)
                own = shingle_codes(text_b.as_py(), size)
                added = np.setdiff1d(own, centre, assume_unique=True)
                removed = np.setdiff1d(centre, own, assume_unique=True)
                codes = np.concatenate([added, removed])
                # Two texts are linked if twice their common differences reach the sum of both excesses, in units of 100 + percent.
                excess = (100 + percent) * len(codes) - (100 - percent) * len(own)
                linked = 100 * (len(own) - len(added)) >= percent * (len(centre) + len(added))
                # The least that this text has in common with one it is linked with, if the
                # other isn't linked with the centre and, where this one isn't either, has no smaller excess.
                need = (percent * len(added) + 100 * len(removed)) // (100 + percent) + 1 if linked else -(-excess // (100 + percent))
                rows.append((a.as_py(), b.as_py(), part.as_py(), not linked, excess, len(codes), len(codes) - need + 1, codes))
                held += len(codes)
                if held > 100_000:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return differ


def with_texts(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs ``a, b`` and their other columns, followed by both texts."""
    texts = documents.select("doc_id", "text")
    members = pairs.join(texts, pairs.b == texts.doc_id).select(*pairs.columns, F.col("text").alias("text_b"))
    return members.join(texts, members.a == texts.doc_id).select(*pairs.columns, F.col("text").alias("text_a"), "text_b")


def confirm_links(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose texts share enough of their shingles."""
    return with_texts(pairs, documents).mapInArrow(_compare(size, percent), "a long, b long")


def pairs_by_differences(around: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that may link parts; ``around`` holds a centre ``a`` in the part
    ``home`` and a text ``b`` in ``part``.  Texts that the centre links are found at once.

    A text x that isn't linked with the centre can be linked with m only if x and m
    differ from the centre in the same shingles, in about half of all those of m, and
    in more if m isn't linked with the centre either.  So m shows just enough of its
    differences that one of them must be among those of x, and of these the ones that
    fewest texts x have.  Where x and m meet first, enough differences must be left for
    a link.  Members of one part that the centre
    links are alike to every x if they differ in as many shingles and in the same ones of those
    that any x has; one of them stands for all.  A text that misses the threshold
    narrowly thus meets few members of a large group of copies, and no link is lost."""
    differences = saved(with_texts(around.select("a", "b", "part"), documents).mapInArrow(
        _differences(size, percent), "centre long, node long, part long, seeks boolean, excess long, size long, shown long, code long"), "differences")
    seekers = differences.where("seeks").groupBy("centre", "code").agg(F.count("*").alias("n"))
    counted = saved(differences.join(seekers, ["centre", "code"], "left"), "counted-differences")
    same = ["centre", "part", "excess", "size", "shown", "common"]
    alike = (counted.where("not seeks").groupBy("centre", "part", "node", "excess", "size", "shown")
             .agg(F.bit_xor(F.when(F.col("n").isNotNull(), F.xxhash64("code"))).alias("common"))
             .where("common is not null").groupBy(same).agg(F.min("node").alias("node")).select("centre", "node"))
    rarest = Window.partitionBy("centre", "node").orderBy("n", "code")
    placed = saved(counted.where("seeks").unionByName(counted.where("not seeks").join(alike, ["centre", "node"], "left_semi"))
                   .withColumn("place", F.dense_rank().over(rarest)).where("n is not null").withColumn("left", F.col("size") - F.col("place")), "placed-differences")
    x = placed.where("seeks").select("centre", "code", F.col("node").alias("x"), F.col("part").alias("p"), F.col("excess").alias("excess_x"), F.col("left").alias("left_x"))
    m = placed.where("place <= shown").select("centre", "code", F.col("node").alias("m"), F.col("part").alias("q"), "seeks", "excess", "left")
    enough = 2 * (100 + percent) * (1 + F.least("left", "left_x")) >= F.col("excess") + F.col("excess_x")
    once = ~F.col("seeks") | (F.struct("excess", "m") < F.struct("excess_x", "x"))
    linked = differences.where("not seeks").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    return (x.join(m, (x.centre == m.centre) & (x.code == m.code) & (x.p != m.q) & once & enough)
            .select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b"))
            .union(around.where("part <> home").select("a", "b").join(linked, ["a", "b"], "left_semi")).distinct())


def hubs(links: DataFrame) -> DataFrame:
    """``node, hub``: the centre with most links (``degree, id``) among a node and those it is linked with."""
    degrees = links.groupBy("a").agg(F.struct(F.count("*").alias("degree"), F.col("a").alias("id")).alias("hub"))
    return (links.join(degrees, "a").select(F.col("b").alias("node"), "hub").union(degrees.select("a", "hub"))
            .groupBy("node").agg(F.max("hub").alias("hub")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document (``doc_id, text``).

    Texts are linked if their sets of distinct shingles have a Jaccard similarity
    of at least ``percent`` / 100; ``component_id`` is the smallest id reachable by
    links.  Shingles are runs of ``shingle_words`` lower-cased words; a shorter text
    is one shingle.  A text without words is empty and linked with nothing.  Rows
    without id are left alone: their component is missing too.  Rows that repeat an
    id are one document if their texts are alike.

    Texts with equal sets are one class from the start.  Stars are drawn twice, the
    second time among the texts that the first centre of a bucket left out.  Last come
    the pairs that still lie in one bucket but in two components, as far as their
    differences from the centre allow a link, so none is lost to the choice of a centre."""
    sketches = saved(documents.select("doc_id", "text").mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, name binary, bands array<long>"), "sketches")
    named = sketches.where("name is not null and doc_id is not null")
    classes = saved(named.groupBy("name").agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands")), "classes")
    buckets = classes.select(F.explode("bands").alias("bucket"), F.col("first").alias("node"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    members = saved(buckets.join(shared, "bucket"), "buckets")

    links = saved(confirm_links(members.where("node <> low").select(F.col("low").alias("a"), F.col("node").alias("b")).distinct(),
                                documents, shingle_words, percent), "star-links")
    parts = connected_components(links)
    for step in ("second", "last"):
        placed = (members.where("n > 2").join(parts, "node", "left")
                  .select("bucket", "node", "low", F.coalesce("component", "node").alias("part")))
        split = (placed.groupBy("bucket").agg(F.min("part").alias("p"), F.max("part").alias("q"),
                                              F.max(F.when(F.col("node") == F.col("low"), F.col("part"))).alias("low_part"))
                 .where("p < q").select("bucket", "low_part"))
        placed = saved(placed.join(split, "bucket"), "split-buckets")
        if step == "second":
            rest = placed.where("part <> low_part")
            centres = rest.groupBy("bucket").agg(F.min(F.struct("node", "part")).alias("centre"))
            pairs = (rest.join(centres, "bucket").where("part <> centre.part")
                     .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct())
        else:
            # An edited copy as centre would differ from all others alike, so take the text with most links.
            placed = placed.join(hubs(links), "node", "left").withColumn("hub", F.coalesce("hub", F.struct(F.lit(0).cast("long").alias("degree"), F.col("node").alias("id"))))
            centres = placed.groupBy("bucket").agg(F.max(F.struct("hub", "part")).alias("centre"))
            around = (placed.join(centres, "bucket").where("node <> centre.hub.id")
                      .select(F.col("centre.hub.id").alias("a"), F.col("centre.part").alias("home"), F.col("node").alias("b"), "part").distinct())
            pairs = pairs_by_differences(around, documents, shingle_words, percent)
        more = saved(confirm_links(pairs, documents, shingle_words, percent), f"{step}-links")
        if not more.isEmpty():
            links = links.union(more)
            parts = connected_components(links)

    found = classes.join(parts, classes["first"] == parts.node, "left").select("name", F.coalesce("component", "first").alias("component_id"))
    return (sketches.join(found, "name", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
