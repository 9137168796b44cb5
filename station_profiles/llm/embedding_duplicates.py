"""Near-duplicate vectors by cross-polytope hashing.

A fast rotation (three rounds of random signs and a Hadamard transform) turns a
vector; its cell is the axis it then lies nearest to, with the sign.  Two rotations
give a bucket.  In each of ``TABLES`` tables a vector lives in the bucket of its
nearest axes and also visits those of the second nearest.  Wherever a visitor meets
an inhabitant, their cosine is computed from the whole vectors.  Equal vectors are
hashed and compared once, however many they are.

At a cosine of 0.98 a pair is missed in all tables about once in 500,000 cases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_profiles.llm.components import connected_components
from station_profiles.llm.tables import saved
from station_profiles.llm.words import mix

TABLES = 8
#: Inhabitants compared at a time; fuller buckets are split into blocks of about this size.
BLOCK = 1_000


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The rows, padded to a power of two, after a seeded fast rotation."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng(seed).choice((-1.0, 1.0), (3, width)):
        turned *= signs
        half = 1
        while half < width:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(turned), width)
            half *= 2
        turned /= np.sqrt(width)
    return turned


def bucket_keys(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Keys by row, table and probe; probe 0 is the vector's own bucket."""
    keys = np.empty((len(vectors), TABLES, 4), np.uint64)
    for table in range(TABLES):
        cells = []
        for turn in range(2):
            turned = rotate(vectors, 2 * table + turn)
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            cells.append((near * 2 + (np.take_along_axis(turned, near, 1) > 0)).astype(np.uint64))
        start = mix(labels.astype(np.int64).astype(np.uint64) * np.uint64(TABLES) + np.uint64(table))
        for probe in range(4):
            keys[:, table, probe] = mix(mix(start + cells[0][:, probe // 2]) + cells[1][:, probe % 2])
    return keys


def _units(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(len(vectors), -1)


def _unit_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1, as bytes, with a digest that equal vectors of a
    label share; none for those that can't be compared."""
    for batch in batches:
        units = []
        for values in batch.column(2).to_pylist():
            vector = np.array(values if values and None not in values else [0.0], np.float64)
            top = np.abs(vector).max()
            if top > 0 and np.isfinite(top):
                vector = vector / top
                units.append((vector / np.linalg.norm(vector)).tobytes())
            else:
                units.append(None)
        same = [u and hashlib.sha256(b"%d:%b" % (label, u)).digest() for label, u in zip(batch.column(1).to_pylist(), units)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary()), pa.array(same, pa.binary())],
                                         names=["vec_id", "label", "unit", "same"])


def _visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for mixed in batches:
        sizes = pc.binary_length(mixed.column(2))
        for size in pc.unique(sizes):
            batch = mixed.filter(pc.equal(sizes, size))
            keys = bucket_keys(_units(batch.column(2)), batch.column(1).to_numpy())
            n = TABLES * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).astype(np.int64)), pa.array(np.tile(np.repeat(np.arange(TABLES, dtype=np.int32), 4), len(keys))),
                 pa.array(np.tile(np.arange(4) == 0, TABLES * len(keys))), pa.array(np.repeat(batch.column(0).to_numpy(), n))],
                names=["bucket", "at", "home", "vec_id"])


class _Bucket:
    """The inhabitants of one block of a bucket, met by one batch of visitors after another.
    ``copies`` tells how many equal vectors each inhabitant stands for."""

    def __init__(self, key: tuple, ids: np.ndarray, labels: np.ndarray, copies: np.ndarray, units: np.ndarray, least: float):
        self.key, self.ids, self.labels, self.copies, self.units, self.least = key, ids, labels, copies, units, least
        self.keys = None
        self.part = np.arange(len(ids))

    def meet(self, ids: np.ndarray, labels: np.ndarray, units: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``vec_id, linked, n`` per visitor with links: an inhabitant, and how many
        of the links no earlier table has shown."""
        linked = (units @ self.units.T >= self.least) & (ids[:, None] != self.ids) & (labels[:, None] == self.labels)
        rows, homes = np.nonzero(linked)
        if not len(rows):
            return
        new = np.ones(len(rows), bool)
        if table := self.key[1]:
            if self.keys is None:
                self.keys = bucket_keys(self.units, self.labels)[:, :, 0]
            seen = np.unique(rows)
            keys = bucket_keys(units[seen], labels[seen])
            at = np.searchsorted(seen, rows)
            for earlier in range(table):
                new &= (keys[at, earlier] != self.keys[homes, earlier][:, None]).all(axis=1)
        counts = np.zeros(len(ids), np.int64)
        np.add.at(counts, rows[new], self.copies[homes[new]])
        starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        for start, stop in zip(starts, np.append(starts[1:], len(rows))):
            parts = self.part[homes[start:stop]]
            low = parts.min()
            if (parts != low).any():
                self.part[np.isin(self.part, parts)] = low
            yield int(ids[rows[start]]), int(self.ids[homes[start]]), int(counts[rows[start]])

    def joined(self) -> Iterator[tuple[int, int, int]]:
        """Inhabitants that common visitors link, as links to one of them."""
        for i in np.flatnonzero(self.part != np.arange(len(self.part))):
            yield int(self.ids[i]), int(self.ids[self.part[i]]), 0


def _compare(least: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in range(3)], names=["vec_id", "linked", "n"])

        bucket, waiting = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            found: list[tuple[int, int, int]] = []
            groups = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)], axis=1)
            ids, labels, copies = (batch.column(i).to_numpy() for i in range(5, 8))
            cuts = np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1
            for a, b in zip(np.append(0, cuts), np.append(cuts, len(groups))):
                key, visits = tuple(groups[a, :4].tolist()), groups[a, 4]
                rows = (ids[a:b], labels[a:b], copies[a:b], _units(batch.column(8).slice(a, b - a)))
                if not visits:  # inhabitants come first, maybe over two batches
                    same = waiting is not None and waiting[0] == key
                    waiting = (key, *(np.concatenate(x) for x in zip(waiting[1:], rows))) if same else (key, *rows)
                    continue
                if waiting is None or waiting[0] != key:
                    continue  # nobody lives here
                if bucket is None or bucket.key != key:
                    found += bucket.joined() if bucket else ()
                    bucket = _Bucket(*waiting, least)
                for i in range(0, b - a, BLOCK):
                    found += bucket.meet(*(x[i : i + BLOCK] for x in (ids[a:b], labels[a:b], rows[3])))
            yield rows_of(found)
        if bucket:
            yield rows_of(list(bucket.joined()))

    return compare


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vec_id, label, embedding``.

    Two vectors are linked if their labels and numbers of values are equal and their
    cosine, in double precision, is at least ``least``.  ``n_links`` counts the other vectors linked
    directly; ``component_id`` is the smallest id that links reach.  Vectors without
    label, that are missing or zero, or that hold missing or non-finite values link
    with nothing, nor do rows without id, whose component is missing.  Rows that
    repeat an id are one vector, the smallest of them."""
    one = (embeddings.where("vec_id is not null and label is not null and embedding is not null")
           .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
           .select("vec_id", F.col("v.label").cast("long").alias("label"), "v.embedding"))
    vectors = saved(one.mapInArrow(_unit_vectors, "vec_id long, label long, unit binary, same binary").where("unit is not null"), "unit-vectors")
    classes = vectors.groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    members = saved(vectors.select("vec_id", "same").join(classes, "same").select("vec_id", "first", "copies"), "equal-vectors")
    firsts = saved(vectors.drop("same").join(members.where("vec_id = first").select("vec_id", "copies"), "vec_id"), "distinct-vectors")
    visits = saved(firsts.select("vec_id", "label", "unit").mapInArrow(_visits, "bucket long, at int, home boolean, vec_id long"), "visits")
    # Buckets that hold someone and are visited by someone else.
    met = (visits.groupBy("bucket").agg(F.count_if("home").alias("homes"), F.min("vec_id").alias("low"), F.max("vec_id").alias("high"))
           .where("homes > 0 and low < high").select("bucket", F.ceil(F.col("homes") / BLOCK).cast("int").alias("blocks")))
    placed = visits.join(met, "bucket")
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    homes = placed.where("home").select("bucket", "at", own.alias("block"), F.lit(False).alias("visits"), "vec_id")
    guests = placed.select("bucket", "at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("visits"), "vec_id")
    links = saved(homes.union(guests).join(firsts, "vec_id")
                  .select("bucket", "at", "block", F.length("unit").alias("size"), "visits", "vec_id", "label", "copies", "unit")
                  .repartition("bucket", "at", "block").sortWithinPartitions("bucket", "at", "block", "size", "visits")
                  .mapInArrow(_compare(least), "vec_id long, linked long, n long"), "vector-links")
    counts = links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n").alias("n"))
    parts = connected_components(links.select(F.col("vec_id").alias("a"), F.col("linked").alias("b"))).withColumnRenamed("node", "first")
    # What holds for the first of equal vectors holds for all of them.
    of_first = (firsts.select(F.col("vec_id").alias("first")).join(counts, "first", "left").join(parts, "first", "left")
                .select("first", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("component", "first").alias("component")))
    found = members.join(of_first, "first").select("vec_id", (F.col("n") + F.col("copies") - 1).alias("n_links"), "component")
    return (embeddings.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
