"""The trie of all conversations by their opening turns.

Conversations that begin alike share the computation of what they have in common.
A prefix is named by a digest of its turns.  A count-min sketch never counts too
little: where it says one, no other conversation begins that way, nor with anything
longer.  The nodes of such tails are written where they are found; only prefixes
that may be shared are shuffled and grouped.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from station_profiles.llm.tables import saved

ROWS = 4
BLOCK = 1 << 18
DIGEST, PARENT = ["h1", "h2"], ["p1", "p2"]
NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and prefix, the empty one included: ``conv_id, depth,
    h1, h2`` (the prefix's digest), ``p1, p2`` (that of the prefix before),
    ``bytes`` of the last text and whether the conversation ends there.

    Texts are reduced to codes before the shuffle.  The digest combines the codes
    of all turns so far with their places, which a window does in passing."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    code = lambda seed: F.xxhash64(F.lit(seed), role, text)
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("real"), "turn", code(1).alias("c1"), code(2).alias("c2"), F.octet_length(text).cast("long").alias("bytes"))
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().select("conv_id", *[F.lit(0).alias(c) for c in rows.columns[1:]])
    order = Window.partitionBy("conv_id").orderBy("real", F.col("turn").asc_nulls_first(), "c1", "c2")
    placed = roots.unionByName(rows).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    mixed = lambda c: F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(0)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = placed.select("*", *[F.bit_xor(mixed(c)).over(so_far).alias(h) for c, h in zip(("c1", "c2"), DIGEST)])
    return named.select("conv_id", "depth", *DIGEST, *[F.lag(h).over(order).alias(p) for h, p in zip(DIGEST, PARENT)],
                        "bytes", F.lead("depth").over(order).isNull().alias("last"))


def _cells(h1: np.ndarray, h2: np.ndarray, width: int) -> np.ndarray:
    """Each digest's cell in every row of the sketch."""
    h1, h2 = h1.astype(np.uint64), h2.astype(np.uint64) | np.uint64(1)
    rows = np.arange(ROWS, dtype=np.uint64)[:, None]
    return (((h1 + rows * h2) >> np.uint64(20)) % np.uint64(width) + rows * np.uint64(width)).astype(np.int64)


def sketch_width(prefixes: int, most: int = 1 << 24) -> int:
    """Cells per row: four for each prefix, up to ``most``.  A fuller sketch takes more
    prefixes for shared, which costs time and changes no result."""
    return min(1 << max(4 * prefixes - 1, BLOCK // ROWS - 1).bit_length(), most)


def count_min_sketch(paths: DataFrame, width: int) -> np.ndarray:
    """How many conversations have each prefix, at least: 1, or 2 for more.

    Tasks send their sketches in compressed blocks, which are added up by other
    tasks; the driver gets one sketch of ``4 * width`` bytes."""
    def local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            cells = _cells(*(batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)), width)
            for row in cells:
                found, times = np.unique(row, return_counts=True)
                counts[found] = np.minimum(counts[found] + np.minimum(times, 2), 2)
        yield from _blocks({b: part for b, part in enumerate(counts.reshape(-1, BLOCK)) if part.any()})

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(zlib.decompress(cells), np.uint8)
                sums[block] = np.minimum(sums[block] + part, 2) if block in sums else part
        yield from _blocks(sums)

    schema = "block int, cells binary"
    blocks = paths.select(*DIGEST).mapInArrow(local, schema).repartition("block").mapInArrow(merged, schema).collect()
    sketch = np.zeros((ROWS * width // BLOCK, BLOCK), np.uint8)
    for block in blocks:
        sketch[block.block] = np.frombuffer(zlib.decompress(block.cells), np.uint8)
    return sketch.reshape(-1)


def _blocks(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, cells in parts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([zlib.compress(cells.tobytes(), 1)], pa.binary())], names=["block", "cells"])


def single_prefix(paths: DataFrame, width: int) -> Column:
    """Whether the prefix before a row's own is proven to be one conversation's."""
    sketch = paths.sparkSession.sparkContext.broadcast(count_min_sketch(paths, width))

    @F.pandas_udf("boolean")
    def single(p1: pd.Series, p2: pd.Series) -> pd.Series:
        return pd.Series(sketch.value[_cells(p1.to_numpy(np.int64), p2.to_numpy(np.int64), width)].min(axis=0) == 1)

    return (F.col("depth") > 0) & single(*[F.coalesce(F.col(p), F.lit(0)) for p in PARENT])


def end_digests(ends: DataFrame) -> DataFrame:
    """``h1, h2, ends_sha256``: the SHA-256 of the ascending ids of all conversations
    that end at a node.

    Ids are joined in short pieces first.  A digest takes its pieces one after the
    other, so a node where very many conversations end needs no more memory."""
    pieces = ends.groupBy(*DIGEST, F.floor(F.col("conv_id") / 1000).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for h1, h2, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if node == (h1, h2):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (h1, h2), hashlib.sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    ordered = pieces.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "piece")
    return ordered.mapInArrow(digest, "h1 long, h2 long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], names=[*DIGEST, "ends_sha256"])


def _shared_nodes(rows: DataFrame) -> DataFrame:
    """Nodes of the rows that may be shared, each named by its smallest conversation.

    What a node adds to the sums of those above it is credited to that
    conversation, whose own path leads to them all.  So each conversation adds up
    its path from the end, and one grouping by prefix gives every sum."""
    firsts = rows.groupBy(*DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n"), F.min("last").alias("leaf"))
    credited = rows.join(firsts.select("conv_id", "depth", "n", "leaf"), ["conv_id", "depth"], "left")
    first = F.col("n").isNotNull()
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    so_far = up.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Below the deepest of these rows may follow a tail, which is the conversation's own.
    one_leaf = F.first(F.when(F.col("last"), first & F.col("leaf")).otherwise(True)).over(so_far)
    next_is_near = F.coalesce(F.lag("depth").over(up) == F.col("depth") + 1, F.lit(False))
    own_child = F.when(next_is_near, F.lag(first).over(up)).otherwise(~F.col("last"))
    parent_is_near = F.coalesce(F.lead("depth").over(up) == F.col("depth") - 1, F.lit(False))
    own_parent = (F.col("depth") > 0) & (~parent_is_near | F.lead(first).over(up))
    summed = credited.select(
        "*", one_leaf.cast("long").alias("leaves"), own_child.cast("long").alias("children"), first.alias("first"), own_parent.alias("own_parent"),
        F.sum(F.when(first, (F.col("n") - 1) * F.col("bytes")).otherwise(0)).over(so_far).alias("saved"))
    return summed.groupBy(*DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.max(p).alias(p) for p in PARENT],
        F.max(F.when(F.col("first") & F.col("own_parent"), F.col("conv_id"))).alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))


def _with_parents(nodes: DataFrame, most: int = 10_000) -> DataFrame:
    """Fill in the parents' conversations.  Parents of very many nodes, at most
    ``most`` of them, go to every task; children of the others are joined."""
    known = nodes.where("depth = 0 or parent_conv_id is not null")
    open_ = nodes.where("depth > 0 and parent_conv_id is null").drop("parent_conv_id")
    parents = nodes.where("n_children > 0").select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > nodes.count() / most
    common = F.broadcast(parents.where(many).drop("n_children"))
    return (known.unionByName(open_.join(common, PARENT))
            .unionByName(open_.join(common, PARENT, "left_anti").join(parents.where(~many).drop("n_children"), PARENT)))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = 1 << 24) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included:

    * ``conv_id, depth``: the smallest conversation that begins this way, and the
      number of turns; ``parent_conv_id`` names the node one turn shorter;
    * ``n_convs, n_children, n_leaves``: conversations that begin this way, nodes one
      turn longer, and nodes without children from here on (itself included);
    * ``saved_tokens``: UTF-8 bytes of text, here and below, that need no second
      pass because an earlier conversation had them at the same place;
    * ``ends_sha256``: digest of the ids of those that end here.

    ``turns`` has ``conv_id, turn, role, text``; turns without a number come first, and
    turns that tie or repeat all count, in an order that depends on their content.  A
    missing role or text is empty.  ``conversations`` names further ones, which
    may have no turns.  Rows without ``conv_id`` are left out, other columns ignored;
    without conversations there is no node."""
    ids = turns.select("conv_id")
    paths = saved(conversation_paths(turns, ids if conversations is None else ids.union(conversations.select("conv_id"))), "paths")
    tail = single_prefix(paths, sketch_width(paths.count(), most_cells))
    paths = saved(paths.withColumn("tail", tail), "screened-paths")
    shared = paths.where("not tail")
    nodes = _with_parents(saved(_shared_nodes(shared), "shared-nodes"))
    nodes = nodes.join(end_digests(shared.where("last").select("conv_id", *DIGEST)), DIGEST, "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
    one = F.lit(1).cast("long")
    tails = paths.where("tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))
    return nodes.select(NODES).unionByName(tails)
