"""Benchmark passages inside documents, by a positional inverted index.

The index is dealt over segments of some million words.  A segment stores, for
each word in it, the ascending positions where it stands; documents follow each
other with a gap of one position, so no phrase runs across two of them.  Building
and searching need no shuffle: a segment answers for its own documents.

A search takes passages in blocks of bounded size.  For each window of a passage
it starts from the word with the fewest positions and intersects its list with
those of the other words, shifted by their places in the window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_profiles.llm.tables import saved
from station_profiles.llm.words import word_codes

#: Lower-cases A-Z and puts a space for every ASCII character but letters and digits.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SEGMENT_WORDS = 1_000_000
BLOCK_WORDS = 1_000_000

INDEX = ("segment string, doc_ids array<long>, doc_words array<long>, terms binary, counts binary, positions binary")
MATCH = "segment string, doc int, item_id long, start long, stop long"


def phrase_words(text: str | None) -> np.ndarray:
    """Codes of the words of a text: runs of letters, digits and non-ASCII characters."""
    return word_codes((text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split())


def _segment(name: str, ids: list, words: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array([len(w) for w in words], np.int64)
    codes = np.concatenate(words)
    words.clear()  # memory for the sort
    positions = np.arange(len(codes), dtype=np.uint32) + np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    firsts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))[: len(codes)])
    terms, counts = codes[firsts], np.diff(firsts, append=len(codes))
    values = [[name], [ids], [sizes], [terms.tobytes()], [counts.astype(np.uint32).tobytes()], [positions[order].tobytes()]]
    types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=[c.split()[0] for c in INDEX.split(", ")])


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, made, held = TaskContext.get().partitionId(), 0, 0
    ids, words = [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            words.append(phrase_words(text.as_py()))
            held += len(words[-1]) + 1
            if held >= SEGMENT_WORDS:
                yield _segment(f"{part}-{made}", ids, words)
                ids, words, held, made = [], [], 0, made + 1
    if ids:
        yield _segment(f"{part}-{made}", ids, words)


def index_phrases(documents: DataFrame) -> DataFrame:
    """Build and save the index of ``doc_id, text`` rows, one row per segment.

    Every row of ``documents`` is a document of its own, also if its id is
    missing or repeated; a missing text has no words."""
    return saved(documents.select("doc_id", "text").mapInArrow(_build, INDEX), "phrase-index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """``segment, doc, doc_id, n_words`` of all documents in an index."""
    return (index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "of"))
            .select("segment", "doc", F.col("of.doc_ids").alias("doc_id"), F.col("of.doc_words").alias("n_words")))


class Segment:
    """One row of the index, ready to be searched."""

    def __init__(self, sizes: np.ndarray, terms: bytes, counts: bytes, positions: bytes):
        self.terms, self.positions = np.frombuffer(terms, np.uint64), np.frombuffer(positions, np.uint32)
        self.ends = np.cumsum(np.frombuffer(counts, np.uint32), dtype=np.int64)
        # Where each document begins, counting the gaps.
        self.begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))

    def places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one index into ``positions`` of each word."""
        if not len(self.terms):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        first = np.where(at > 0, self.ends[at - 1], 0)
        return first, np.where(self.terms[at] == codes, self.ends[at], first)

    def find(self, first: np.ndarray, last: np.ndarray, slack: int) -> np.ndarray:
        """Positions where a window of words begins.  With ``slack``, all its
        words within its length plus ``slack`` words, in any order, also count."""
        order = np.argsort(last - first, kind="stable")
        rare = order[0]
        found = self.positions[first[rare] : last[rare]].astype(np.int64)
        reach = len(order) - 1 + slack
        for i in order[1:]:
            if not len(found):
                break
            listed = self.positions[first[i] : last[i]]
            wanted = found - reach if slack else found + (i - rare)
            at = np.minimum(np.searchsorted(listed, np.maximum(wanted, 0)), len(listed) - 1)
            found = found[(listed[at] >= wanted) & (listed[at] <= found + reach) if slack else listed[at] == wanted]
        return found if slack else found - rare


def _windows(codes: np.ndarray, size: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(codes, min(size, len(codes)))


def _search(items: list[tuple[int, np.ndarray]], size: int, slack: int, segment: Segment) -> Iterator[tuple[int, int, int, int]]:
    """``doc, item_id, start, stop`` of the stretches of words that windows cover."""
    for item_id, codes in items:
        first, last = segment.places(codes)
        starts = []
        for a, b in zip(_windows(first, size), _windows(last, size)):
            if (b > a).all():
                starts.append(segment.find(a, b, slack))
        if not starts or not len(found := np.unique(np.concatenate(starts))):
            continue
        width = min(size, len(codes))
        doc = np.searchsorted(segment.begins, found, "right") - 1
        # A stretch ends where the next window begins beyond it or in another document.
        new = np.concatenate(([True], (found[1:] > found[:-1] + width) | (doc[1:] != doc[:-1])))
        opens = np.flatnonzero(new)
        closes = np.append(opens[1:], len(found)) - 1
        for d, a, b in zip(doc[opens].tolist(), found[opens].tolist(), found[closes].tolist()):
            begin = int(segment.begins[d])
            yield d, item_id, a - begin, b + width - begin


def find_passages(index: DataFrame, passages: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Stretches of indexed documents that windows of passages cover:
    ``segment, doc, item_id, start, stop``, words counted from 0, stop exclusive.

    A window is ``window`` consecutive words of a passage (``item_id, text``); a
    shorter passage is one window, one without words has none.  With ``slack`` 0
    only exact phrases count; above, ``start`` is where the rarest word of a
    near match stands.  Passages are the query set: they are read on the driver
    and sent to the executors in blocks of about ``BLOCK_WORDS`` words."""
    spark = index.sparkSession

    def search(block: list[tuple[int, np.ndarray]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    segment = Segment(np.array(row["doc_words"], np.int64), row["terms"], row["counts"], row["positions"])
                    rows = [(row["segment"], *match) for match in _search(shared.value, window, slack, segment)]
                    yield pa.RecordBatch.from_pylist([dict(zip(("segment", "doc", "item_id", "start", "stop"), r)) for r in rows], schema)

        schema = pa.schema([("segment", pa.string()), ("doc", pa.int32()), *((n, pa.int64()) for n in ("item_id", "start", "stop"))])
        return index.select("segment", "doc_words", "terms", "counts", "positions").mapInArrow(run, MATCH)

    found, block, words = None, [], 0
    for row in passages.where("text is not null").select("item_id", "text").toLocalIterator():
        codes = phrase_words(row.text)
        if len(codes):
            block.append((row.item_id, codes))
            words += len(codes)
        if words >= BLOCK_WORDS:
            found = search(block) if found is None else found.union(search(block))
            block, words = [], 0
    return search(block) if found is None else found.union(search(block)) if block else found


def passage_hits(index: DataFrame, passages: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every indexed document: how many of
    its words lie in any occurrence of a window, and the ids of the passages
    found (sorted as strings; a missing id isn't listed)."""
    # Going through the sorted stretches, each adds what lies beyond those before.
    covered = F.aggregate(
        F.array_sort("stretches"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(F.greatest(done["end"], s["stop"]).alias("end"),
                                 (done["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(done["end"], s["start"]))).alias("n")),
        lambda done: done["n"])
    hits = (find_passages(index, passages, window).groupBy("segment", "doc")
            .agg(F.collect_set(F.struct("start", "stop")).alias("stretches"),
                 F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
            .select("segment", "doc", covered.alias("n_hit"), "items"))
    return (indexed_documents(index).join(hits, ["segment", "doc"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
