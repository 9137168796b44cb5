"""Tokens of two tokenizers aligned by the bytes where both end one.

Two tokenizers cut a text differently, but now and then a token of either ends at
the same byte.  These ends cut both lists of tokens into groups that cover the same
bytes.  A table of all links then tells which tokens usually stand for each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from station_profiles.llm.tables import saved
from station_profiles.llm.word_pieces import LAST_LATIN, byte_letters

#: How a byte-level vocabulary splits texts into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NOTHING = (0, 0, [], [])
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<pair:long,times:int>>"


class ByteLevelTokens:
    """Token ids of ``space + text`` by a byte-level vocabulary, and each token's bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        byte = {letter: b for b, letter in byte_letters().items()}
        tokens = {i: bytes(byte[c] for c in t) for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if byte.keys() >= set(t)}
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        # The rank encoder is several times as fast.  It is used where it gives the same tokens.
        ranks = {t: i for i, t in tokens.items()}
        self.ranks = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.plain = all(self.ranks.encode_ordinary(t) == self._ids(t) for t in (" It's naïve,  12 Ñandúes!\n\n x", " The quick brown-ish fox"))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, text: str) -> list[int]:
        return self.ranks.encode_ordinary(" " + text) if self.plain and max(text) <= LAST_LATIN else self._ids(" " + text)


class PieceTokens:
    """Token ids of a text by a piece vocabulary, which puts a space in front itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def ids(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


@lru_cache(maxsize=1)
def _sides(byte_level: str, pieces: str):
    """How either side encodes a text, and the bytes and printed id of each token."""
    return [(t.ids, t.bytes, list(map(str, range(len(t.bytes))))) for t in (ByteLevelTokens(byte_level), PieceTokens(pieces))]


def _align(text: str | None, sides) -> tuple[int, int, list[str], list[int]]:
    """Numbers of tokens, the groups as text, and the link of each group."""
    if not text:
        return NOTHING
    whole, ids, names, ends = b" " + text.encode(), [], [], []
    for encode, token_bytes, token_names in sides:
        found = encode(text)
        parts = [token_bytes[i] for i in found]
        if b"".join(parts) != whole:
            return NOTHING
        ids.append(found)
        names.append([token_names[i] for i in found])
        ends.append(dict(zip(accumulate(map(len, parts)), count(1))))
    (a, b), (names_a, names_b), (at_a, at_b) = ids, names, ends
    groups, links, i, j = [], [], 0, 0
    for end in sorted(at_a.keys() & at_b.keys()):
        to_a, to_b = at_a[end], at_b[end]
        if to_a - i == 1 == to_b - j:
            groups.append(f"{names_a[i]}|{names_b[j]}")
        else:
            groups.append(f"{','.join(names_a[i:to_a])}|{','.join(names_b[j:to_b])}")
        links.append(a[to_a - 1] << 32 | b[to_b - 1])
        i, j = to_a, to_b
    return len(a), len(b), groups, links


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` for every row of ``documents``.

    A is the byte-level vocabulary (.json) and B the piece vocabulary (.model);
    both paths must be readable on every machine.  ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``.  Tokens are linked if they end at the same byte, so each
    group has one link, between its last tokens; ``links`` counts them by
    ``pair``, which is A's id times 2 to the 32nd plus B's.  Missing and empty
    texts, and texts that one vocabulary can't give back byte by byte, have no
    tokens: zeros, no groups and no links.  Repeated rows and missing ids give a
    row each; other columns are ignored."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(byte_level, pieces)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # groups take several times the text's memory
                part = batch.slice(start, 500)
                rows = [_align(text, sides) for text in part.column(1).to_pylist()]
                found = [np.unique(np.array(r[3], np.int64), return_counts=True) for r in rows]
                pairs, times = (np.concatenate([f[k] for f in found]) for k in (0, 1))
                ends = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])])
                links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times.astype(np.int32))], ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)],
                     pa.array([len(r[2]) for r in rows], pa.int64()), pa.array([";".join(r[2]) for r in rows], pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return documents.select("doc_id", "text").mapInArrow(align, SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, count, best`` for every pair of linked tokens: how many links of the
    whole corpus hold it, and whether no other pair with the same B token has more.
    A B token has no more pairs than A's vocabulary has tokens."""
    counts = aligned.select(F.inline("links")).groupBy("pair").agg(F.sum("times").alias("count"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def rate_links(aligned: DataFrame, frequent: int = 200_000) -> DataFrame:
    """Add ``n_links, n_best, count_sum`` to a saved table of ``align_tokens``:
    how many links a text has, how many of them are a B token's most common one,
    and the sum of their counts.

    The ``frequent`` most common pairs, a few MB, go to every task.  Only links
    outside them are shuffled to their counts, and none of those is common enough
    to burden a single task."""
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = saved(count_links(aligned), "link-counts")
    common = F.broadcast(counts.orderBy(F.desc("count"), "pair").limit(frequent))
    links = aligned.select("row", F.inline("links"))
    total = lambda rows: rows.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    rare = links.join(common.select("pair"), "pair", "left_anti").join(counts, "pair")
    names = ["n_links", "n_best", "count_sum"]
    sums = total(links.join(common, "pair")).union(total(rare)).groupBy("row").agg(*[F.sum(n).alias(n) for n in names])
    return aligned.join(sums, "row", "left").drop("row", "links").fillna(0, names)
