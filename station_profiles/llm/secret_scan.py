"""Secrets in texts: known forms, and strings that only a random source makes.

Known forms are assignments to password-like names, access key ids and long
hexadecimal runs.  Beyond these, each long run is weighed by how much likelier a
random source makes it than the habits of ordinary runs (names, paths, joined
words): which letter follows which, learned from all texts, and how often lower
case, upper case, digits and signs change.  An ordinary run reaches a ratio of x
with a probability of 1/x at most, whatever its length.  Runs that no random source
would make either, such as repeated letters or an alphabet, are left out by a
battery of tests.  Thresholds then hold the expected share of false finds in the
whole corpus below ``FALSE_SHARE`` within every band of lengths, since short runs
can't show as much as long ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_profiles.llm.tables import saved

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG_WORD = re.compile(r"(?<!\S)\S{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Encodings from the narrowest on: letters of each and how many they are.
ENCODINGS = tuple((re.compile(f"[{letters}]+"), size) for letters, size in (
    ("0-9", 10), ("0-9a-f", 16), ("0-9A-F", 16), ("a-z", 26), ("A-Z", 26), ("A-Z2-7", 32), ("a-z0-9", 36), ("A-Z0-9", 36),
    ("A-Za-z", 52), ("A-Za-z0-9", 62), ("A-Za-z0-9+/_-", 64)))

#: Ordinary runs either keep to one of the four letter classes or change it often.
CLASS_CHANGES = (0.02, 0.25)
#: Share of letters that follow no habit, as in abbreviations and rare languages.
NO_HABIT = 0.1
#: Each test of the battery turns away this share of random strings.
REFUSED = 1e-4
FALSE_SHARE = 0.01
#: Evidence is kept in steps of a twentieth of a power of ten, up to 10^-20.
STEPS, MOST = 20, 400
SPAN = "struct<start:int,kind:int,stop:int>"
FOUND = f"doc_id long, known array<{SPAN}>, runs array<struct<start:int,kind:int,stop:int,band:int,evidence:int>>"


def _letter_class(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


#: By byte: 1 to 26 for the letters of either case, 0 for all others.
LETTERS = np.zeros(256, np.uint8)
LETTERS[65:91] = LETTERS[97:123] = np.arange(1, 27)


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of neighbouring letters in all texts of a task, as 27 times the first plus the second."""
    counts = np.zeros(27 * 27, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            letters = LETTERS[np.frombuffer((" " + (text or "")).encode(), np.uint8)].astype(np.int16)
            counts += np.bincount(letters[:-1] * 27 + letters[1:], minlength=27 * 27)
    yield pa.RecordBatch.from_arrays([pa.array(range(27 * 27), pa.int32()), pa.array(counts)], names=["pair", "n"])


def letter_habits(counts: np.ndarray) -> list[list[float]]:
    """Log10 probability of a letter after another one, or after none (0), from
    counts of pairs."""
    seen = counts.reshape(27, 27)[:, 1:] + 0.5
    habits = (1 - NO_HABIT) * seen / seen.sum(axis=1, keepdims=True) + NO_HABIT / 26
    return np.concatenate([np.zeros((27, 1)), np.log10(habits)], axis=1).tolist()


def could_be_random(run: str, size: int) -> bool:
    """Whether a source that draws from ``size`` letters might make this run: it
    has few equal letters, and neighbours are unrelated."""
    n = len(run)
    pairs = sum(c * (c - 1) // 2 for c in Counter(run).values())
    mean = n * (n - 1) / 2 / size
    # The root of a count of rare events is about normal with a deviation of a half.
    if math.erfc((math.sqrt(pairs) - math.sqrt(mean)) * math.sqrt(2)) / 2 < REFUSED:
        return False
    codes = [ord(c) for c in run]
    centre = sum(codes) / n
    spread = sum((c - centre) ** 2 for c in codes)
    r = sum((a - centre) * (b - centre) for a, b in zip(codes, codes[1:])) / spread
    return math.erfc(abs(r) * math.sqrt(n / 2)) >= REFUSED


def evidence_of_chance(run: str, habits: list[list[float]]) -> float:
    """Log10 of how much likelier a random source makes this run than ordinary
    habits do; 0 if neither is likelier or no random source would make it."""
    size = next(size for letters, size in ENCODINGS if letters.fullmatch(run))
    classes = [_letter_class(c) for c in run]
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    kept = len(run) - 1 - changes
    by_class = max(changes * math.log10(c / 3) + kept * math.log10(1 - c) for c in CLASS_CHANGES)
    letters = LETTERS[np.frombuffer(run.encode(), np.uint8)].tolist()
    by_letter = sum(habits[a][b] for a, b in zip([0, *letters], letters)) - classes.count(2) - classes.count(3) * math.log10(4)
    # Any of the encodings might have been the source's, and either share of changes the habit.
    ratio = -len(run) * math.log10(size) - math.log10(len(ENCODINGS)) - (by_class + by_letter - math.log10(4 * len(CLASS_CHANGES)))
    return ratio if ratio > 0 and could_be_random(run, size) else 0.0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, stop)`` of the known forms, sorted."""
    spans = []
    small = text.lower()
    if any(hint in small for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    for word in LONG_WORD.finditer(text):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *word.span())]
    return sorted(spans)


def long_runs(text: str, known: list[tuple[int, int, int]], habits: list[list[float]]) -> list[tuple[int, int, int, int, int]]:
    """Long runs apart from the known forms: ``start, kind, stop``, the band of
    their length and the evidence for a random source, in steps."""
    runs = []
    for word in LONG_WORD.finditer(text):
        for m in RUN.finditer(text, *word.span()):
            if all(m.end() <= a or b <= m.start() for a, _, b in known):
                runs.append((m.start(), 3, m.end(), len(m[0]).bit_length(), min(MOST, int(evidence_of_chance(m[0], habits) * STEPS))))
    return runs


def evidence_needed(counts: Iterable[tuple[int, int, int]]) -> dict[int, int]:
    """Per band of lengths, the least evidence at which the finds expected by
    chance are at most ``FALSE_SHARE`` of all finds (Benjamini-Hochberg).
    ``counts``: band, evidence, runs."""
    bands: dict[int, Counter] = {}
    for band, evidence, n in counts:
        bands.setdefault(band, Counter())[evidence] += n
    needed = {}
    for band, runs in bands.items():
        found, every = 0, runs.total()
        for evidence in sorted(runs, reverse=True):
            found += runs[evidence]
            if every * 10 ** (-evidence / STEPS) <= FALSE_SHARE * found:
                needed[band] = evidence
    return needed


def _scan(habits: list[list[float]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = [("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            known = [known_spans(t) for t in texts]
            runs = [long_runs(t, k, habits) for t, k in zip(texts, known)]
            dicts = lambda rows, kind: [[dict(zip((n for n, _ in kind), r)) for r in row] for row in rows]
            full = [*span, ("band", pa.int32()), ("evidence", pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(dicts(known, span), pa.list_(pa.struct(span))),
                                              pa.array(dicts(runs, full), pa.list_(pa.struct(full)))], names=["doc_id", "known", "runs"])

    return run


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``documents``: an array of ``start,
    kind, stop`` sorted by start and kind, ``kind`` an index into ``KINDS``.

    Positions count code points, the stop is exclusive.  Forms of one kind don't
    overlap; of different kinds they can.  A missing or empty text has no spans;
    repeated rows and missing ids give a row each."""
    counts = np.zeros(27 * 27, np.int64)
    for pair, n in documents.select("text").mapInArrow(_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    found = saved(documents.select("doc_id", "text").mapInArrow(_scan(letter_habits(counts)), FOUND), "secret-runs")
    # Bands and steps are few, so this table has some thousand rows at most.
    counts = found.select(F.explode("runs").alias("r")).groupBy("r.band", "r.evidence").count().collect()
    needed = evidence_needed(tuple(r) for r in counts)
    enough = F.lit(False)
    run = lambda r: F.struct(r["start"].alias("start"), r["kind"].alias("kind"), r["stop"].alias("stop"))

    def passes(r):
        test = enough
        for band, evidence in needed.items():
            test = test | ((r["band"] == band) & (r["evidence"] >= evidence))
        return test

    return found.select("doc_id", F.array_sort(F.concat("known", F.transform(F.filter("runs", passes), run))).alias("spans"))


def spans_text(spans):
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["stop"])), ",")
