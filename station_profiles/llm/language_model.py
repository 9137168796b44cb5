"""Log probabilities of texts under a hierarchical Pitman-Yor model.

Each word is a context with a restaurant of its own for the words that follow it.  A
new table there sends a customer to the restaurant that all contexts share, and a new
table in that one orders its word from the spelling model, whose restaurants are
contexts of bytes with shared parents; so unseen words get their probability from how
they are spelled.  The seatings of pairs, words and bytes are drawn in turns, and the
predictive probabilities of words average several draws.

The probability of a word after another is that of the shared restaurant times the
share of new tables in the context, and more if the pair was seen.  So the score of a
text is a sum over its words and its pairs, each of which has one value.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_profiles.llm.spelling import LEAST_SHARE, ORDER, Spelling, fit_spelling, grams, seat
from station_profiles.llm.tables import saved
from station_profiles.llm.words import lower_words, mix, word_codes

#: The end of a text counts as a word; no other word is empty.  It comes before the first word too.
END_OF_TEXT = b""
STRENGTH = 1.0
SAMPLES = 5
#: Words and pairs with at least this share of all tokens, a million of each at most, are sent to every worker.
FREQUENT_SHARE = 1e-6
#: Pairs are summed up within a task by this many tokens.
TOKENS_AT_ONCE = 1_000_000


@dataclass
class LanguageModel:
    """``values`` has ``code, n, known, base, score`` for every word of the corpus and
    every pair of words in training texts: how often it came there, whether it is a
    known word, and what it adds to the log10 probabilities by count and by the model."""

    values: DataFrame
    tokens: int


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.reshape(-1)), rows.shape[1]).cast(pa.list_(pa.array(rows[:0, 0]).type))


def token_codes(text: str | None) -> np.ndarray:
    """Codes of the words of a text and its end."""
    return word_codes([*lower_words(text), END_OF_TEXT])


def pair_codes(before: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + codes)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts in training texts."""
    for batch in batches:
        counts, every = Counter(), {END_OF_TEXT}
        for text, trains in zip(batch.column(0), batch.column(1).to_pylist()):
            words = lower_words(text.as_py())
            if trains:
                counts.update(words)
                counts[END_OF_TEXT] += 1
            else:
                every.update(words)
        words = list(every.union(counts))
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(word_codes(words).astype(np.int64)), pa.array(map(counts.__getitem__, words), pa.int64())],
                                         names=["word", "code", "n"])


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each token with the one before it, and how often they came so."""
    waiting, held = [], 0

    def summed() -> pa.RecordBatch:
        before = np.concatenate([np.roll(codes, 1) for codes in waiting])
        codes = np.concatenate(waiting)
        _, first, n = np.unique(pair_codes(before, codes), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(before[first].astype(np.int64)), pa.array(codes[first].astype(np.int64)), pa.array(n)], names=["before", "code", "n"])

    for batch in batches:
        for text in batch.column(0):
            waiting.append(token_codes(text.as_py()))
            held += len(waiting[-1])
            if held > TOKENS_AT_ONCE:
                yield summed()
                waiting, held = [], 0
    if waiting:
        yield summed()


@dataclass
class Seating:
    """Customers, tables and discount of the restaurant that all contexts share."""

    customers: float
    tables: float
    discount: float

    def probability(self, customers: np.ndarray, tables: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        new = (STRENGTH + self.discount * self.tables) * spelled
        return (customers - self.discount * tables + new) / (STRENGTH + self.customers)


SEATED = "word binary, customers long, code long, n long, weight double, top long, chance double"


def _seat_words(spelling: Spelling, seating: Seating, samples: int, seed: int):
    """Draw the tables of each word; ``chance`` averages its probability over the draws."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, customers, codes = batch.column(0).to_pylist(), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            if not words:
                continue
            spelled = 10.0 ** spelling.log10_probability(words)
            # Seeded by the words, so that a task that runs again draws the same tables.
            rng = np.random.default_rng([seed, int(codes.astype(np.uint64).sum())])
            chance = np.zeros(len(words))
            for _ in range(samples):
                top = seat(customers, (STRENGTH + seating.discount * seating.tables) * spelled, seating.discount, rng)
                chance += seating.probability(customers, top, spelled) / samples
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(top), pa.array(chance)], names=["word", "customers", "code", "n", "weight", "top", "chance"])

    return run


def _seat_pairs(discount: float, seed: int):
    """Draw the tables of pairs; ``new`` is the weight of a new table."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, codes, n, new = (c.to_numpy() for c in batch.columns)
            rng = np.random.default_rng([seed, int(pair_codes(before.astype(np.uint64), codes.astype(np.uint64)).sum())])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(seat(n, new, discount, rng))], names=["before", "code", "n", "tables"])

    return run


def _spelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams of all words of a task, each with the number of tables that ordered it."""
    held, sums, new = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate([held, *(g for g, _ in waiting)]), return_inverse=True)
        return found, np.bincount(at, np.concatenate([sums, *(n for _, n in waiting)]), len(found)).astype(np.int64)

    for batch in batches:
        words, tables = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        if words:
            gram, owner = grams(words)
            waiting.append((gram, tables[owner]))
            new += len(gram)
        if new > 2_000_000:
            (held, sums), new = merged(), 0
            waiting.clear()
    held, sums = merged()
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int64)), pa.array(sums)], names=["gram", "n"])


def _learn_spelling(words: DataFrame, seed: int) -> Spelling:
    """Fit the spelling of ``word, top`` rows: each table of the shared restaurant is one customer."""
    left = saved(words.select("word", "top").mapInArrow(_spelled, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
                 .where("n > 0"), "grams")
    every = left.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    cells = []
    for length in range(ORDER, -1, -1):
        context = F.shiftrightunsigned("gram", 8).bitwiseAND(F.lit((1 << 8 * length) - 1))
        seen = left.withColumn("context", context)
        own = seen.groupBy("context").agg(F.sum("n").alias("all")).where(F.col("all") >= (LEAST_SHARE * every if length else 0)).select("context")
        rows = (seen.join(own, "context", "left_semi").groupBy("context", F.col("gram").bitwiseAND(F.lit(255)).alias("byte"))
                .agg(F.sum("n").alias("n")).toArrow())
        cells.append(tuple(rows[c].to_numpy().astype(np.uint64) for c in ("context", "byte", "n")))
        left = seen.join(own, "context", "left_anti").select("gram", "n")
    return fit_spelling(cells[::-1], seed)


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many words came once and twice."""
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)


def _rate_pairs(discount: float):
    """What a pair that was seen adds to the score of its words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, codes, n, tables, new = (c.to_numpy() for c in batch.columns)
            pair = pair_codes(before.astype(np.uint64), codes.astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair), batch.column(2), pa.array(np.log10(1 + (n - discount * tables) / new))], names=["code", "n", "score"])

    return run


def _with_new_tables(pairs: DataFrame, words: DataFrame, often: float) -> DataFrame:
    """Pairs with ``new``, the weight of a new table: that of the context times the
    chance of the word.  Words that came ``often`` are sent to every worker, so that
    the pairs of none gather in one task."""
    columns = pairs.columns
    for key, value in (("code", "chance"), ("before", "weight")):
        named = words.select(F.col("code").alias(key), F.col("n").alias("came"), value)
        common = F.broadcast(named.where(F.col("came") >= often).drop("came"))
        rest = named.where(F.col("came") < often).drop("came")
        columns = [*columns, value]
        pairs = pairs.join(common, key).select(columns).union(pairs.join(common, key, "left_anti").join(rest, key).select(columns))
    return pairs.withColumn("new", F.col("chance") * F.col("weight")).drop("chance", "weight")


def _with_customers(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Words with their ``customers`` in the shared restaurant, one for each table in a
    context, and the number of tables ``own`` in the restaurant of what follows them."""
    none = F.lit(0).cast("long")
    tables = (pairs.select("code", F.col("tables").alias("customers"), none.alias("own")).union(pairs.select("before", none, "tables"))
              .groupBy("code").agg(F.sum("customers").alias("customers"), F.sum("own").alias("own")))
    return words.join(tables, "code", "left").select(*words.columns, *(F.coalesce(c, none).alias(c) for c in ("customers", "own")))


def fit_language_model(documents: DataFrame, trains: str, seed: int = 5) -> LanguageModel:
    """Learn from the texts of rows whose boolean column ``trains`` is true; the
    other rows only add their words to the table of words to score."""
    marked = documents.select("text", F.coalesce(F.col(trains), F.lit(False)).alias("trains"))
    words = saved(marked.mapInArrow(_count, "word binary, code long, n long").groupBy("word", "code").agg(F.sum("n").alias("n")), "words")
    pairs = saved(marked.where("trains").select("text").mapInArrow(_count_pairs, "before long, code long, n long")
                  .groupBy("before", "code").agg(F.sum("n").alias("n")), "pairs")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    discount = _discount(*pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    often = 10 * FREQUENT_SHARE * tokens
    seated = pairs.withColumn("tables", F.lit(1).cast("long"))
    words = words.withColumn("top", F.least("n", F.lit(1)).cast("long"))
    for turn in range(2):
        words = saved(_with_customers(words, seated), "words-with-customers")
        sums = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("customers", "top")), *(F.count_if(F.col("customers") == n) for n in (1, 2))).first()
        seating = Seating(float(sums[0]), float(sums[1]), _discount(*sums[2:]))
        spelling = _learn_spelling(words, seed + turn)
        # The first turn seats words once, for the next spelling model; the last averages samples.
        words = saved(words.withColumn("weight", STRENGTH + discount * F.col("own")).select("word", "customers", "code", "n", "weight")
                      .mapInArrow(_seat_words(spelling, seating, SAMPLES if turn else 1, seed + turn), SEATED), "seated-words")
        if not turn:
            # A pair that came once has one table; only the others need a draw.
            drawn = _with_new_tables(pairs.where("n > 1"), words, often).mapInArrow(_seat_pairs(discount, seed), "before long, code long, n long, tables long")
            seated = seated.where("n = 1").union(saved(drawn, "seated-pairs"))
            words = words.select("word", "code", "n", "top")
    rated = _with_new_tables(seated, words, often).mapInArrow(_rate_pairs(discount), "code long, n long, score double")
    values = words.select("code", "n", (F.col("n") > 0).cast("double").alias("known"), F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (types + 1))).alias("base"),
                          F.log10(F.col("chance") * F.col("weight") / (STRENGTH + F.col("n"))).alias("score"))
    return LanguageModel(saved(values.union(rated.select("code", "n", F.lit(0.0), F.lit(0.0), "score")), "values"), tokens)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``documents``.

    Tokens are the lower-cased words and one end; a missing or empty text is the end
    alone.  The texts must be among those the model was made with.  Repeated rows and
    missing ids give a row each.  Frequent words and pairs are looked up where they
    occur; only the others meet the model in a join, in which none is frequent."""
    parts = ["known", "base", "score"]
    frequent = model.values.where(F.col("n") >= FREQUENT_SHARE * model.tokens).select("code", *parts).toArrow().sort_by("code")
    values = np.column_stack([frequent[c].to_numpy() for c in parts])
    shared = documents.sparkSession.sparkContext.broadcast((frequent["code"].to_numpy(), values))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        codes, values = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            sums, sizes, rest = np.zeros((batch.num_rows, len(parts))), [], []
            for i, text in enumerate(batch.column(1)):
                words = token_codes(text.as_py())
                own = np.concatenate([words, pair_codes(np.roll(words, 1), words)]).astype(np.int64)
                at = np.searchsorted(codes, own)
                hit = (codes[np.minimum(at, len(codes) - 1)] == own) if len(codes) else np.zeros(len(own), bool)
                sums[i] = values[at[hit]].sum(axis=0)
                sizes.append(len(words))
                rest.append(own[~hit])
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), batch.column(0), pa.array(sizes, pa.int64()), _lists(sums), pa.array(rest, pa.list_(pa.int64()))],
                                             names=["row", "doc_id", "n_tokens", "sums", "rest"])

    found = saved(documents.select("doc_id", "text").mapInArrow(
        look_up, "row long, doc_id long, n_tokens long, sums array<double>, rest array<long>"), "frequent-scores")
    rare = (found.select("row", F.explode("rest").alias("code")).join(model.values, "code").groupBy("row").agg(*(F.sum(c).alias(c) for c in parts)))
    n_known, base, score = (F.col("sums")[i] + F.coalesce(F.col(c), F.lit(0.0)) for i, c in enumerate(parts))
    return found.join(rare, "row", "left").select("doc_id", "n_tokens", n_known.cast("long").alias("n_known"), base.alias("base_score"), score.alias("score"))
