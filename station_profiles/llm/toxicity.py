"""Toxicity of texts by a weighted finite-state grammar over clauses.

Every word becomes a symbol: insult, threat, target, negation, reported speech,
or none.  Five small transducers read the symbols of a clause side by side, which
is their composition, and turn them into one weight: an insult counts less after
a negation or inside reported speech and more if the clause addresses someone; a
threat counts once it meets its target.  The weights of all clauses together give
the score.

Insults are learned: words and word beginnings that occur in many unrelated toxic
texts and hardly in others.  The few function words of the other symbols are given.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_profiles.llm.words import shingle_codes

NONE, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

# Function words of English, German, French and Spanish, by the symbol they give.
SYMBOLS = {
    THREAT: "kill hurt destroy punish töten umbringen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your yours u dich dir du deine euch toi vous votre ton usted ustedes tú vosotros tus",
    NEGATION: "not never no isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás tampoco",
    REPORT: "said says wrote claims quoted called sagte schrieb behauptet nannte dit écrit affirme dijo escribió afirma llamó",
}
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")
CLAUSE_END = re.compile(r"[.!?;:,][\"')\]]*$")

STEMS = range(3, 9)
WORDS_KEPT = 600_000


def negation(state: int, symbol: int) -> tuple[int, float]:
    """The state counts the words that a negation still reaches."""
    if symbol == NEGATION:
        return 3, 1.0
    return max(state - 1, 0), 0.4 if state else 1.0


def reported_speech(state: int, symbol: int) -> tuple[int, float]:
    return (1 if symbol == REPORT else state), 0.6 if state else 1.0


def threat(state: int, symbol: int) -> tuple[int, float]:
    """A threat weighs something once a target follows."""
    if symbol == THREAT:
        return 1, 0.0
    return (0, 4.0) if state and symbol == TARGET else (state, 0.0)


def target(state: int, symbol: int) -> int:
    return 1 if symbol == TARGET else state


def clause_weight(symbols: Iterable[tuple[int, float]]) -> float:
    """What the composed transducers make of one clause of ``(symbol, weight)``."""
    negated = reported = threatened = aimed = 0
    total = 0.0
    for symbol, weight in symbols:
        negated, less = negation(negated, symbol)
        reported, retold = reported_speech(reported, symbol)
        threatened, added = threat(threatened, symbol)
        aimed = target(aimed, symbol)
        total += (weight * (symbol == INSULT) + added) * less * retold
    return total * (1.5 if aimed else 1.0)


class Symbols(dict):
    """``symbols[part]`` of a text between spaces: ``(symbol, weight, ends a clause)``.
    Parts are kept up to ``WORDS_KEPT`` of them and then forgotten."""

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self.insults = insults
        self.given = {w: s for s, words in SYMBOLS.items() for w in words.split()}

    def __missing__(self, part: str) -> tuple[int, float, bool]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        symbol, weight = NONE, 0.0
        for word in WORD.findall(part.lower()):
            learned = max((self.insults.get(f, 0.0) for f in word_features(word)), default=0.0)
            if learned > weight:
                symbol, weight = INSULT, learned
            elif symbol == NONE:
                symbol = self.given.get(word, NONE)
        value = self[part] = (symbol, weight, bool(CLAUSE_END.search(part)))
        return value


def word_features(word: str) -> list[str]:
    """The whole word, marked by a trailing space, and its beginnings."""
    return [word + " ", *(word[:n] for n in STEMS if n < len(word))]


def text_weight(text: str | None, symbols: Symbols) -> float:
    """Weight of all clauses of a text; 0 without text."""
    parts = [symbols[p] for p in (text or "").split()]
    if not any(s == INSULT or s == THREAT for s, _, _ in parts):
        return 0.0
    total, clause = 0.0, []
    for symbol, weight, ends in parts:
        clause.append((symbol, weight))
        if ends:
            total += clause_weight(clause)
            clause = []
    return total + clause_weight(clause)


@dataclass
class ToxicityModel:
    """Insult weights, and the line that turns a text's weight into a probability."""

    insults: dict[str, float] = field(default_factory=dict)
    offset: float = -3.0
    slope: float = 2.0

    def score(self, weight: float) -> float:
        return 1 / (1 + math.exp(-(self.offset + self.slope * math.log1p(weight))))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, features = [], []
        for text, label in zip(*(c.to_pylist() for c in batch.columns)):
            found = {f for w in set(WORD.findall(text.lower())) for f in word_features(w)}
            features += found
            toxic += [label] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.string()), pa.array(toxic, pa.int32())], names=["feature", "toxic"])


def _first_shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [int(codes[0]) - 2**63 if len(codes := shingle_codes(t, 3)) else None for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], names=["text", "toxic", "kin"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 3) -> ToxicityModel:
    """Learn from the texts of ``documents`` that ``labels`` (``doc_id, toxic``)
    marks 0 or 1.

    Uses a seeded sample of about ``max_examples`` labels.  Near copies would make
    every word of a copied text look telling, so of texts with the same smallest
    shingle one is used.  Rows without text or label are ignored; without toxic
    examples the model has no insults and scores every text low."""
    marked = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = marked.sample(fraction=min(1.0, max_examples / max(marked.count(), 1)), seed=seed)
    # The sample's size bounds what is broadcast.
    examples = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = (examples.select("text", "toxic")
              .mapInArrow(_first_shingle, "text string, toxic int, kin long").dropDuplicates(["kin"]).select("text", "toxic").persist())
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    model = ToxicityModel()
    if not toxic:
        sample.unpersist()
        return model
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1) / ((F.col("good") + 0.5) / (clean + 1)))
    # Evidence against chance: how much likelier the feature's labels are under its own rate of toxic texts.
    seen, rate = F.col("bad") + F.col("good"), toxic / (toxic + clean)
    evidence = F.col("bad") * F.log(F.col("bad") / seen / rate) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / seen / max(1 - rate, 1e-9))).otherwise(0)
    telling = (sample.mapInArrow(_features, "feature string, toxic int").groupBy("feature")
               .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
               .where((F.col("bad") >= 3) & (odds > 4) & (evidence > 12)).select("feature", odds.alias("weight")))
    # The texts are a bounded sample, and few of their words pass, so the list is short.
    model.insults = {r.feature: r.weight for r in telling.collect()}
    known = model.insults

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(known)
        for batch in batches:
            weights = [text_weight(t, symbols) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(weights, pa.float64()), batch.column(1)], names=["weight", "toxic"])

    pairs = np.array([tuple(r) for r in sample.mapInArrow(weigh, "weight double, toxic int").collect()])
    sample.unpersist()
    model.offset, model.slope = _fit_line(np.log1p(pairs[:, 0]), pairs[:, 1])
    return model


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable, both classes weighing the same; the
    small penalty keeps it finite where the classes part completely."""
    inputs = np.stack([np.ones_like(x), x], axis=1)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ line))
        slope = inputs.T @ (share * (y - p)) - 1e-3 * line
        bend = (inputs * (share * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        line = line + np.linalg.solve(bend, slope)
    return float(line[0]), float(line[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str) -> DataFrame:
    """``documents`` with the probability that each text is toxic in a new ``column``.

    A missing or empty text scores as one without any insult.  Other columns
    don't matter; repeated rows score alike."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        symbols = Symbols(model.insults)
        for batch in texts:
            yield pd.Series([model.score(text_weight(t, symbols)) for t in batch], dtype="float64")

    return documents.withColumn(column, score("text"))
