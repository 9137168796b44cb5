"""Web addresses to keep out of a corpus, by rules and by the words in them.

Names of unwanted sites are often several words in one.  Words are cut apart where
the product of their frequencies is greatest (Viterbi), with frequencies from the
pages themselves.  A multinomial naive Bayes model then weighs the words of host and
path.  It learns from sites that name what they offer, such as a casino, and so comes
to know the words that keep such company.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_profiles.llm.tables import saved

#: Words by which a site says that it offers gambling, sex, drugs, or nothing but advertising.
UNWANTED = frozenset(
    "adult ads bet bets betting bingo casino casinos cialis dating escort escorts gambling jackpot lottery malware nude pharmacy phishing "
    "pills poker porn roulette sex slots spam torrent tracker viagra warez webcam xxx".split())
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 24


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z lower-cased, and the path up to a
    query or fragment.  Both are empty without ``://`` or without an address."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def word_frequencies(pages: DataFrame, least: float = 1e-6) -> dict[str, int]:
    """Counts of the words that make up ``least`` of the pages' markup-free text or
    more, which a million words can do at most."""
    text = F.lower(F.regexp_replace(F.coalesce(F.col("html"), F.lit("")), MARKUP, " "))
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word")).where(F.length("word").between(1, LONGEST))
    counts = saved(words.groupBy("word").count(), "page-words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {r.word: r["count"] for r in counts.where(F.col("count") >= total * least).collect()}


def word_splitter(frequencies: Mapping[str, int]) -> Callable[[str], tuple[str, ...]]:
    """A function that cuts a run of letters into its likeliest words.

    An unknown word costs ten times more with each letter.  Words that mark unwanted
    sites are taken to be as common as one word in 100,000 at least."""
    total = max(sum(frequencies.values()), 100_000)
    known = {w: math.log10(n / total) for w, n in frequencies.items()}
    known |= {w: max(known.get(w, -5.0), -5.0) for w in UNWANTED}
    unknown = 1 - math.log10(total)

    @lru_cache(maxsize=200_000)
    def split(letters: str) -> tuple[str, ...]:
        best, cut = [0.0], [0]
        for end in range(1, len(letters) + 1):
            score, start = max((best[start] + known.get(letters[start:end], unknown - (end - start)), start)
                               for start in range(max(end - LONGEST, 0), end))
            best.append(score)
            cut.append(start)
        words, end = [], len(letters)
        while end:
            words.append(letters[cut[end]:end])
            end = cut[end]
        return tuple(reversed(words))

    return split


def address_words(host: str, path: str, split: Callable[[str], tuple[str, ...]]) -> list[str]:
    """Words of a host and a path; digits and punctuation only separate them."""
    return [w for part in LETTERS.findall(f"{host} {unquote(path)}".lower()) for w in split(part)]


@dataclass
class UrlModel:
    frequencies: dict[str, int]
    weights: dict[str, float]
    prior: float


@lru_cache(maxsize=2)
def _splitter(table_id: int, model) -> Callable[[str], tuple[str, ...]]:
    return word_splitter(model.value)


def fit_url_model(pages: DataFrame, least: float = 1e-6, smoothing: float = 0.1) -> UrlModel:
    """Learn from ``url`` and ``html`` of all pages which words speak against a site.

    Hosts whose name holds one of the ``UNWANTED`` words are examples of the one
    class, all other hosts of the other.  A word counts once per host, however many
    pages a host has.  The model holds the words that make up ``least`` of all
    these counts or more; rarer ones say nothing."""
    frequencies = word_frequencies(pages)
    table = pages.sparkSession.sparkContext.broadcast(frequencies)
    table_id = table._jbroadcast.id()
    host, path = host_and_path(F.col("url"))

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _splitter(table_id, table)
        for batch in batches:
            found = set()
            for host, path in zip(*(c.to_pylist() for c in batch.columns)):
                unwanted = not UNWANTED.isdisjoint(address_words(host, "", split))
                found.update((host, word, unwanted) for word in address_words(host, path, split))
                found.add((host, "", unwanted))  # counts the host itself
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.bool_()))], names=["host", "word", "unwanted"])

    by_host = (pages.select(host.alias("host"), path.alias("path")).where("host <> ''")
               .mapInArrow(words, "host string, word string, unwanted boolean").distinct())
    counts = saved(by_host.groupBy("word").agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good")), "url-words")
    hosts = counts.where("word = ''").first()
    sums = counts.where("word <> ''").agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    if not hosts or not hosts.bad:
        return UrlModel(frequencies, {}, -math.inf)
    share = lambda n, total: math.log((n + smoothing) / (total + smoothing * sums[2]))
    common = counts.where((F.col("word") != "") & (F.col("bad") + F.col("good") >= (sums[0] + sums[1]) * least)).collect()
    return UrlModel(frequencies, {r.word: share(r.bad, sums[0]) - share(r.good, sums[1]) for r in common},
                    math.log(hosts.bad / max(hosts.good, 1)))


def rule_finder(rules: Mapping[str, str]) -> Callable[[str, str], str | None]:
    """A function that gives the longest rule for a host and a path.

    A rule is a host and the beginning of a path, as in ``example.org/en/``.  It
    holds for that host and all below it."""
    by_host: dict[str, list[str]] = {}
    for rule in sorted(rules, key=len, reverse=True):
        by_host.setdefault(rule.partition("/")[0], []).append(rule)

    def find(host: str, path: str) -> str | None:
        fitting, name = [], host
        while name:
            fitting += [r for r in by_host.get(name, []) if path.startswith(r[len(name):])][:1]
            name = name.partition(".")[2]
        return max(fitting, key=len, default=None)

    return find


def judge_urls(pages: DataFrame, model: UrlModel, rules: Mapping[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``rules`` gives the verdict, ``allow`` or ``block``, of each rule; the longest
    rule that fits an address decides, and where none does, the model.  ``score``
    is the model's probability that the site is unwanted.  A page without a host is
    allowed.  Repeated rows give a row each; other columns are ignored."""
    context = pages.sparkSession.sparkContext
    table, weights, prior, rules = context.broadcast(model.frequencies), context.broadcast(model.weights), model.prior, dict(rules)
    table_id = table._jbroadcast.id()
    host, path = host_and_path(F.col("url"))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, find, weight = _splitter(table_id, table), rule_finder(rules), weights.value
        for batch in batches:
            found, verdicts, scores = [], [], []
            for host, path in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                odds = prior + sum(weight.get(w, 0.0) for w in address_words(host, path, split)) if host else -math.inf
                scores.append(1 / (1 + math.exp(min(-odds, 700))))
                found.append(find(host, path))
                verdicts.append(rules[found[-1]] if found[-1] else "block" if odds > 0 else "allow")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(verdicts, pa.string()), pa.array(scores, pa.float64())],
                names=["page_id", "host", "path", "rule", "verdict", "score"])

    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, score double")
