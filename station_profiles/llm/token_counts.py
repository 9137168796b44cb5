"""Token counts of whole texts by a two-tier lookup, without a shuffle of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_profiles.llm.word_pieces import WordPieces, split_words


def frequent_word_lengths(texts: DataFrame, tokenizer: str, column: str = "text",
                          sample_rows: int = 5_000, words: int = 50_000, seed: int = 1) -> dict[str, int]:
    """Token counts of the most frequent words in a seeded sample of about
    ``sample_rows`` texts: at most ``words`` entries, a few MB to broadcast.
    It only saves work: words outside it are encoded where they occur."""
    rows = texts.count()
    sample = texts.sample(fraction=min(1.0, sample_rows / max(rows, 1)), seed=seed)
    top = (sample.select(F.explode(F.split(F.col(column), "[ \\n\\t\\r]+")).alias("word"))
           .groupBy("word").count().where("count > 1")
           .orderBy(F.desc("count"), "word").limit(words).select("word").collect())
    pieces = WordPieces(tokenizer, len)
    return {r.word: pieces[r.word] for r in top}


@lru_cache(maxsize=2)
def _worker_lengths(tokenizer: str, table_id: int, table) -> WordPieces:
    return WordPieces(tokenizer, len, table.value)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``.

    ``tokenizer`` is the path of a vocabulary that drops white space, readable
    on every machine.  ``n_tokens`` counts what the tokenizer gives for the
    whole text without begin or end tokens; special strings inside a text count
    as the special tokens they are.  A missing or empty text has 0 bytes and 0
    tokens.  Repeated rows and missing ids give a row each; other columns are
    ignored."""
    texts = documents.select("doc_id", "text")
    table = texts.sparkSession.sparkContext.broadcast(frequent_word_lengths(texts, tokenizer))
    table_id = table._jbroadcast.id()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _worker_lengths(tokenizer, table_id, table)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = [sum(map(lengths.__getitem__, split_words(t))) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
