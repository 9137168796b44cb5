"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on,
with all their columns; the last returns what it wrote.  ``run`` saves every stage
below the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.llm import mixing, near_duplicates, phrase_index, token_records, toxicity
from station_profiles.llm.queries import word_tokenizer
from station_profiles.llm.tables import free_name, read, saved
from station_profiles.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by what ``labels`` teaches.
    Documents without text stay."""
    score = free_name(docs, "score")
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word
    shingles.  Rows that repeat an id are one document; rows without id stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti")
    again = saved(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return kept.select(docs.columns)
    return (kept.join(again, "doc_id", "left_anti").select(docs.columns)
            .union(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row, or all of a shorter item, from
    ``benchmark``."""
    row = F.xxhash64("doc_id", "text")  # names rows without id or with a repeated one, too
    index = phrase_index.index_phrases(docs.select(row.alias("doc_id"), "text"))
    code = free_name(docs, "code")
    leaks = phrase_index.passage_hits(index, read(spark, data_dir, "benchmark")).where("n_hit > 0").select(F.col("doc_id").alias(code)).distinct()
    return docs.withColumn(code, row).join(leaks, code, "left_anti").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources weigh 5 : 2 : 1 in turn."""
    mix = free_name(docs, "mix")
    mixed = mixing.mix_sources(docs).where(F.col(mix)["copies"] > 0)
    return mixed.withColumn(mix, F.explode(F.sequence(F.lit(1), F.col(mix)["copies"]))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write all documents as token records and return, read from the files,
    ``doc_id, start, n_tokens, ids_crc32`` of each."""
    folder = new_work_dir(spark, "token-records")
    return token_records.summarize_token_records(token_records.write_token_records(docs, folder, word_tokenizer()), folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_weight),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the result of the last."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
