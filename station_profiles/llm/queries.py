"""The operators applied to the tables below a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from station_profiles.llm import (
    embedding_duplicates,
    language_model,
    mixing,
    near_duplicates,
    page_text,
    phrase_index,
    secret_scan,
    token_alignment,
    token_counts,
    token_records,
    toxicity,
    url_filter,
)
from station_profiles.llm.tables import read
from station_profiles.session import new_work_dir


def word_tokenizer() -> str:
    """The vocabulary that token counts and token files use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(documents).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and sum them up."""
    folder = new_work_dir(spark, "token-records")
    index = token_records.write_token_records(read(spark, data_dir, "documents"), folder, word_tokenizer())
    return token_records.summarize_token_records(index, folder)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it is longer than a 2,048-token window."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), word_tokenizer())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the known forms, and all spans."""
    spans = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return spans.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def fold(remainder: int) -> Column:
    """Whether a document is in one of five folds, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == remainder, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside one held-out fold."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, read(spark, data_dir, "labels").where(~fold(0)))
    return (toxicity.score_toxicity(documents, model, "score")
            .select("doc_id", fold(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    index = phrase_index.index_phrases(read(spark, data_dir, "documents"))
    hits = phrase_index.passage_hits(index, read(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page, and its length in characters."""
    return page_text.extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the first of each is kept."""
    groups = near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.98 or more; the first of each is kept."""
    groups = embedding_duplicates.near_duplicate_vectors(read(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each text under a model learned outside one held-out fold, beside plain word counts."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.fit_language_model(documents.withColumn("trains", ~fold(1)), "trains")
    return language_model.score_texts(documents, model).select(
        "doc_id", fold(1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each
    document, and how usual its links are in the whole corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(
        read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


#: Sites and parts of sites that are judged by hand.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address lets it into the corpus, and by which rule."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return url_filter.judge_urls(pages, url_filter.fit_url_model(pages), URL_RULES)
