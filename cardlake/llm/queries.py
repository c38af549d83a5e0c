"""The corpus jobs over a folder of tables: documents, labels, pages and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import decontamination, html, identifiers, languages, licenses, mixing, perplexity, quality, simhash, urls
from cardlake.sources.tables import read_table


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that state a known licence, with the licences."""
    return licenses.scan(read_table(spark, source_dir, "documents"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, sources weighing 3, 1, 2 in turn."""
    return mixing.mix(read_table(spark, source_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)


def judge_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it passes them and its language's perplexity band."""
    rows = perplexity.quality_rules(read_table(spark, source_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    return urls.judge(read_table(spark, source_dir, "pages"))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each page."""
    return html.extract(read_table(spark, source_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over 4-word shingles and its group at 4 or fewer differing bits."""
    rows = simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=4, max_bits=4)
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in documents; clean documents have no row."""
    return decontamination.leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels of two of three folds; the third is held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = quality.in_fold(F.col("doc_id"), 1)
    score = quality.scorer(quality.train(docs, read_table(spark, source_dir, "labels").where(~held_out)))
    rows = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return rows.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal identifiers of each document: counts and digest of the formatted ones, and all spans."""
    rows = identifiers.identifiers(read_table(spark, source_dir, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(identifiers.KINDS)]
    digest = F.sha2(identifiers.listed(F.col("spans")), 256).alias("base_sha256")
    return rows.select("doc_id", *counts, digest, identifiers.listed(F.concat("spans", "found")).alias("spans"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's main language, learned from three of four folds; the fourth is held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = quality.in_fold(F.col("doc_id"), 2, 4)
    rows = languages.identify(docs, languages.train(docs.where(~held_out)))
    return rows.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"))
