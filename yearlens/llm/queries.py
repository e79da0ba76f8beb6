"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from yearlens.llm import (byte_pairs, embeddings, fingerprints, language_model, main_text, mixing,
                          near_duplicates, personal_data, quality, search, secrets, toxicity)
from yearlens.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mixing.source_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the rank file's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_pairs.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return byte_pairs.token_digests(read_table(spark, data_dir, "documents"), ranks)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every fifth of them by hash is held out of fitting."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = quality.fold(F.col("doc_id"), 5) == 0
    model = quality.train_quality(docs, labels.filter(~held_out))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of them by hash is held out of fitting."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = quality.fold(F.col("doc_id"), 3) == 1
    model = toxicity.train_toxicity(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.similar_embeddings(read_table(spark, data_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike they are."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual every document's words are, given the whole corpus."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, to find leaked test passages."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))
