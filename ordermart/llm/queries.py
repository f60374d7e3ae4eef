"""Jobs of the corpus tools over a folder of input tables.

Each function takes a session and the folder that holds ``documents``,
``labels`` and the other tables as ``<table>.parquet``, and returns one result
over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import (
    bpe,
    lexical_search,
    line_duplicates,
    near_duplicates,
    near_vectors,
    ordinal,
    packing,
    quality_rules,
    repeated_text,
    token_alignment,
    url_filters,
)

# Which sites to take pages from; the longest rule that fits counts.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_bpe_path() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return _tokenizer("word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group at 85% shared three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"), size=3, percent=85)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's expected quality grade, and whether to keep it."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    return ordinal.grade_documents(docs.select("doc_id", "text"), ordinal.train(docs, labels, "quality")) \
        .withColumnRenamed("reached", "kept").drop("text")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's expected toxicity severity, and whether it counts as toxic."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    return ordinal.grade_documents(docs.select("doc_id", "text"), ordinal.train(docs, labels, "toxic")) \
        .withColumnRenamed("expected_grade", "expected_severity").withColumnRenamed("reached", "toxic").drop("text")


def anomalous_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's rule statistics and the verdict of rules and forest."""
    return quality_rules.flag_anomalies(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")) \
        .select("doc_id", *quality_rules.STATISTICS[:5], "base_failed", "kept", "score")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), word_bpe_path(), with_ids=False)


def repeated_text_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes."""
    return repeated_text.removal_digests(_table(spark, source_dir, "documents"), length=400)


def bpe_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and decoded text of every document."""
    return bpe.round_trips(_table(spark, source_dir, "documents"), word_bpe_path())


def repeated_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line, by document and number, that nearly repeats an earlier one."""
    return line_duplicates.repeated_lines(_table(spark, source_dir, "documents")).select("doc_id", "line")


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's links and group at a cosine of 0.9."""
    return near_vectors.near_vectors(_table(spark, source_dir, "embeddings"))



def page_address_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host, path and whether to take it."""
    return url_filters.judge_addresses(_table(spark, source_dir, "pages"), SITE_RULES)


def best_documents_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def tokenizer_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return token_alignment.alignment_strength(
        _table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
