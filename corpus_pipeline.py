"""A text corpus prepared for language-model training, stage by stage.

Each stage takes all documents the one before kept, and its result is written
as Parquet and read again: documents of low quality go, repeated lines go, one
document of each near-duplicate group stays, long repeated strings go, and the
rest is packed into sequences of tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import line_duplicates, near_duplicates, ordinal, packing, queries, repeated_text
from ordermart.operators.graph import checkpoint_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of a good quality grade is at least one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    graded = ordinal.grade_documents(docs, ordinal.train(docs, labels, "quality"))
    return graded.where("reached").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one."""
    return line_duplicates.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of over 50 words, or of 400 bytes, that occur more than once."""
    return repeated_text.remove_repeats(docs, words=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, with their token ids, placed in sequences of 4096 tokens."""
    return packing.pack_documents(docs, queries.word_bpe_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-text removal", drop_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, through Parquet in the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
