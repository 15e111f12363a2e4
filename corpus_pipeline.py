"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before kept and returns those it
keeps, in the columns of the documents table; the last returns where each piece
of each document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertflow.llm import leaks, packing, repeats, similar, toxicity
from alertflow.llm.storage import saved
from alertflow.llm.tokens import TokenizerFile, default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return similar.without_similar(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return repeats.without_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into training sequences."""
    return packing.packed_documents(docs, TokenizerFile.read(default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
