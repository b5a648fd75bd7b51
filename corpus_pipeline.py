"""Turns a table of documents into encoded training text: filter, deduplicate, decontaminate, redact, encode."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tractkit.llm.decontamination import drop_contaminated
from tractkit.llm.quality_rules import keep_good_documents, train_quality_model
from tractkit.llm.secrets import redact_documents
from tractkit.llm.sentencepiece import encode_documents
from tractkit.llm.simhash import keep_first_of_component
from tractkit.session import checkpoint_dir
from tractkit.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the trees trained on the folder's labels."""
    return keep_good_documents(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return keep_first_of_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the remaining texts."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored below the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
