"""A document corpus made ready for training, stage by stage.

Each stage takes what the one before it kept, decides over all of it, and is written as Parquet
before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import decontamination, line_dedup, near_dedup, pieces, toxicity
from tillcast.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of every document, by the model in the folder that TOKENIZER_DIR names."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus-{name}")
    return docs
