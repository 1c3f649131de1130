"""Prepare a corpus for training: the stages in order, each on all that the one before kept.

``run`` applies them to the ``documents`` table of a folder. Every stage but the
last returns rows with the columns of that table; each result is written as
Parquet to the shared checkpoint folder and read again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from duesledger.llm.common import read_table
from duesledger.llm.decontamination import decontaminate
from duesledger.llm.exact_dedup import drop_exact_duplicates
from duesledger.llm.near_dedup import drop_near_duplicates
from duesledger.llm.packing import pack, token_pieces
from duesledger.llm.toxicity import drop_toxic
from duesledger.session import scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, placed in training sequences."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the corpus in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
