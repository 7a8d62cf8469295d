"""From raw documents to packed training sequences.

Five stages, each a Spark job over all that its predecessor kept: quality rules, exact and
near-duplicate removal, mixing of the sources to their weights, and packing into sequences of
token ids. Every stage's result is written before the next one reads it, so a lost executor or a
restarted job costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from groundtime.llm import exact_dedup, mixing, near_dedup, packing, quality, texts
from groundtime.llm.encoding import tokenizer_file
from groundtime.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_dedup.drop_near_duplicates(docs)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in shuffled order."""
    return mixing.mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2,048 token ids."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mixing", source_weights),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the last one's table.

    The stages' tables are written to a new folder under the session's checkpoint folder.
    """
    folder, docs = work_dir(spark, "corpus"), texts.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
