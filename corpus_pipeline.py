"""A training corpus from raw documents: clean, deduplicate three ways, pack.

Every stage takes (spark, documents, input folder) and returns a DataFrame; all
but the last return the columns of the documents.  ``run`` stores each stage's
result as Parquet below the checkpoint folder and reads it back for the next, so
a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import exact_dedup, packing, quality_rules, similarity_join, suffix_dedup
from courtside.session import fresh_folder


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return quality_rules.clean_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return similarity_join.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one already has."""
    return suffix_dedup.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return packing.pack(packing.byte_tokens(docs))


STAGES = [
    ("quality rules", keep_clean),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    root = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
