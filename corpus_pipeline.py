"""Turn raw documents into packed training sequences, stage by stage.

Every stage but the last takes and returns rows with the columns of ``documents``.  Each
result is written to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.llm import decontamination, exact_dedup, jaccard_join, packing, quality
from cabwise.llm.storage import stored
from cabwise.llm.tokens import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_near_copies(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of token ids, none of which crosses documents."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near copies", keep_unlike),
    ("benchmark decontamination", keep_clean),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
