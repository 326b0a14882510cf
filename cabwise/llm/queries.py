"""The corpus operators applied to the tables of a folder, one result row per document, piece or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.llm import decontamination, exact_dedup, html_text, jaccard_join, licenses, lm_scores, packing, quality, rules, storage, token_files
from cabwise.llm.tokens import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its sequence, offset and a checksum of its ids."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    pieces = packing.with_crc32(packed)
    return pieces.selectExpr("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "0L AS offset", "bucket")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token files, read them back and return each document's place and checksum."""
    path = storage.new_folder(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return packing.with_crc32(token_files.read_tokens(spark, path))


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    return exact_dedup.find_copies(_table(spark, folder, "documents")).drop("row_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    return quality.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage that stands in a document."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to: nine tenths of their three-word shingles are the same."""
    rows = jaccard_join.number_rows(_table(spark, folder, "documents"))
    return jaccard_join.find_links(rows, "row_id", words=3, percent=90).drop("row_id")


def fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of all documents."""
    return lm_scores.score_documents(_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the rules keep it."""
    found = rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.select("doc_id", *rules.COUNTS[:5], "base_failed", "kept", "oddness")
