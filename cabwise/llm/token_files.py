"""Tokenized documents as Parquet files made for selective reads.

Each row is one document: its id, its place in the whole corpus and its ids as a list.
Row groups and pages are kept small and the files are sorted by document id, so a reader
that asks for a range of documents, or for the lengths only, touches few pages.  Ids are
dictionary-encoded where a page has few distinct ones and delta-encoded elsewhere.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.storage import bounded_broadcast
from cabwise.llm.tokens import encoder, id_lists

#: Up to this many files their places are broadcast, a few dozen bytes each.
MOST_FILES = 1_000_000
SCHEMA = "doc_id bigint, file_start bigint, n_tokens bigint, ids array<int>"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_group_bytes: int = 32 << 20,
    page_rows: int = 2000,
) -> None:
    """Write the ids of every text, each followed by ``end_id``, in rising order of document id.

    A NULL text counts as empty; rows with a NULL id come first; repeated ids keep one
    row per input row, in order of their texts' checksums; other columns are left out.
    ``file_start`` counts the ids before a document within its file.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]

    def encoded(batches):
        encode, end, start = encoder(tokenizer), end_id.to_bytes(4, "little"), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x + end for x in encode(part[1].to_pylist())]
                starts, lengths = [], []
                for x in ids:
                    starts.append(start)
                    lengths.append(len(x) // 4)
                    start += len(x) // 4
                yield pa.RecordBatch.from_arrays([part[0], pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), id_lists(ids)], ["doc_id", "file_start", "n_tokens", "ids"])

    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(encoded, SCHEMA)
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents, with ``start``: the ids of all documents before each one.

    Files follow each other in rising order of document id, so a file starts where the
    ones before it end; only their totals meet in one place, one small row per file.
    """
    rows = spark.read.schema(SCHEMA).parquet(path).withColumn("file", F.col("_metadata.file_name"))
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    # numbers of more than five digits make a name longer, so names are compared by length first
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(bounded_broadcast(starts, MOST_FILES), "file").select("doc_id", (F.col("base") + F.col("file_start")).alias("start"), "n_tokens", "ids")
