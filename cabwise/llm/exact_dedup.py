"""Exact deduplication that keeps very frequent texts out of the shuffle.

A Misra-Gries frequent-items sketch names the digests that may hold many rows; at most
``tracked`` of them, whatever the size of the input.  Their winners are worked out
exactly and broadcast, so each task settles its own copies of them.  All other digests
are rare and meet in an ordinary shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.llm.storage import stored, without_rows

#: The characters that do not count when texts are compared: space, tab, line feed,
#: vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 in hex of the text without blanks; NULL counts as empty."""
    bare = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))
    return F.sha2(bare, 256)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None, tracked: int = 1000) -> DataFrame:
    """Say for every row which row of its equal texts stays.

    The text with the most code points stays, then the smallest id (NULL last), then any
    one of wholly equal rows.  Returns ``row_id, doc_id, keep_id, group_size, kept,
    text_sha256``; ``row_id`` is ``row_col``, or a number of its own for each row.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    digests = stored(
        docs.select(
            row.alias("row_id"),
            F.col(id_col).cast("bigint").alias("doc_id"),
            F.unhex(text_digest(F.col(text_col))).alias("digest"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
        ),
        "digests",
    )
    # bitwise NOT turns the order of whole numbers round, so max() takes the smallest id
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row_id").alias("row")))
    frequent = digests.select(F.hex("digest").alias("digest")).agg(F.expr(f"approx_top_k(digest, {tracked}, {16 * tracked})").alias("top"))
    frequent = frequent.select(F.explode("top.item").alias("digest")).select(F.unhex("digest").alias("digest"))
    winners = digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    marked = digests.join(F.broadcast(winners), "digest", "left")
    settled = marked.where("best IS NOT NULL")
    group = Window.partitionBy("digest")
    rest = marked.where("best IS NULL").withColumns({"best": best.over(group), "group_size": F.count("*").over(group)})
    return settled.unionByName(rest).select(
        "row_id",
        "doc_id",
        F.bitwise_not("best.id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.bitwise_not("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    return without_rows(docs, "copies", lambda rows, row: find_copies(rows, id_col, text_col, row).where("NOT kept"))
