"""Pack documents into training sequences by power-of-two decomposition.

Each document becomes pieces whose lengths are powers of two: as many pieces of the
longest length as fit, then one piece per binary digit of the rest.  A piece is a
sequence of its own, so no sequence crosses documents and none needs padding.  Pieces
of one length form a bucket, from which a trainer draws batches of equal shape.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.tokens import encoder, id_lists, ids_crc32

SCHEMA = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, bucket int, ids array<int>"


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as powers of two of at most ``longest``, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document, place, bucket (log2 of its length), ids and sequence.

    ``longest`` must be a power of two.  A NULL or empty text is its end id alone; a NULL
    id stays NULL; repeated rows are packed once each; other columns are left out.  Rows
    are packed one by one, so there is no shuffle and a long text needs memory for its
    own ids only.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def packed(batches):
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, pieces = [], []
                part = batch.slice(at, 256)
                for doc, text in zip(part[0].to_pylist(), part[1].to_pylist()):
                    ids, start = encode([text or ""])[0] + end, 0
                    for n in piece_lengths(len(ids) // 4, longest):
                        rows.append((doc, len(ids) // 4, start, n, n.bit_length() - 1))
                        pieces.append(ids[4 * start : 4 * (start + n)])
                        start += n
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.int32()])]
                yield pa.RecordBatch.from_arrays([*columns, id_lists(pieces)], ["doc_id", "doc_tokens", "start", "length", "bucket", "ids"])

    pieces = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(packed, SCHEMA)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def with_crc32(df: DataFrame, ids_col: str = "ids") -> DataFrame:
    """``df`` with the list of ids replaced by its checksum ``ids_crc32``."""
    keep = [c for c in df.columns if c != ids_col]

    def summed(batches):
        for batch in batches:
            ids = batch[ids_col]
            ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), ids_crc32(ids)], [*keep, "ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != ids_col)
    return df.mapInArrow(summed, f"{schema}, ids_crc32 bigint")
