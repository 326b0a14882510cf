"""Hard negatives: for an anchor and a row like it, the rows of other labels that score almost as high.

Scores are inner products of whole numbers.  They come from packed products: the components
of several candidates share one wide integer, each in a field of its own and shifted by a
bias so that none is negative.  One product with an anchor's component then serves all of
them, and the sum over the components holds every candidate's score in its field.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.llm.storage import bounded_broadcast, stored

#: Rows in a block of candidates and of anchors; their scores meet in one table of this size.
CANDIDATES, ANCHORS = 4096, 512
#: Doubles hold whole numbers of this many bits exactly, and multiply them fastest.
EXACT_BITS = 53
#: Greater scores count as this one, far beyond any that real embeddings reach.
MOST_SCORE = 1 << 50
BLOCK = ("ids", "labels", "vectors", "bars")


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two tables of whole numbers (as doubles), exactly."""
    n, bias = len(candidates), max(float(-candidates.min(initial=0)), 0.0)
    sums = np.abs(anchors).sum(axis=1).max(initial=0)
    # a field's sum stays below this in size; one more bit is for its sign
    width = int(sums * (candidates.max(initial=0) + bias)).bit_length() + 1
    fields, wide = EXACT_BITS // width, np.float64
    if not fields:  # rare, huge components: integers of any width
        fields, wide = 4, object
        anchors, candidates, bias = (np.frompyfunc(int, 1, 1)(x) for x in (anchors, candidates, bias))
    fields = min(fields, max(n, 1))
    shifted = np.zeros((-(-n // fields) * fields, candidates.shape[1]), wide)
    shifted[:n] = candidates + bias
    packed = sum(shifted[k::fields] * (1 << width * k) for k in range(fields))
    total = anchors @ packed.T
    total = total.astype(np.int64) if wide is np.float64 else total
    half = 1 << (width - 1)
    total = total + sum(half << width * k for k in range(fields))  # no field borrows from the next
    scores = np.empty((len(anchors), len(shifted)), total.dtype)
    for k in range(fields):
        scores[:, k::fields] = ((total >> width * k) & ((1 << width) - 1)) - half
    scores = scores[:, :n] - (anchors.sum(axis=1) * bias).astype(total.dtype)[:, None]
    return np.clip(scores, -MOST_SCORE, MOST_SCORE).astype(np.int64)


def _blocks(rows: DataFrame, size: int, scale: float, prefix: str = "") -> DataFrame:
    """``id, label, vector, bars`` gathered into blocks of up to ``size`` rows, by rising id within a block.

    Components become ``floor(scale * x)``; shorter vectors end in zeros.  Every array is
    one binary value, rows first.
    """
    names = [prefix + name for name in BLOCK]

    def table(lists: pa.ListArray, kind: type) -> np.ndarray:
        lengths = lists.value_lengths().to_numpy()
        filled = np.zeros((len(lists), lengths.max(initial=0)), kind)
        filled[np.arange(filled.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        return filled

    def gathered(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                order = np.argsort(part["id"].to_numpy(), kind="stable")
                vectors = np.floor(scale * table(part["vector"], np.float64))
                arrays = [part["id"].to_numpy(), part["label"].to_numpy(), vectors, table(part["bars"], np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array([x[order].tobytes()], pa.binary()) for x in arrays], names)

    return rows.mapInArrow(gathered, ", ".join(f"{name} binary" for name in names))


def _first(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``most`` greatest ``allowed`` scores; of equal ones the first."""
    n = scores.shape[1]
    order = np.where(allowed, scores * -CANDIDATES + np.arange(n), np.iinfo(np.int64).max)
    columns = np.argpartition(order, most, axis=1)[:, :most] if n > most else np.broadcast_to(np.arange(n), order.shape)
    rows = np.repeat(np.arange(len(scores)), columns.shape[1])
    columns = columns.ravel()
    found = allowed[rows, columns]
    return rows[found], columns[found]


def _search(candidates: DataFrame, anchors: DataFrame, most: int, percent: int | None) -> DataFrame:
    """``anchor_id, place, id, score``: for every anchor its first ``most`` rows.

    Without ``percent`` these are other rows of its label, at ``place`` 0.  With it, there is
    a list for each of the anchor's ``bars``, of the rows of other labels that score at most
    the bar and at least ``percent`` of it.

    A stated set of anchors meets all rows, so blocks are paired with blocks.  A pair passes
    on each anchor's first rows only.
    """

    def searched(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, anchor_ids, anchor_labels = (np.frombuffer(row[k], np.int64) for k in ("ids", "labels", "a_ids", "a_labels"))
                vectors, anchor_vectors = (np.frombuffer(row[k], np.float64).reshape(n, -1) for k, n in (("vectors", len(ids)), ("a_vectors", len(anchor_ids))))
                both = min(vectors.shape[1], anchor_vectors.shape[1])
                scores = packed_products(anchor_vectors[:, :both], vectors[:, :both])
                alike = anchor_labels[:, None] == labels
                if percent is None:
                    lists = [alike & (anchor_ids[:, None] != ids)]
                else:
                    bars = np.frombuffer(row["a_bars"], np.int64).reshape(len(anchor_ids), -1, 1)
                    lists = [~alike & (scores <= bar) & (100 * scores >= percent * bar) for bar in bars.transpose(1, 0, 2)]
                for place, allowed in enumerate(lists):
                    a, c = _first(scores, allowed, most)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor_ids[a], np.full(len(a), place), ids[c], scores[a, c])], ["anchor_id", "place", "id", "score"])

    pairs = candidates.crossJoin(bounded_broadcast(anchors, 64))
    found = pairs.mapInArrow(searched, "anchor_id bigint, place bigint, id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: float = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its first ``positives`` other rows of the same label, by falling
    score and rising id.  For each of them the first ``negatives`` rows of other labels follow
    whose score is at most the positive's and at least ``least_percent`` of it.

    Rows with a NULL id, label, vector or component, or one that isn't finite, take no part.
    A shorter vector counts as ending in zeros.  Of anchors with one id the first by label and
    vector counts; other repeated rows are candidates each.  Without anchors the result is empty.
    """
    rows = embeddings.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.array().cast("array<bigint>").alias("bars"),
        is_anchor.alias("is_anchor"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    candidates = _blocks(rows.drop("is_anchor"), CANDIDATES, scale)
    anchors = stored(rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "bars")).alias("row")).select("id", "row.*"), "anchors")
    parts = anchors.count() // ANCHORS + 1

    near = stored(_search(candidates, _blocks(anchors.repartition(parts), ANCHORS, scale, "a_"), positives, None), "positives")
    # missing bars are 0; no positive belongs to their lists, so the last join drops them
    bars = near.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("bars"))
    asked = anchors.drop("bars").join(bars, anchors["id"] == bars["anchor_id"]).drop("anchor_id")
    hard = _search(candidates, _blocks(asked.repartition(parts), ANCHORS, scale, "a_"), negatives, least_percent)
    near = near.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
