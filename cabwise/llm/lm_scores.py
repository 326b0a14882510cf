"""Score documents by a word n-gram language model with stupid backoff.

A word's score is the share of its context's occurrences that it follows, with the two
words before it as context; a run too rare for that is judged by its last two words, at a
discount, and then by the word alone.

Every n-gram becomes a row with its count in a block of texts.  The rows are partitioned by
hash, added up to a table of counts, and joined with that table; what other blocks have
seen goes back to each block, where the scores are summed per document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.shingles import MIX, WordHashes, spread

#: Discount for each word of context given up, and the fewest occurrences that count.
DISCOUNT, LEAST = 0.4, 2
#: Letters of text in a block, about.  A frequent n-gram has one row for each block, however often it occurs.
BLOCK = 1 << 22
#: The key under which all words are counted.
ALL_WORDS = np.int64(0)
#: Without NULLs neither side of the join needs a filter, so both read the same shuffled rows.
GRAMS = "block bigint NOT NULL, key bigint NOT NULL, n bigint NOT NULL"
#: Scripts written without spaces, in which each letter counts as a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


class Block:
    """The words of some texts and the keys of the n-grams that end at each of them."""

    def __init__(self, texts: list[str | None], hashes: WordHashes):
        found = [hashes.of(text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)) for text in (t or "" for t in texts)]
        self.sizes = np.array([len(x) for x in found], np.int64)
        words = np.concatenate([*found, np.zeros(0, np.uint64)])
        place = np.arange(len(words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        #: for one, two and three words, where such a run ends
        self.ends = [np.flatnonzero(place >= k) for k in range(3)]
        runs = [spread(words)]
        for k in (1, 2):
            runs.append(np.concatenate([np.zeros(1, np.uint64), spread(runs[-1][:-1] * MIX[0] + words[1:])])[: len(words)])
        self.keys = np.concatenate([run[ends] for run, ends in zip(runs, self.ends)]).view(np.int64)

    def log_scores(self, totals: np.ndarray, all_words: int) -> np.ndarray:
        """The summed logarithms of each text's word scores; ``totals`` has the count of each key."""
        seen = np.zeros((3, int(self.sizes.sum())))
        for row, ends, n in zip(seen, self.ends, np.split(totals, np.cumsum([len(x) for x in self.ends[:2]]))):
            row[ends] = n
        score = np.log(seen[0] / max(all_words, 1))
        for k in (1, 2):
            ends = self.ends[k]
            own = np.log(np.maximum(seen[k][ends], 1) / seen[k - 1][ends - 1])
            score[ends] = np.where(seen[k][ends] >= LEAST, own, score[ends] + np.log(DISCOUNT))
        return np.bincount(np.repeat(np.arange(len(self.sizes)), self.sizes), score, len(self.sizes))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` of every row, under the model of all rows.

    Words stand between white space; A-Z counts as lower case.  A NULL or empty text has no
    words, a log score of 0 and a NULL mean.  Repeated rows are scored once each; a NULL id
    stays NULL; other columns are left out.
    """
    blocks = (docs.agg(F.sum(F.length(text_col))).first()[0] or 0) // block + 1
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    hashes = WordHashes()

    def own_counts(part: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct keys, their counts, and where each n-gram's key stands; one more key counts all words."""
        keys, same, n = np.unique(np.append(part.keys, ALL_WORDS), return_inverse=True, return_counts=True)
        n[same[-1]] = part.sizes.sum()
        return keys, n, same

    def counted(rows: pa.Table) -> pa.Table:
        keys, n, _ = own_counts(Block(rows["text"].to_pylist(), hashes))
        return pa.table({"block": pa.array(np.full(len(keys), rows["block"][0].as_py()), pa.int64()), "key": keys, "n": n})

    def scored(rows: pa.Table, others: pa.Table) -> pa.Table:
        part = Block(rows["text"].to_pylist(), hashes)
        keys, n, same = own_counts(part)
        n[np.searchsorted(keys, others["key"].to_numpy())] += others["elsewhere"].to_numpy()
        return pa.table({"doc_id": rows["doc_id"], "n_words": part.sizes, "log_score": part.log_scores(n[same[:-1]], int(n[same[-1]]))})

    grams = texts.groupBy("block").applyInArrow(counted, GRAMS).repartition("key")
    # a block knows what it has seen itself, so only n-grams of several blocks need an answer
    counts = grams.groupBy("key").agg(F.sum("n").alias("total"), F.min("block").alias("first"), F.max("block").alias("last")).where("first < last")
    others = grams.join(counts, "key").select("block", "key", (F.col("total") - F.col("n")).alias("elsewhere"))
    found = texts.groupBy("block").cogroup(others.groupBy("block")).applyInArrow(scored, "doc_id bigint, n_words bigint, log_score double")
    return found.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
