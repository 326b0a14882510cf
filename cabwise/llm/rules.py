"""Quality rules: statistics of each text, and an isolation forest that finds the odd ones.

Each tree of the forest splits a few hundred documents at random places until they stand
alone.  Texts with unusual statistics stand alone early, so their paths are short.  How
short is too short is read off all labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.shingles import MIX, spread
from cabwise.llm.storage import stored

#: Statistics of a text, all counted over the whole of it.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks", "n_distinct"]
BLANKS, SYMBOLS, MARKS = b" \t\n\x0b\x0c\r", b"#*$%&|<>", b"!?.,;:"
#: Words in a window that may not come twice.
WINDOW = 5


def repeated_words(words: np.ndarray, size: int = WINDOW) -> int:
    """How many of ``words`` (as numbers) lie in a run of ``size`` words that occurs twice or more."""
    runs = len(words) - size + 1
    if runs < 2:
        return 0
    keys = np.zeros(runs, np.uint64)
    for k in range(size):
        keys = spread(keys * MIX[0] + words[k : k + runs])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(runs, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    edges[at] += 1
    edges[at + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def count_text(text: bytes, numbers: dict[bytes, int]) -> tuple[int, ...]:
    """The :data:`COUNTS` of a UTF-8 text; ``numbers`` keeps the numbers of words seen before."""
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    for word in set(words).difference(numbers):
        numbers[word] = xxhash.xxh3_64_intdigest(word)
    ids = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    of = lambda some: int(letters[list(some)].sum())
    chars = len(text) - int(letters[128:192].sum())  # bytes that continue a code point
    return (len(words), chars - of(BLANKS), of(SYMBOLS), len(lines) - len(set(lines)), repeated_words(ids),
            len(lines), int(letters[65:91].sum()), int(letters[48:58].sum()), of(MARKS), len(set(words)))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and :data:`COUNTS` of every row; a NULL text has no words, a NULL id stays NULL.

    Words stand between ASCII white space.  Repeated rows are counted once each; other
    columns are left out.
    """

    def counted(batches):
        numbers: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            for text in batch[1]:
                if len(numbers) > 500_000:
                    numbers.clear()
                rows.append(count_text(text.as_py() or b"", numbers))
            columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch[0], *map(pa.array, columns)], ["doc_id", *COUNTS])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(counted, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and sizes that don't grow with the text, from rows of :data:`COUNTS`."""
    c = dict(zip(COUNTS, counts.astype(float).T))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    shares = [c["n_symbols"] / chars, c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_capitals"] / chars, c["n_digits"] / chars, c["n_marks"] / chars]
    # long texts repeat words more often, by about a power of their length
    variety = np.log(np.maximum(c["n_distinct"], 1)) / np.log(words + 1)
    return np.column_stack([*shares, np.log(chars / words), variety])


def _usual_path(n: int) -> float:
    """Mean steps to a random one of ``n`` rows in a random tree."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


@dataclass
class Forest:
    """Random trees as arrays: each node's feature, cut and left child, and the path length of a leaf."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    rows: int

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int, size: int, seed: int = 0) -> Forest:
        random, grown, size = np.random.default_rng(seed), [], min(size, len(rows))
        deepest = int(np.ceil(np.log2(max(size, 2))))
        for _ in range(trees):
            nodes, waiting = [], [(rows[random.choice(len(rows), size, replace=False)], 0)]
            while waiting:  # first in, first out: a node's children are neighbours
                part, depth = waiting.pop(0)
                low, high = part.min(axis=0), part.max(axis=0)
                open_to = np.flatnonzero(high > low)
                if depth == deepest or not len(open_to):
                    nodes.append((0, np.inf, len(nodes), depth + _usual_path(len(part))))
                    continue
                f = random.choice(open_to)
                cut = random.uniform(low[f], high[f])
                nodes.append((f, cut, len(nodes) + len(waiting) + 1, 0.0))
                waiting += [(part[part[:, f] <= cut], depth + 1), (part[part[:, f] > cut], depth + 1)]
            grown.append(tuple(np.array(x) for x in zip(*nodes)))
        return cls(grown, size)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter a row's mean path, the higher."""
        paths = np.zeros(len(rows))
        for feature, cut, left, path in self.trees:
            at = np.zeros(len(rows), np.int64)
            while True:
                to = left[at] + (rows[np.arange(len(rows)), feature[at]] > cut[at])
                if (to == at).all():
                    break
                at = to
            paths += path[at]
        return 2.0 ** (-paths / max(len(self.trees), 1) / max(_usual_path(self.rows), 1.0))


def _limit(judged: DataFrame) -> float:
    """The ``oddness`` from which on most ``poor`` and fewest good documents lie, as shares of their kinds.

    Above 1, so that nothing is odd, unless there are both kinds.
    """
    bins = judged.groupBy("oddness").agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good"))
    at, poor, good = np.array([tuple(r) for r in bins.orderBy(F.desc("oddness")).collect()], float).reshape(-1, 3).T
    if not poor.sum() or not good.sum():
        return 2.0
    return float(at[np.argmax(np.cumsum(poor) / poor.sum() - np.cumsum(good) / good.sum())])


def judge(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    fewest_words: int = 10,
    most_repeated: int = 20,
    trees: int = 100,
    tree_rows: int = 256,
) -> DataFrame:
    """``doc_id``, :data:`COUNTS`, ``base_failed``, ``oddness`` (0 to 1) and ``kept`` for every row of ``docs``.

    A text fails the base rules with under ``fewest_words`` words or more than ``most_repeated``
    percent of them in repeated runs.  The others are kept unless the forest finds them odd.
    Its trees grow on ``trees * tree_rows`` labelled documents at most; the limit between odd
    and usual follows from all labelled ones (0 in ``label_col`` is poor).  NULL labels and
    ids teach nothing, of several labels the lowest counts, and without both kinds of labels
    only the base rules apply.
    """
    counted = stored(text_statistics(docs, id_col, text_col), "statistics")
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("doc_id")).agg((F.min(label_col) == 0).alias("poor"))
    known = stored(counted.join(known, "doc_id"), "labelled-statistics")
    sample = known.orderBy(F.xxhash64("doc_id"), *COUNTS).limit(trees * tree_rows).select(*COUNTS).toArrow()
    rows = np.column_stack([sample[c].to_numpy() for c in COUNTS])
    forest = Forest.grow(features(rows), trees, tree_rows) if len(rows) else Forest([], 0)

    def scored(df: DataFrame) -> DataFrame:
        def with_score(batches):
            for batch in batches:
                found = forest.score(features(np.column_stack([batch[c].to_numpy() for c in COUNTS])))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.round(found, 3))], [*batch.schema.names, "oddness"])

        return df.mapInArrow(with_score, ", ".join(f"{name} {kind}" for name, kind in df.dtypes) + ", oddness double")

    limit = _limit(scored(known)) if len(rows) else 2.0
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return scored(counted).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("oddness") < limit))
