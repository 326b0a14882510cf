"""Spelling variants: words one letter apart, with the rarer one led back to the commoner.

All words form two tries, one read forwards and one backwards.  A word with one letter
skipped is a pair of nodes: its letters before the gap lead to one node of the first trie,
those after it to one node of the second.  Two words are neighbours exactly if such pairs
meet: gap on gap (a letter replaced) or gap on no gap (a letter inserted).  At most as many
words as there are letters meet in one pair.
"""

from __future__ import annotations

from itertools import batched, takewhile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.storage import stored

#: Latin letters; every other character ends a word.
LETTERS = r"([A-Za-zÀ-ÿ]+)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` over all texts, with A-Z in lower case; a NULL text has no words."""
    found = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), 1)).alias("word"))
    return found.groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def _common(a: str, b: str) -> int:
    """Letters that ``a`` and ``b`` share at their start."""
    return sum(1 for _ in takewhile(lambda x: x[0] == x[1], zip(a, b)))


def _trie(paths: DataFrame) -> DataFrame:
    """``path, n, number, nodes`` for distinct strings ``path``: the numbers of the trie nodes along each.

    ``nodes[i]`` is reached after ``i`` letters.  Nodes that no other string passes are left
    out.  ``number`` rises with ``path``.  Every task numbers the nodes of its own range of
    sorted strings; where a node reaches into the next range, that range takes over its number.
    """

    def rows(batches):
        made = base = TaskContext.get().partitionId() << 40
        words = ((path, n) for batch in batches for path, n in zip(batch[0].to_pylist(), batch[1].to_pylist()))
        before, nodes, same, first = next(words, None), [0], 0, 0
        if before is None:
            return
        nodes += range(made + 1, made + len(before[0]) + 1)
        made, same, first, number = nodes[-1], len(before[0]), len(before[0]), base
        for word in words:
            shared, same = same, _common(before[0], word[0])
            yield *before, number, nodes[: max(shared, same) + 1], first
            nodes = nodes[: same + 1] + list(range(made + 1, made + len(word[0]) - same + 1))
            before, made, first, number = word, max(made, nodes[-1]), min(first, same), number + 1
        yield *before, number, nodes, first  # whole, as the next range may start alike

    def numbered(batches):
        for some in batched(rows(batches), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*some), kinds)], ["path", "n", "number", "nodes", "first"])

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
    paths = paths.select("path", "n").repartitionByRange("path").sortWithinPartitions("path")
    found = stored(paths.mapInArrow(numbered, "path string, n bigint, number bigint, nodes array<bigint>, first bigint"), "trie").withColumn("part", F.shiftright("number", 40))
    ends = found.groupBy("part").agg(F.min(F.struct("path", "nodes")).alias("low"), F.max(F.struct("path", "nodes")).alias("high"))
    last, nodes, taken = "", [0], []
    for part, low, high in sorted(ends.collect()):  # one small row for each range
        over = nodes[: _common(last, low["path"]) + 1]
        taken.append((part, over))
        kept = min(len(over), _common(low["path"], high["path"]) + 1)
        last, nodes = high["path"], over[:kept] + high["nodes"][kept:]
    taken = paths.sparkSession.createDataFrame(taken, "part bigint, over array<bigint>")
    mended = F.transform("nodes", lambda node, i: F.when((i <= F.col("first")) & (i < F.size("over")), F.get("over", i)).otherwise(node))
    return found.join(F.broadcast(taken), "part").select("path", "n", "number", mended.alias("nodes"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n, number, n_near, near`` for distinct ``word, n``.

    ``n_near`` counts the words that differ by exactly one inserted, deleted or replaced
    letter; ``near`` holds the ``n`` and ``number`` of the commonest, by ``word`` if several
    are.  Numbers rise with the words.
    """
    forward = _trie(words.select(F.col("word").alias("path"), "n")).select(F.col("path").alias("word"), "n", "number", F.col("nodes").alias("heads"))
    backward = _trie(words.select(F.reverse("word").alias("path"), "n")).select(F.reverse("path").alias("word"), F.col("nodes").alias("tails"))
    placed = forward.join(backward, "word")
    # positions whose two nodes other words pass as well: i letters before the gap, the rest after it
    places = "IF({low} <= {high}, SEQUENCE({low}, {high}), ARRAY())"
    gaps = places.format(low="GREATEST(0, LENGTH(word) - SIZE(tails))", high="LEAST(LENGTH(word), SIZE(heads)) - 1")
    whole = places.format(low="GREATEST(0, LENGTH(word) - SIZE(tails) + 1)", high="LEAST(LENGTH(word), SIZE(heads) - 1)")
    # in a run of one letter, skipping any of them gives the same word: only the first skip meets whole words
    once = "i = 0 OR SUBSTRING(word, i + 1, 1) <> SUBSTRING(word, i, 1)"
    pairs = F.expr(f"""CONCAT(
        TRANSFORM({gaps}, i -> STRUCT(heads[i] AS head, tails[LENGTH(word) - 1 - i] AS tail, FALSE AS whole, {once} AS once)),
        TRANSFORM({whole}, i -> STRUCT(heads[i] AS head, tails[LENGTH(word) - i] AS tail, TRUE AS whole, TRUE AS once)))""")
    met = placed.select("n", "number", F.explode(pairs).alias("pair")).groupBy("pair.head", "pair.tail")
    met = met.agg(F.collect_list(F.struct("n", (-F.col("number")).alias("rank"), "pair.whole", "pair.once")).alias("group")).where(F.size("group") > 1)
    near = F.expr("FILTER(group, x -> IF(x.whole OR one.whole, x.whole <> one.whole AND x.once AND one.once, x.rank <> one.rank))")
    found = met.select("group", F.explode("group").alias("one")).select(F.col("one.rank").alias("rank"), near.alias("near")).where(F.size("near") > 0)
    best = F.array_max(F.transform("near", lambda x: F.struct(x["n"].alias("n"), x["rank"].alias("rank"))))
    found = found.groupBy((-F.col("rank")).alias("number")).agg(F.sum(F.size("near")).alias("n_near"), F.max(best).alias("near"))
    near = F.struct(F.col("near.n").alias("n"), (-F.col("near.rank")).alias("number"))
    return forward.drop("heads").join(found.select("number", "n_near", near.alias("near")), "number", "left")


def _roots(forms: DataFrame) -> DataFrame:
    """``number, root`` for ``number, form``: the end of the chain of forms from each number.

    Each round doubles the steps taken, so a chain of length n needs about log2(n) rounds.
    """
    roots = stored(forms.select("number", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, fewest_letters: int = 5, fewest: int = 3, times: int = 2, text_col: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least ``fewest_letters`` found ``fewest`` times or more.

    ``form`` is the commonest word one letter away, the first in code-point order if several
    are, provided that it is at least ``times`` as common; else NULL.  ``root`` is where the
    chain of forms ends, the word itself if it has none.  Repeated rows count each time; no
    column but the text is read; an empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in a circle")
    words = stored(count_words(docs, text_col).where((F.length("word") >= fewest_letters) & (F.col("n") >= fewest)), "words")
    found = stored(neighbours(words).withColumn("form", F.when(F.col("near.n") >= times * F.col("n"), F.col("near.number"))), "neighbours")
    named = found.select("number", "word")
    roots = _roots(found.where("form IS NOT NULL"))
    chained = roots.join(named.toDF("root", "root_word"), "root").select("number", "root_word")
    forms = found.where("form IS NOT NULL").select("number", "form").join(named.toDF("form", "form_word"), "form").join(chained, "number").drop("form")
    return found.drop("form").join(forms, "number", "left").select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(F.col("form_word").isNotNull(), F.col("near.n")).alias("form_n"),
    )
