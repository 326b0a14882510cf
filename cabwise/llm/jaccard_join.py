"""Link documents whose shingle sets have a high Jaccard similarity, by parity sketches.

A sketch has one bit for each possible hash, and every shingle of a set flips its bit.  The
bits in which two sketches differ are at most the shingles that only one set has, and a
high similarity allows few of those for sets of a given size.  So a sketch is cut into
more blocks than that, in bands of set size, and similar sets agree in some block whole.
A block is kept as one number, the XOR of the addresses of its bits.  Blocks are taken in
a fixed order, and each set needs only as many of them as could differ, and one more.

Sets that agree in a block meet in groups, which are small beside the input, and are
compared exactly there.  Equal sets are joined before, so copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.llm.components import components
from cabwise.llm.shingles import MIX, WordHashes, shingle_set, spread
from cabwise.llm.storage import bounded_broadcast, stored, without_rows

#: Growth of the set size from one band to the next.
BAND = 1.5
#: Blocks beyond those that could differ, to make up for empty ones: a share of them, and a few.
SPARE_SHARE, SPARE = 1 / 16, 2
#: A comparison holds two parts of a group, each with about this many sets and shingles.
PART_SETS, PART_SHINGLES = 2048, 2_000_000
MOST_BROADCAST = 2_000_000


def most_apart(sizes: int, percent: int) -> int:
    """The most shingles that only one of two linked sets has, if the sets have ``sizes`` shingles together."""
    return sizes * (100 - percent) // (100 + percent)


def bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(smallest size, number of blocks, blocks needed) of each band that a set of ``size`` can have a link in.

    A link belongs to the band of its larger set.  The needed blocks are one more than can
    differ between this set and the largest one that it links with in the band.
    """
    found, low = [], 1
    while percent * low <= 100 * size:
        high = max(low, int(low * BAND))
        if high >= size:
            apart = most_apart(2 * high, percent)
            found.append((low, apart + 1 + SPARE + int(apart * SPARE_SHARE), most_apart(size + min(high, 100 * size // percent), percent) + 1))
        low = high + 1
    return found


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """64-bit keys of the set's blocks, of which any two linked sets have one in common.

    A set gives its first blocks up to the needed number of filled ones, without the empty
    ones between them.  Take the set of a linked pair that stops first: fewer of its filled
    blocks differ than it gives, so the other set gives one of them too.  A set with too few
    filled blocks gives all blocks, the empty ones as well.
    """
    keys = []
    for low, blocks, needed in bands(len(shingles), percent):
        sketch = np.zeros(blocks, np.uint64)
        np.bitwise_xor.at(sketch, (shingles >> np.uint64(33)) % np.uint64(blocks), shingles)
        named = spread(sketch + (np.arange(blocks, dtype=np.uint64) + np.uint64(low << 32)) * MIX[0])
        filled = np.flatnonzero(sketch)[:needed]
        keys.append(named[filled] if len(filled) == needed else named)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def folded_sketch(shingles: np.ndarray) -> bytes:
    """The set's sketch folded to two to four bits for each shingle; a power of two, so that sketches fold to a common length."""
    bits = max(64, 2 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def maybe_linked(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set's size and sketch are near enough to another one's for the sets to be linked.

    The smaller of two linked sets has over half the size of the other, so their sketches are equally long or one
    is twice as long and is folded.
    """
    lengths, near = np.array([len(x) // 8 for x in sketches]), np.zeros(len(sketches), bool)
    for length in np.unique(lengths):
        rows = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        rows = rows[np.argsort(lengths[rows], kind="stable")]
        bits = np.array([np.bitwise_xor.reduce(np.frombuffer(sketches[k], np.uint64).reshape(-1, length), axis=0) for k in rows])
        size = sizes[rows]
        for k in range(min(int((lengths == length).sum()), len(rows) - 1)):
            others = size[k + 1 :]
            apart = np.bitwise_count(bits[k + 1 :] ^ bits[k]).sum(axis=1, dtype=np.int64)
            close = ((100 + percent) * apart <= (100 - percent) * (others + size[k])) & (100 * np.minimum(others, size[k]) >= percent * np.maximum(others, size[k]))
            if close.any():
                near[rows[k]] = True
                near[rows[k + 1 :][close]] = True
    return near


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)))


def _map_shingles(rows: DataFrame, words: int, schema: str, columns) -> DataFrame:
    """Apply ``columns`` to the shingle sets of (row_id, doc_id, text) rows, some hundred at a time."""

    def mapped(batches):
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(hashes.of(text or ""), words) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict(columns(part, sets))

    return rows.mapInArrow(mapped, schema)


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it reaches by links, itself included."""
    n, sizes = len(sets), np.array([len(x) for x in sets])
    owner, (_, column, times) = np.repeat(np.arange(n), sizes), np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, columns = np.zeros((n, n), np.float32), int(column[-1]) + 1 if len(column) else 0
    width = max(1, min((1 << 22) // n, columns))
    for at in range(0, columns, width):
        a, b = np.searchsorted(column, [at, at + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        common += has @ has.T
    links = (100 + percent) * common >= percent * (sizes[:, None] + sizes[None, :])
    roots = np.full(n, -1)
    for first in range(n):
        reached = [first] if roots[first] < 0 else []
        while reached:
            new = np.flatnonzero(links[reached].any(axis=0) & (roots < 0))
            roots[new] = roots[first] = first
            reached = new.tolist()
    return roots


def _candidates(keys: DataFrame) -> DataFrame:
    """``head, row_id, size``: groups of sets such that any two with a common key share a group.

    The smallest row of a key heads its group.  A set usually meets the same few heads in
    all its blocks; a group whose sets all meet in the group of a smaller head is left out.
    """
    same = Window.partitionBy("key")
    met = keys.select("row_id", "size", F.min("row_id").over(same).alias("head"), F.max("row_id").over(same).alias("last")).where("head < last")
    met = stored(met.select("head", "row_id", "size").distinct(), "met")
    first = met.groupBy("row_id").agg(F.min("head").alias("first"))
    spans = met.join(first, "row_id").groupBy("head").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    return met.join(spans.where("low < high OR low = head").select("head"), "head")


def _by_group(rows: DataFrame, keys: list[str], schema: str, result) -> DataFrame:
    """Apply ``result`` to the rows of each group.  Most groups are tiny, so they travel many at a time."""

    def mapped(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            marks = np.stack([table[k].to_numpy() for k in keys])
            edges = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist()]
            rest = table.slice(edges[-1])
            yield from _results(table, edges, result)
        if rest is not None and rest.num_rows:
            yield from _results(rest, [0, rest.num_rows], result)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(mapped, schema)


def _results(table: pa.Table, edges: list[int], result):
    found = [result(table.slice(a, b - a).combine_chunks()) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1]
    if found:
        yield from pa.concat_tables(found).combine_chunks().to_batches()


def _deal(groups: DataFrame) -> DataFrame:
    """``head, p, q, row_id``: groups with large ones dealt out as pairs of their parts."""
    sizes = groups.groupBy("head").agg(F.greatest(F.ceil(F.count("*") / PART_SETS), F.ceil(F.sum("size") / PART_SHINGLES)).cast("int").alias("parts"))
    own = groups.join(sizes, "head").withColumn("part", F.pmod(F.xxhash64("row_id"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return own.select("head", "row_id", "part", other).select("head", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "row_id")


def _compare(groups: DataFrame, sketches: DataFrame, sets_of, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect the linked sets of each group.

    Sketches go first: only rows whose sketch is near another one's of the group fetch
    their sets, which ``sets_of`` makes for a table of row ids.
    """
    keys = ["head", "p", "q"]

    def near(table: pa.Table) -> pa.Table:
        close = maybe_linked(table["sketch"].to_pylist(), table["size"].to_numpy(), percent)
        return table.select([*keys, "row_id"]).filter(pa.array(close))

    def linked(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_id")
        rows, found = table["row_id"].to_numpy(), table["shingles"].combine_chunks()
        ends, values = found.offsets.to_numpy(), found.values.to_numpy()
        roots = linked_roots([values[a:b] for a, b in zip(ends[:-1], ends[1:])], percent)
        hung = roots != np.arange(len(rows))
        return pa.table({"a": rows[hung], "b": rows[roots[hung]]})

    dealt = _deal(groups).join(sketches.select("row_id", "size", "sketch"), "row_id")
    close = stored(_by_group(dealt, keys, "head bigint, p int, q int, row_id bigint", near), "close")
    return _by_group(close.join(sets_of(close.select("row_id").distinct()), "row_id"), keys, "a bigint, b bigint", linked)


def find_links(rows: DataFrame, row_col: str, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of linked documents that each row belongs to.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` or more.  ``row_col`` numbers the rows.  Returns ``row_id, doc_id,
    n_shingles, component_id, kept``: the smallest id of the component (NULL only if all
    are) and whether the row is the one that has it.  A text without words, empty or NULL
    links with nothing; repeated rows link with each other.  ``percent`` must be at least 50.
    """
    if percent < 50:
        raise ValueError("percent must be at least 50: the sketches of less similar sets share no block for certain")
    texts = rows.select(F.col(row_col).alias("row_id"), F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def sketched(part, sets):
        return {
            "row_id": part["row_id"],
            "doc_id": part["doc_id"],
            "size": pa.array([len(x) for x in sets], pa.int64()),
            "same": pa.array([np.bitwise_xor.reduce(x, initial=np.uint64(0)).astype(np.int64) for x in sets], pa.int64()),
            "total": pa.array([spread(x).sum(dtype=np.uint64).astype(np.int64) for x in sets], pa.int64()),
            "sketch": pa.array([folded_sketch(x) for x in sets], pa.binary()),
            "keys": _lists([block_keys(x, percent) for x in sets]),
        }

    sketches = stored(_map_shingles(texts, words, "row_id bigint, doc_id bigint, size bigint, same bigint, total bigint, sketch binary, keys array<bigint>", sketched), "sketches")
    known, full = ["size", "same", "total"], sketches.where("size > 0")
    # the row with the smallest id speaks for its class; a NULL id comes last
    head = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("head")
    classes = stored(full.groupBy(*known).agg(head, F.min("row_id").alias("row_id"), F.count("*").alias("n")), "classes")
    copies = full.join(bounded_broadcast(classes.where("n > 1"), MOST_BROADCAST).select(*known, F.col("row_id").alias("speaker")), known).where("row_id <> speaker").select("row_id")
    single = full.join(bounded_broadcast(stored(copies, "copies"), MOST_BROADCAST), "row_id", "left_anti")
    groups = stored(_candidates(single.select("row_id", "size", F.explode("keys").alias("key"))), "groups")

    def sets_of(wanted: DataFrame) -> DataFrame:
        chosen = texts.join(bounded_broadcast(wanted, MOST_BROADCAST), "row_id", "left_semi")
        return _map_shingles(chosen, words, "row_id bigint, shingles array<bigint>", lambda part, found: {"row_id": part["row_id"], "shingles": _lists(found)})

    roots = components(_compare(groups, sketches, sets_of, percent)).withColumnRenamed("node", "row_id")
    placed = classes.join(roots, "row_id", "left").withColumn("root", F.coalesce("root", "row_id"))
    heads = placed.groupBy("root").agg(F.min("head").alias("first"), F.sum("n").alias("members")).where("members > 1")
    joined = stored(placed.join(heads, "root").select(*known, "first"), "components")
    return sketches.join(bounded_broadcast(joined, MOST_BROADCAST), known, "left").select(
        "row_id",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (F.col("first").isNull() | (F.col("first.row_id") == F.col("row_id"))).alias("kept"),
    )


def number_rows(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The ids and texts of ``docs`` with a lasting number ``row_id`` for each row."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col), F.col(text_col)), "numbered")


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of linked documents, all columns as they were."""
    return without_rows(docs, "near", lambda rows, row: find_links(rows, row, words, percent).where("NOT kept"))
