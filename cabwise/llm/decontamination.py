"""Find benchmark passages inside documents, with a few letters changed or none.

Q-gram lemma: a passage of ``m`` letters that was changed by ``e`` edits still shares
``m - q + 1 - q * e`` of its q-grams with the original, and they lie on neighbouring
diagonals (place in the document minus place in the passage).  Shared q-grams are
counted in overlapping bands of diagonals; bands that reach the bound are verified by an
alignment that stays inside the band.  Short passages have shorter q-grams, so that the
bound is never below one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of a q-gram, at most.
Q = 8
#: Letters looked at together; longer texts are cut into overlapping windows.
WINDOW = 1 << 21
#: Letters of benchmark text that one pass over the documents looks for.
BLOCK = 1 << 24
#: Shared q-grams counted together, and letters aligned together.
SLICE, ALIGNED = 1 << 22, 1 << 20
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def letters(text: str) -> np.ndarray:
    """Code points in lower case, one per letter of ``text``; white space becomes a space."""
    codes = np.frombuffer(text.replace("İ", "i").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes <= 32, np.uint32(32), codes)


def qgrams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of the ``q`` letters, up to eight, from each place on."""
    h, size = codes.astype(np.uint64), 1
    if len(h) < q:
        return h[:0]
    for mix in _MIX:
        # the last step may overlap, or repeat what is complete already
        step = min(size, q - size)
        h = h[: len(h) - step] * mix + h[step:]
        h ^= h >> np.uint64(31)
        size += step
    return h


def band_edits(item: np.ndarray, texts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``texts`` the fewest edits that turn ``item`` into a part of it, and where that part ends.

    A row is as long as ``item`` and the band together: its first letters are the band's
    diagonals for the first letter of ``item``.  Rows that take more than ``most`` edits are
    given up early and get ``most + 1``.
    """
    width = texts.shape[1] - len(item) + 1
    edits, ends = np.full(len(texts), most + 1), np.full(len(texts), len(item))
    rows, shift = np.arange(len(texts)), np.arange(width, dtype=np.int32)
    cost = np.zeros((len(texts), width), np.int32)
    for i, letter in enumerate(item):
        step = cost + (texts[:, i : i + width] != letter)
        np.minimum(step[:, :-1], cost[:, 1:] + 1, out=step[:, :-1])
        step -= shift
        np.minimum.accumulate(step, axis=1, out=step)
        step += shift
        cost = step
        if i % 16 == 15 and not (within := cost.min(axis=1) <= most).all():
            rows, texts, cost = rows[within], texts[within], cost[within]
            if not len(rows):
                return edits, ends
    best = cost.argmin(axis=1)
    edits[rows] = np.minimum(cost[np.arange(len(rows)), best], most + 1)
    ends[rows] += best
    return edits, ends


class PassageFinder:
    """Looks for a fixed set of passages in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        by_size: dict[int, list] = {}
        for i, text in items:
            if len(x := letters((text or "").strip())):
                # the longest q-gram of which one is left after all permitted edits
                by_size.setdefault(min(Q, max(len(x) // (int(len(x) * edit_rate) + 1), 1)), []).append((i, x))
        self.finders = [_GramFinder(kept, edit_rate, q) for q, kept in by_size.items()]

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """For each text the (item, start, end, edits) of its passages, one for each item and place."""
        found = [finder.find(texts) for finder in self.finders]
        return [sorted((hit for hits in same for hit in hits), key=lambda hit: (hit[1], hit[0])) for same in zip(*found)] if found else [[] for _ in texts]


class _GramFinder:
    """Looks for passages that have q-grams of one size."""

    def __init__(self, kept: list[tuple[int, np.ndarray]], edit_rate: float, q: int):
        self.q, self.ids, self.items = q, [i for i, _ in kept], [x for _, x in kept]
        self.edits = np.array([int(len(x) * edit_rate) for x in self.items], np.int64)
        lengths = np.array([len(x) for x in self.items], np.int64)
        self.needed = np.maximum(lengths - q + 1 - q * self.edits, 1)
        self.longest = int((lengths + self.edits).max(initial=0))
        grams = [qgrams(x, q) for x in self.items]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
        hashes = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """For each text the (item, start, end, edits) of its passages, one for each item and place.

        The texts are laid end to end, with gaps that no passage can cross, and searched in
        windows of bounded size that overlap by the longest passage.
        """
        gap = np.full(int(self.edits.max(initial=0)) + 1, 1 << 24, np.uint32)
        parts = [letters(text) for text in texts]
        starts = np.cumsum([0, *(len(x) + len(gap) for x in parts)])
        codes = np.concatenate([x for part in parts for x in (part, gap)] or [gap])
        found: list[dict] = [{} for _ in texts]
        for at in range(0, len(codes), WINDOW):
            for item, end, edits in self._window(codes[at : at + WINDOW + 2 * self.longest]):
                k = int(np.searchsorted(starts, at + end - 1, "right")) - 1
                end = min(int(at + end - starts[k]), len(parts[k]))
                hit = (self.ids[item], max(end - len(self.items[item]), 0), end, edits)
                near = (item, end // len(self.items[item]))
                same = next((x for x in (near, (item, near[1] - 1), (item, near[1] + 1)) if x in found[k] and abs(found[k][x][2] - end) <= 2 * self.edits[item] + 1), near)
                if same not in found[k] or edits < found[k][same][3]:
                    found[k][same] = hit
        return [list(x.values()) for x in found]

    def _window(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(index of the item, end, edits) of each band in which a passage is found."""
        grams = qgrams(codes, self.q)
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        if not len(at) or not len(self.hashes):
            return
        slot = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        real = self.hashes[slot] == grams[at]
        at, slot = at[real], slot[real]
        span = len(codes) + self.longest + 2
        # in repetitive text every place shares its q-gram with many passages
        cuts = np.flatnonzero(np.diff(np.cumsum(self.count[slot]) // SLICE)) + 1
        keys, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for places, slots in zip(np.split(at, cuts), np.split(slot, cuts)):
            more, n = np.unique(self._bands(places, slots, span), return_counts=True)
            if len(keys):
                more, same = np.unique(np.concatenate([keys, more]), return_inverse=True)
                n = np.bincount(same, np.concatenate([shared, n])).astype(np.int64)
            keys, shared = more, n
        after = np.append(np.where(np.diff(keys) == 1, shared[1:], 0), 0)
        items, bands = np.divmod(keys[shared + after >= self.needed[keys // span]], span)
        if len(items):
            edge = np.full(2 * self.longest + 2, 1 << 24, np.uint32)
            padded = np.concatenate([edge, codes, edge, edge[:1].repeat(4 * int(self.edits.max()) + 4)])
            for of_item in np.split(np.arange(len(items)), np.flatnonzero(np.diff(items)) + 1):
                yield from self._verified(int(items[of_item[0]]), bands[of_item], padded, len(edge))

    def _bands(self, at: np.ndarray, slot: np.ndarray, span: int) -> np.ndarray:
        """The item and band, as one number, of every place in an item that has the q-gram at a place of the text."""
        times = self.count[slot]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        posting = np.repeat(self.first[slot], times) + within
        item = self.owner[posting]
        # a band is two widths wide and begins one width after the one before
        return item * span + 1 + (np.repeat(at, times) - self.place[posting] + self.longest) // (self.edits[item] + 1)

    def _verified(self, item: int, bands: np.ndarray, padded: np.ndarray, edge: int) -> Iterator[tuple[int, int, int]]:
        """(item, end, edits) of the bands in which the item stands."""
        word, most = self.items[item], int(self.edits[item])
        # edits beside the shared q-grams may leave the two widths by one width
        begins = (bands - 2) * (most + 1) - self.longest + edge
        size = len(word) + 4 * (most + 1)
        regions = np.lib.stride_tricks.sliding_window_view(padded, size)
        for k in range(0, len(begins), rows := max(ALIGNED // size, 1)):
            some = begins[k : k + rows]
            texts = regions[some]
            exact = np.array([region.tobytes().find(word.tobytes()) for region in texts])
            found = (exact >= 0) & (exact % 4 == 0)
            edits, ends = np.zeros(len(some), np.int64), exact // 4 + len(word)
            if not found.all():
                edits[~found], ends[~found] = band_edits(word, texts[~found], most)
            for begin, end, n in zip(some[edits <= most], ends[edits <= most], edits[edits <= most]):
                yield item, int(begin - edge + end), int(n)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size, each small enough to send to every task."""
    block, size = [], 0
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each benchmark passage in a document: ``doc_id, item_id, start, end, edits``.

    A passage may differ by ``edit_rate`` of its letters; case and kind of white space do
    not count.  Passages too short for an edit are found if they stand there exactly; empty
    and NULL ones match nothing; NULL texts hold nothing; repeated rows are searched once each; other columns are left out.
    """
    rows, out = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")), None
    for block in _blocks(benchmark, "item_id", "text"):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def searched(batches, shared=shared):
            finder = PassageFinder(shared.value, edit_rate)
            for batch in batches:
                passages = finder.find([text or "" for text in batch[1].to_pylist()])
                hits = [(doc, *hit) for doc, found in zip(batch[0].to_pylist(), passages) for hit in found]
                names = ["doc_id", "item_id", "start", "end", "edits"]
                yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in hits], pa.int64()) for k in range(5)], names)

        found = rows.mapInArrow(searched, "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint")
        out = found if out is None else out.unionByName(found)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage; columns as they were."""
    at = docs.columns.index(text_col)
    for block in _blocks(benchmark, "item_id", "text"):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def kept(batches, shared=shared):
            finder = PassageFinder(shared.value, edit_rate)
            for batch in batches:
                yield batch.filter(pa.array([not found for found in finder.find([text or "" for text in batch[at].to_pylist()])], pa.bool_()))

        docs = docs.mapInArrow(kept, docs.schema)
    return docs
