"""Extract the main text of web pages by their text-to-tag ratios.

The standard library's parser streams through a page.  Every block element begins a new
line; a line counts its letters and its tags.  The letters per tag are smoothed with a
Gaussian over neighbouring lines, and a threshold splits the lines into two clusters:
running text and the rest.  The element that holds the running text is the content
region.  Within it short lines belong to the text as well, so nothing of it is lost.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold main text.
SKIPPED = frozenset("aside button canvas datalist dialog footer head iframe menu nav noscript object option script select style svg template textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head; any other one, or text, begins the body.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Words in a class, id or role that mark page furniture, or a wrapper that has some.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related replies search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Blocks that may be page furniture; headings and paragraphs of the text may be marked with the same words.
CONTAINERS = frozenset("address details div dl fieldset figure footer form header ol section table ul".split())
#: A marked block is no furniture if it holds so many times the running text of the rest.
WRAPPER = 10
#: Elements whose text belongs together, whatever its shape.
WHOLE = ("article", "main")
#: End tags that authors may leave out: a new element of the key ends an open one of these.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def gaussian_smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Weighted mean of each value and its neighbours within three ``sigma``."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(values, weights)[reach : reach + len(values)] / np.convolve(np.ones(len(values)), weights)[reach : reach + len(values)]


class PageReader(HTMLParser):
    """Collects the lines of a page outside its furniture, and which blocks may be furniture.

    An element holds the lines from ``start`` to before ``end``.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.names: list[str] = []
        self.start: list[int] = []
        self.end: list[int] = []
        self.doubtful: list[int] = []
        self._open: list[int] = []
        self._inside: Counter[str] = Counter()
        self._skip: int | None = None
        self._text: list[str] = []
        self._tags = self._linked = 0

    def _break(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.lines.append((text, self._tags, self._linked))
            self._tags = self._linked = 0
        self._text = []

    def _end_head(self, tag: str | None = None) -> None:
        """Close a head that was left open, before ``tag`` or before text."""
        if self._inside["head"] and (self.names[self._open[-1]] == "head" and tag not in IN_HEAD or tag == "body"):
            self.handle_endtag("head")

    def handle_starttag(self, tag, attrs):
        self._end_head(tag)
        self._tags += 1
        if tag == "br" and self._skip is None:
            self._text.append(" ")
        if tag in BLOCKS:
            if self._skip is None:
                self._break()
            if tag in ENDS and self._open and self.names[self._open[-1]] in ENDS[tag]:
                self.handle_endtag(self.names[self._open[-1]])
        if tag in VOID:
            return
        hidden = self._skip is None and self._is_hidden(tag, attrs)
        self._open.append(len(self.names))
        self._inside[tag] += 1
        self.names.append(tag)
        self.start.append(len(self.lines))
        self.end.append(-1)
        if hidden:
            self._skip = len(self._open)
        elif self._skip is None and tag in CONTAINERS and self._is_marked(tag, attrs):
            self.doubtful.append(self._open[-1])

    def _is_hidden(self, tag, attrs) -> bool:
        if tag in SKIPPED or tag == "header" and not any(self._inside[name] for name in WHOLE):
            return True
        if tag in ("html", "body"):
            return False
        said = dict(attrs)
        return "hidden" in said or said.get("aria-hidden") == "true"

    def _is_marked(self, tag, attrs) -> bool:
        if tag == "form":
            return True
        said = dict(attrs)
        marks = " ".join(said.get(k) or "" for k in ("class", "id", "role"))
        return bool(marks) and not FURNITURE.isdisjoint(re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", marks).lower()))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        depth = None
        if self._inside[tag]:
            depth = next(d for d in range(len(self._open), 0, -1) if self.names[self._open[d - 1]] == tag)
        # blocks inside a skipped element do not cut the paragraph around it
        if tag in BLOCKS and (self._skip is None or depth is not None and depth <= self._skip):
            self._break()
        if depth is not None:
            self._close(depth)
            if self._skip is not None and depth <= self._skip:
                self._skip = None

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` (1 for the outermost) on."""
        for element in self._open[depth - 1 :]:
            self.end[element] = len(self.lines)
            self._inside[self.names[element]] -= 1
        del self._open[depth - 1 :]

    def handle_data(self, data):
        if self._skip is not None and data.strip():
            self._end_head()
        if self._skip is None:
            self._text.append(data)
            if any(self.names[k] == "a" for k in self._open[-3:]):
                self._linked += len(data)

    def _dense(self) -> tuple[np.ndarray, np.ndarray]:
        """The letters of each line, and the lines that are running text."""
        letters = np.array([len(text) for text, *_ in self.lines], float)
        ratios = gaussian_smoothed(letters / np.array([max(tags, 1) for _, tags, _ in self.lines]))
        return letters, np.flatnonzero(ratios >= min(ratios.std(), ratios.max()))

    def _held(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values``, one for each line, over the lines of every element."""
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return sums[self.end] - sums[self.start]

    def _drop_furniture(self) -> None:
        """Drop the lines in doubtful blocks, but for blocks that wrap the content.

        Those hold nearly all running text, or an article longer than all text outside.
        """
        letters, dense = self._dense()
        own = np.maximum(letters - [linked for *_, linked in self.lines], 0)
        running = np.zeros(len(own))
        running[dense] = own[dense]
        held, all_own = self._held(running), self._held(own)
        # the doubtful blocks in each one (-1: the page), and the longest article in it
        within: dict[int, list[int]] = {-1: []}
        article = {-1: 0.0}
        path = [-1]

        def leave() -> None:
            x = path.pop()
            article[path[-1]] = max(article[path[-1]], article[x])

        doubtful = {x for x in self.doubtful if self.end[x] > self.start[x]}
        for k, name in enumerate(self.names):
            if k in doubtful or name in WHOLE:
                while len(path) > 1 and self.end[path[-1]] <= self.start[k]:
                    leave()
                if name in WHOLE:
                    article[path[-1]] = max(article[path[-1]], held[k])
                else:
                    within[path[-1]].append(k)
                    within[k], article[k] = [], 0.0
                    path.append(k)
        while len(path) > 1:
            leave()
        # as wrappers are opened, more text lies outside: a block that was none by then never becomes one
        waiting = [(-held[x], x) for x in within[-1]]
        heapq.heapify(waiting)
        outside, outer = own.sum() - sum(all_own[x] for x in within[-1]), []
        while waiting:
            x = heapq.heappop(waiting)[1]
            if held[x] > WRAPPER * outside or article[x] > outside:
                outside += all_own[x] - sum(all_own[y] for y in within[x])
                for y in within[x]:
                    heapq.heappush(waiting, (-held[y], y))
            else:
                outer.append(x)
        keep = np.ones(len(own), bool)
        for x in outer:
            keep[self.start[x] : self.end[x]] = False
        kept, passed = [], 0
        for stays, (text, tags, linked) in zip(keep, self.lines):
            passed += tags
            if stays:
                kept.append((text, passed, linked))
                passed = 0
        place = np.concatenate([[0], np.cumsum(keep)])
        self.lines, self.start, self.end = kept, place[self.start].tolist(), place[self.end].tolist()

    def main_text(self) -> str:
        """The lines of the content region, one below the other."""
        self._break()
        self._close(1)
        if self.lines and self.doubtful:
            self._drop_furniture()
        if not self.lines:
            return ""
        letters, dense = self._dense()
        running = np.zeros(len(letters))
        running[dense] = letters[dense]
        within = self._held(running) if self.names else np.zeros(0)
        whole = [x for x, name in enumerate(self.names) if name in WHOLE and within[x]]
        if whole:
            region = max(whole, key=lambda x: (within[x], -x))
            return "\n".join(text for text, *_ in self.lines[self.start[region] : self.end[region]])
        around = np.flatnonzero(within == running.sum())
        first, last = (self.start[around[-1]], self.end[around[-1]]) if len(around) else (0, len(self.lines))
        chosen = set(dense.tolist())
        return "\n".join(text for k, (text, _, linked) in enumerate(self.lines[first:last], first) if k in chosen or 2 * linked < len(text))


def main_text(html: str | None) -> str:
    """The main text of one page; NULL and empty pages have none."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader.main_text()


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of the HTML; other columns as they were.

    Columns of those names are replaced.  Rows with NULL anywhere and repeated rows stay.
    Each page is read by itself, so there is no shuffle.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", text_of(F.coalesce(html_col, F.lit("")))).withColumn("n_chars", F.length("text").cast("bigint")).drop(html_col)
