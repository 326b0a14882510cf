"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cabwise.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None], fewest_letters: int, fewest: int) -> set[tuple]:
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= fewest_letters and k >= fewest}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("letters", ["ab", "aÉéÿz"])
def test_variants_equal_a_comparison_of_all_words(spark, letters):
    pick = random.Random(letters)
    words = ["".join(pick.choice(letters) for _ in range(pick.randint(1, 7))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=120)) for _ in range(12)]
    texts += [None, "", "aab-AAB_ab×ab 12", texts[0]]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = spelling.group_variants(docs, fewest_letters=2, fewest=2).collect()
    assert {tuple(r) for r in found} == plain_variants(texts, 2, 2)
    assert len(found) == len({r["word"] for r in found}) > 20


def test_no_words_and_unsafe_forms(spark):
    docs = spark.createDataFrame([(None,), ("12 ++",)], "text string")
    assert spelling.group_variants(docs).count() == 0
    assert spelling.group_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(docs, times=1)
