"""Quality rules against a plain count of each text."""

from __future__ import annotations

import random
import re

import pytest

from cabwise.llm import rules

BLANK = r"[\x20\x09-\x0D]+"
ODD = ["", None, " \n\t", "one", "a b c d e a b c d e", "x x x x x x x", "#\n#\n a b c \r\n#", "Ünï\u0085İß $5 &|<>%*", "line\nline\n\nline ", "1 2 3 4 5 1 2 3 4 5 6 7 1 2 3 4 5"]


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = [w for w in re.split(BLANK, text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_statistics_equal_a_plain_count(spark):
    pick = random.Random(3)
    texts = ODD + ["".join(pick.choice("ab \n#é") for _ in range(200)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "one", 7)], "doc_id long, text string, n_words long")
    found = {r["doc_id"]: tuple(r)[1:6] for r in rules.text_statistics(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)} | {None: plain_counts("one")}
    assert rules.text_statistics(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up prose, every tenth document spoilt with symbols."""
    pick, docs = random.Random(5), []
    for i in range(600):
        words = ["".join(pick.choice("aeionrstl") for _ in range(pick.randint(2, 9))) for _ in range(pick.randint(60, 200))]
        docs.append((i, " ".join(w + "#$%" * (i % 10 == 0) for w in words)))
    return spark.createDataFrame(docs + [(600, "too short")], "doc_id long, text string")


def test_forest_rejects_odd_documents_and_keeps_the_others(spark, mixed):
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in rules.judge(mixed, labels).collect()}
    held_back = range(300, 600)  # never labelled
    assert not any(found[i]["kept"] for i in held_back if i % 10 == 0)
    usual = [found[i]["kept"] for i in held_back if i % 10]
    assert sum(usual) > 0.9 * len(usual)
    assert found[600]["base_failed"] and not found[600]["kept"]


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(0, 0)]])
def test_only_the_base_rules_apply_without_both_kinds_of_labels(spark, mixed, labels):
    found = rules.judge(mixed, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert found.where("kept = base_failed").count() == 0
    assert rules.judge(mixed.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).count() == 0
