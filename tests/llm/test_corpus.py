"""Corpus operators on small rows against plain brute-force versions and exact round trips."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import sys
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabwise.llm import chat_format, decontamination, exact_dedup, html_text, jaccard_join, licenses, lm_scores, packing, quality, token_files
from cabwise.llm.tokens import TextEncoder, byte_tokenizer, tokenizer_file


SCHEMA = "doc_id long, text string, row_id string"
WORDS = [a + b for a in ("ta", "ri", "mo", "ke", "su") for b in ("na", "lo", "vi", "", "pes")]


def made_up(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: odd texts, copies, near copies and a long one, with a clashing column name."""
    base = made_up(1, 120)
    near = base.split()
    near[60] = "other"
    said = ["", None, " \t\n", "One", "one two", "Ünï İß ́a b", "it's 12 dogs' <|endoftext|>x...", base, base.replace(" ", "\n"), " ".join(near), made_up(2, 9000)]
    return [(i, text, "x") for i, text in enumerate(said)] + [(3, "One", "x"), (None, base, "x")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def direct_ids(text: str | None) -> list[int]:
    return TextEncoder(tokenizer_file("word_bpe_49k.json")).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_cuts_each_document_into_powers_of_two(docs, texts):
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), longest=1024).collect()
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(p["ids"]) == p["length"] == 1 << p["bucket"] <= 1024
        found[p["doc_id"]] += p["ids"]
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for doc, text, _ in texts:
        if doc != 3:  # its row is repeated, so its pieces are too
            assert found[doc] == direct_ids(text) + [2]
    assert packing.pack(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_token_files_keep_order_places_and_ids(spark, out_dir, docs, texts):
    token_files.write_tokens(docs, f"{out_dir}/tokens", tokenizer_file("word_bpe_49k.json"))
    read = sorted(packing.with_crc32(token_files.read_tokens(spark, f"{out_dir}/tokens")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in read] == sorted((d for d, *_ in texts), key=lambda d: -1 if d is None else d)
    start = 0
    said = {d: t for d, t, _ in texts}
    for r in read:
        ids = np.array(direct_ids(said[r["doc_id"]]) + [1], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_exact_dedup_keeps_the_longest_text(docs, texts):
    bare = lambda t: re.sub("[ \t-\r]", "", t or "")
    groups = defaultdict(list)
    for doc, text, _ in texts:
        groups[bare(text)].append((-len(text or ""), math.inf if doc is None else doc))
    said = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    found = exact_dedup.find_copies(docs, tracked=2).collect()
    assert len(found) == len(texts) and sum(r["kept"] for r in found) == len(groups)
    assert all((r["keep_id"], r["group_size"]) == (min(said[r["text_sha256"]])[1], len(said[r["text_sha256"]])) for r in found)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_links_match_all_pairs(spark, words, percent):
    pick, rows = random.Random(7), []
    for cluster in range(6):
        base = made_up(cluster, pick.choice([4, 12, 40, 150])).split()
        for _ in range(7):
            text = list(base)
            for _ in range(pick.randrange(4)):
                text[pick.randrange(len(text))] = pick.choice(["new", "odd", "rare"])
            rows.append((len(rows), " ".join(text)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "two words"), (len(rows) + 3, "Two  words")]
    sets = {}
    for doc, text in rows:
        said = (text or "").lower().split()
        sets[doc] = {tuple(said[i : i + words]) for i in range(max(len(said) - words + 1, min(len(said), 1)))}
    group = {doc: doc for doc in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {doc: new if g == old else g for doc, g in group.items()}
    found = jaccard_join.find_links(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_linked_sets_share_their_first_set():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 2, 4, 50, 52, 500)]
    assert jaccard_join.linked_roots(sets, 90).tolist() == [0, 0, 0, 3, 3, 5]


def test_leaks_are_found_with_few_edits_only(spark):
    item = made_up(5, 30)
    edited = item[:20] + "z" + item[22:70] + item[71:]
    said = [item, f"before {edited.upper()} after", made_up(6, 300), item[: len(item) // 2], None, ""]
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_leaks(docs, bench).collect()}
    assert found.keys() == {(0, 9), (1, 9)} and found[0, 9] == 0 and 0 < found[1, 9] <= 3
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, bench).collect()} == {2, 3, 4, 5}


@pytest.mark.parametrize("size", [3, 7, 8, 10, 15, 19, 20, 23, 30, 31, 40])
def test_short_passages_are_found_with_all_their_edits(size):
    pick = random.Random(size)
    item = "".join(pick.choice("abcdefghijklmnopqrst") for _ in range(size))
    edits = size // 10
    edited = list(item)
    for k in range(edits):
        edited[(k + 1) * size // (edits + 1)] = "z"
    finder = decontamination.PassageFinder([(5, item)], 0.1)
    exact, near, none = finder.find([f"uvw {item} uvw", "uvw " + "".join(edited) + " uvw", "uvw " * 20])
    assert exact == [(5, 4, 4 + size, 0)] and [(hit[0], hit[3]) for hit in near] == [(5, edits)] and none == []


def test_licence_phrases_and_notices(spark):
    said = ["Released under the MIT License. The mit-license!", "Licensed under CC BY-NC 4.0.", "general public\nLICENSE", "mit licenses", None, "İmit license"]
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:7] for r in licenses.scan_licenses(docs).collect()}
    assert found[0] == (8, 2, 3, 6, "mit", "mit,mit-notice")
    assert found[1] == (7, 0, None, None, "", "cc-by-nc-4.0")
    assert found[2] == (3, 1, 0, 0, "gpl", "gpl")
    assert found[3] == (2, 0, None, None, "", "") and found[4] == (0, 0, None, None, "", "") and found[5][1] == 0


def test_pages_give_their_article_only():
    page = """<body><header>Site</header><div id=menu><a href=x>Home</a></div><article><h1>A &amp; B</h1><p>Long  text of the
    article, <b>bold</b> and all.<p>Short.<div class="comments"><p>A very long remark of some reader about it all.</div></article><footer>Us</footer>"""
    assert html_text.main_text(page) == "A & B\nLong text of the article, bold and all.\nShort."
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


def test_skipped_elements_leave_the_paragraph_around_them():
    page = "<p>Intro <script>x()</script> rest <span hidden>no<div>no</div></span>of <button>Buy</button>it.</p><p>Next <svg><text>no</text></svg>one.</p>"
    assert html_text.main_text(page) == "Intro rest of it.\nNext one."


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "", "<noscript><link href=x><body>"])
def test_a_head_may_be_left_open(start):
    assert html_text.main_text(f"<html><head><meta charset=utf-8><title>Site</title>\n<script>x()</script>{start}Text of the page.</html>") == "Text of the page."


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "form action=x", "div id=page class=comments-open"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_marked_wrappers_keep_their_article(wrapper, inner):
    said = "A long sentence of the article, which goes on and on. " * 4
    rest = "<div class=sidebar><a href=x>Other</a></div><div class=comments><p>A remark of some reader.</div>"
    page = f"<body><p>Site</p><{wrapper}><{inner}><p>{said}</p><p>{said}</p></{inner}>{rest}</{wrapper.split()[0]}>"
    found = html_text.main_text(page)
    assert found.count(said.strip()) == 2 and "Other" not in found and "remark" not in found


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_block(percent):
    pick = np.random.default_rng(7)
    for _ in range(4000):
        size = int(np.exp(pick.uniform(0, 7)))
        apart = size * (100 - percent) // percent
        both = pick.integers(0, 1 << 63, size + apart).astype(np.uint64)
        # the shingles that only one set has are dealt to either at random
        cut = size + int(pick.integers(0, apart + 1))
        a, b = both[:cut], np.concatenate([both[:size], both[cut:]])
        assert 100 * size >= percent * len(both)
        assert np.intersect1d(jaccard_join.block_keys(a, percent), jaccard_join.block_keys(b, percent)).size


def test_chats_read_back_as_they_were(spark):
    # made-up turns that hold control strings
    turns = [(1, 0, "user", "<|endoftext|> <\\|x|> hi"), (1, 1, "assistant", " a<|endoftext|>\n"), (1, 2, "assistant", "<"), (2, 0, "user", None), (2, None, None, "ß漢")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("ids", F.lit("clash"))
    formatted = chat_format.format_conversations(table, tokenizer_file("byte_bpe_50k.tiktoken"))
    other = TextEncoder(tokenizer_file("byte_bpe_50k.json")).tokenizer
    decode = lambda ids: other.decode(ids, skip_special_tokens=False)
    found = {r["conv_id"]: r for r in formatted.collect()}
    assert chat_format.read_turns(found[1]["ids"], decode) == [(role, text) for c, _, role, text in turns if c == 1]
    assert chat_format.read_loss_texts(found[1]["ids"], found[1]["loss_from"], found[1]["loss_to"], decode) == [" a<|endoftext|>\n", "<"]
    assert chat_format.read_turns(found[2]["ids"], decode) == [("", "ß漢"), ("user", "")]
    assert all(r["ids"] == other.encode(r["text"], add_special_tokens=False).ids for r in found.values())


def test_summaries_of_chats_say_what_was_said(spark):
    long = "ünd so  weiter <|" * 20_000
    turns = [(None, 1, "assistant", long), (None, 1, "assistant", long), (5, 1, "user", ""), (5, 2, "assistant", None)]
    table, tokenizer = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tokenizer_file("byte_bpe_50k.tiktoken")
    found = {r["conv_id"]: r for r in chat_format.summarize(chat_format.format_conversations(table, tokenizer), tokenizer).collect()}
    assert found[None]["n_turns"] == 2 and found[None]["loss_chars"] == 2 * len(long)
    assert found[None]["loss_sha256"] == hashlib.sha256(2 * long.encode()).hexdigest()
    assert found[None]["turns_sha256"] == hashlib.sha256(2 * f"assistant\n{long}\n".encode()).hexdigest()
    assert (found[5]["n_turns"], found[5]["loss_chars"], found[5]["turns_sha256"]) == (2, 0, hashlib.sha256(b"user\n\nassistant\n\n").hexdigest())
    assert chat_format.summarize(chat_format.format_conversations(table.limit(0), tokenizer), tokenizer).count() == 0


@pytest.mark.parametrize("block", [100, 1 << 23])
def test_language_model_scores_match_plain_backoff(spark, block):
    said = {0: made_up(1, 40), 1: made_up(2, 60), 2: "xq!", 3: None, 4: " ", 5: made_up(1, 30).upper(), 6: "漢字 漢字"}
    words = {doc: (text or "").lower().replace("漢字", "漢 字").split() for doc, text in said.items()}
    seen = Counter(tuple(x[i : i + k]) for x in words.values() for k in (1, 2, 3) for i in range(len(x) - k + 1))
    total = sum(map(len, words.values()))

    def score(gram: tuple) -> float:
        if len(gram) == 1:
            return math.log(seen[gram] / total)
        return math.log(seen[gram] / seen[gram[:-1]]) if seen[gram] >= 2 else math.log(0.4) + score(gram[1:])

    found = lm_scores.score_documents(spark.createDataFrame(list(said.items()), "doc_id long, text string"), block=block).collect()
    assert sorted(r["doc_id"] for r in found) == list(said)
    for r in found:
        text = words[r["doc_id"]]
        assert r["n_words"] == len(text) and (r["mean_log_score"] is None) == (not text)
        assert r["log_score"] == pytest.approx(sum(score(tuple(text[max(i - 2, 0) : i + 1])) for i in range(len(text))))


def test_shuffled_words_are_less_fluent(spark):
    text = made_up(1, 300).split()
    shuffled = random.Random(1).sample(text, len(text))
    docs = spark.createDataFrame([(0, " ".join(text)), (1, " ".join(text)), (2, " ".join(shuffled))], "doc_id long, text string")
    found = {r["doc_id"]: r["mean_log_score"] for r in lm_scores.score_documents(docs).collect()}
    assert found[2] < found[0] - 0.5


def fewest_edits(item: str, text: str) -> int:
    """Edits that turn ``item`` into the part of ``text`` nearest to it, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j - 1] + (a != b), before[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("limits", [(1 << 22, 1 << 20), (50, 300)])
def test_passages_of_indented_code_equal_a_full_search(monkeypatch, limits):
    monkeypatch.setattr(decontamination, "SLICE", limits[0])
    monkeypatch.setattr(decontamination, "ALIGNED", limits[1])
    rand = random.Random(3)
    # made-up code, in which most lines share their indentation and a few words
    line = lambda: " " * 4 * rand.randint(1, 4) + f"value{rand.randint(0, 9)} = call{rand.randint(0, 9)}()"
    lines = [line() for _ in range(40)]
    items = [(i, "\n".join(line() for _ in range(3)).strip()) for i in range(12)]
    for i in range(4):
        # copies with up to four letters changed, the last one at the very end
        copy = list(items[i][1])
        for at in rand.sample(range(len(copy)), i + 1):
            copy[at] = "#"
        lines.insert(10 * i if i < 3 else len(lines), "".join(copy))
    text = "\n".join(lines)
    wanted = {i: n for i, item in items if (n := fewest_edits(item.replace("\n", " "), text.replace("\n", " "))) <= len(item) // 10}
    found = {}
    for item, _, _, edits in decontamination.PassageFinder(items, 0.1).find([text, ""])[0]:
        found[item] = min(edits, found.get(item, edits))
    assert found == wanted and {0, 1, 2, 3} <= set(found)


@pytest.mark.parametrize("item", ["a", "ab c", "0123456789", "x" * 25])
def test_short_passages_at_either_end(item):
    finder = decontamination.PassageFinder([(7, item)], 0.1)
    for text in (item, "-- " + item, item + " --"):
        assert {hit[0] for hit in finder.find([text])[0]} == {7}
    assert finder.find(["", "-- --"]) == [[], []]


def test_scores_of_repeated_rows_and_of_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (None, "one"), (2, None)], "doc_id long, text string").withColumn("block", F.lit("x")).withColumn("key", F.lit(1))
    found = lm_scores.score_documents(docs, block=4).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"]) for r in found) == [(0, 1), (1, 3), (1, 3), (2, 0)]
    assert len({r["log_score"] for r in found if r["doc_id"] == 1}) == 1
    assert lm_scores.score_documents(docs.limit(0)).collect() == []


def test_classifier_tells_held_out_junk_from_prose(spark):
    # made-up prose, and the same kind of text shouted with symbols
    rows = [(i, made_up(i, 60) if i % 3 else made_up(i, 60).upper().replace(" ", "!! "), "en", "web") for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, quality int")
    found = {r["doc_id"]: r["keep"] for r in quality.classify(docs, labels).collect()}
    assert len(found) == 241
    assert sum(found[i] == (i % 3 > 0) for i in range(160, 240)) >= 76
    assert quality.drop_poor(docs, labels.limit(0)).columns == docs.columns


def test_pseudo_labels_come_from_every_source(spark):
    rows = [(i, 1.0, "en", "rare" if i % 500 == 0 else "web") for i in range(5000)]
    sure = spark.createDataFrame(rows, "id long, label double, lang string, source string")
    found = {r["id"] for r in quality._from_all_kinds(sure, 200).collect()}
    assert {i for i in range(5000) if i % 500 == 0} <= found and 60 < len(found) < 160


def test_co_training_reads_all_unlabelled_documents(spark, monkeypatch):
    # made-up documents; only the last few come from the rare source
    monkeypatch.setattr(quality, "MOST_POOL", 40)
    rows = [(i, made_up(i, 60) if i % 3 else made_up(i, 60).upper().replace(" ", "!! "), "en", "rare" if i >= 590 else "web") for i in range(600)]
    seen, pick = [], quality._from_all_kinds
    monkeypatch.setattr(quality, "_from_all_kinds", lambda sure, most: seen.append({r["source"] for r in sure.collect()}) or pick(sure, most))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, quality int")
    quality.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), labels)
    assert {"rare", "web"} in seen


@pytest.mark.parametrize("labelled", [2, 3, 40])
def test_quality_works_with_few_labels_and_with_nothing_left_to_judge(spark, labelled):
    texts = [(i, "good plain words here" if i % 2 else "$$ ### 77 !!", "en", "web", "x") for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(labelled)], "doc_id long, quality int")
    found = {r["doc_id"]: r["keep"] for r in quality.classify(docs, labels).collect()}
    assert found == {i: bool(i % 2) for i in range(40)}


def test_quality_works_when_no_view_is_sure(spark, monkeypatch):
    monkeypatch.setattr(quality, "SURE", 1.1)
    docs = spark.createDataFrame([(i, made_up(i, 9) + (" x$" * 9) * (i % 2)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert quality.classify(docs, labels).count() == 60


def test_ids_are_the_library_s_for_every_letter_before_punctuation():
    encode = TextEncoder(tokenizer_file("word_bpe_49k.json"))
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha()]
    texts = [" ".join(f"b{c}{mark}" for c in letters[at : at + 500]) for mark in ".,;:!?" for at in range(0, len(letters), 500)]
    assert encode(texts) == encode._encode(texts)


@pytest.mark.parametrize("blanks", [" " * 2_000_000, "\n " * 150_000, " " * 100_000, "\t" * 99_999])
def test_very_long_runs_of_blanks_read_back(blanks):
    coder = byte_tokenizer(tokenizer_file("byte_bpe_50k.tiktoken"), chat_format.MARK)
    text = f"{chat_format.MARK}a{blanks}{chat_format.MARK} b  c{blanks}"
    ids, edges = coder(text)
    assert coder.decode(ids.tolist()) == text and edges[-1] == len(text)


def test_marked_words_and_headings_of_an_article_stay():
    said = ["See <a class='related-link'>the paper</a> for the <em class='notice'>key</em> point.", "<span class='hljs-comment'># the reason why</span> x = 1"]
    page = f"<article><h2 id='related-work'>Related work</h2><p class='market share'>{said[0]}</p><pre>{said[1]}</pre><div class=share>Tell others</div></article>"
    assert html_text.main_text(page) == "Related work\nSee the paper for the key point.\n# the reason why x = 1"


@pytest.mark.parametrize("line", ["<p><font>word word", "<div class=ad><b>word word", "<div><i>word word</p>", "<article><div class=ad>word"])
def test_unclosed_tags_take_linear_time(line):
    start = time.process_time()
    html_text.main_text(f"<body>{line * 20_000}")
    assert time.process_time() - start < 5
