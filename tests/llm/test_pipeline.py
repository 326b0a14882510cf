"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from cabwise.llm import jaccard_join
from cabwise.llm.tokens import TextEncoder, tokenizer_file


def prose(seed: int, words: int = 80) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("aeionrstlmd") for _ in range(pick.randint(2, 8))) for _ in range(words)]


def test_one_of_each_group_of_near_copies_stays(spark):
    base = prose(1, 200)
    said = {1: base, 2: [*base[:-1], "other"], 3: ["new", *base], 4: prose(2, 200), 5: [], 6: [], 7: ["word"], 8: ["word"]}
    rows = [(i, " ".join(words) or None, 0) for i, words in said.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id int")
    kept = jaccard_join.drop_near_copies(docs)
    found = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and len(found & {1, 2, 3}) == 1 and len(found & {7, 8}) == 1
    assert found >= {4, 5, 6}  # texts without words are nobody's copies
    assert jaccard_join.drop_near_copies(docs.limit(0)).count() == 0


def test_each_stage_drops_its_documents_and_all_others_are_packed(spark, out_dir):
    said = {i: " ".join(prose(i, 60 + 3 * i)) for i in range(60)}
    junk = {100 + i: " ".join(w.upper() + "!! $$" for w in prose(100 + i, 60 + 6 * i)) for i in range(30)}
    item = " ".join(prose(7000, 25))
    changed = prose(3, 200)
    said |= {200: said[5].replace(" ", "\n"), 201: " ".join(changed), 202: " ".join(changed[:-1] + ["other"]), 203: f"{said[9]} {item} {said[8][::-1]}"}
    rows = [(i, text, "en", "web", len(text)) for i, text in (said | junk).items()]
    labels = [(i, int(i < 100), 0) for i in [*range(0, 60, 2), *range(100, 130, 2)]]
    for name, data, schema in (
        ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, item)], "item_id long, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{out_dir}/{name}.parquet")
    packed = corpus_pipeline.run(spark, out_dir).collect()
    kept = {r["doc_id"] for r in packed}
    # one of each pair of copies and near copies stays
    assert len(kept & {5, 200}) == 1 and len(kept & {201, 202}) == 1
    assert len(kept & junk.keys()) <= 2  # a classifier may miss one
    assert kept - {5, 200, 201, 202} - junk.keys() == set(range(60)) - {5}
    encode = TextEncoder(tokenizer_file("word_bpe_49k.json"))
    for doc in (0, 17):
        ids = [x for r in sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["start"]) for x in r["ids"]]
        assert ids == encode.tokenizer.encode(said[doc], add_special_tokens=False).ids + [2]
