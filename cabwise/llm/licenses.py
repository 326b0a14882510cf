"""Find licence notices in documents through a positional index of rare words.

Of each notice the index holds its rarest words, by how many documents have them, with
their places in the notice.  An index word in a document points to the places where a
notice would have to begin; where two index words agree on such a place, the notice is
compared word by word, and its key phrase must be there in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label: (notice, key phrase that must stand in it).
NOTICES = {
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2"),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", "cc by nc 4"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "gnu general public license version 3"),
    "mit-grant": ("permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    "mit-notice": ("released under the mit license", "the mit license"),
}
#: Index words of each notice, and the share of its words that must stand in place.
RARE_WORDS, LEAST_SHARE = 3, 0.7

_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isdigit() and not chr(c).islower())


def words(text: Column) -> Column:
    """The words of a text in lower case: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    bare = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_BREAKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x00-/:-`{-\x7f]+"))


def _array(values: list) -> Column:
    return F.array(*map(F.lit, values))


def rare_words(docs: DataFrame, notices: dict[str, tuple[str, str]]) -> dict[str, list[str]]:
    """For each notice its words that the fewest documents have; ``docs`` has the column ``words``."""
    known = sorted({w for notice, _ in notices.values() for w in notice.split()})
    # a few dozen rows, however many documents there are
    held = dict(docs.select(F.explode(F.array_intersect("words", _array(known))).alias("word")).groupBy("word").count().collect())
    return {label: sorted(set(notice.split()), key=lambda w: (held.get(w, 0), w))[:RARE_WORDS] for label, (notice, _) in notices.items()}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document: its licence phrases, their places and the notices found.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.
    NULL and empty texts have no words, no labels and score 0; NULL ids and repeated rows
    stay as they are; other columns are left out.  ``score`` is the largest share of a
    notice's words that stand in place.  Everything happens within a row.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    rare = rare_words(text, notices)
    labels = list(notices)
    postings: dict[str, list[tuple[int, int]]] = {}
    for k, label in enumerate(labels):
        for place, word in enumerate(notices[label][0].split()):
            if word in rare[label]:
                postings.setdefault(word, []).append((k, place))
    last = {phrase.split()[-1] for phrase in PHRASES}
    index = F.create_map(*[x for w, at in postings.items() for x in (F.lit(w), F.array(*[F.struct(F.lit(k).alias("notice"), F.lit(p).alias("start")) for k, p in at]))])
    bodies = F.array(*[_array(notices[x][0].split()) for x in labels])
    keys = F.array(*[_array(notices[x][1].split()) for x in labels])
    key_at = _array([notices[x][0].split().index(notices[x][1].split()[0]) for x in labels])

    def phrases_at(i: Column) -> Column:
        found = []
        for phrase, label in PHRASES.items():
            said = phrase.split()
            start = i - (len(said) - 1)
            there = F.lit(True)
            for k, word in enumerate(said):
                there = there & (F.get("words", start + k) == word)
            found.append(F.when(there, F.struct(start.alias("start"), F.lit(label).alias("label"))))
        return F.array_compact(F.array(*found))

    def starts_at(i: Column) -> Column:
        at = F.coalesce(index[F.get("words", i)], F.array().cast("array<struct<notice:int,start:int>>"))
        return F.transform(at, lambda x: F.struct(x["notice"].alias("notice"), (i - x["start"]).alias("start")))

    def share(x: Column) -> Column:
        """Share of the notice's words in place, or NULL without its key phrase."""
        body, key = F.get(bodies, x["notice"]), F.get(keys, x["notice"])
        said = F.slice("words", x["start"] + 1, F.size(body))
        same = F.size(F.filter(F.zip_with(said, body, lambda a, b: F.coalesce(a == b, F.lit(False))), lambda y: y))
        there = F.slice("words", x["start"] + F.get(key_at, x["notice"]) + 1, F.size(key)) == key
        return F.when(there, same / F.size(body))

    twice = lambda x, i: (x == F.get("starts", i - 1)) & ~F.coalesce(x == F.get("starts", i - 2), F.lit(False)) & (x["start"] >= 0)
    none = F.array().cast("array<string>")
    return (
        text.withColumn("spots", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(sorted(last | set(postings))), i))))
        .withColumn("named", F.flatten(F.transform("spots", phrases_at)))
        .withColumn("starts", F.array_sort(F.flatten(F.transform("spots", starts_at))))
        .withColumn("found", F.transform(F.filter("starts", twice), lambda x: F.struct(share(x).alias("share"), F.get(_array(labels), x["notice"]).alias("label"))))
        .withColumn("found", F.filter("found", lambda x: x["share"] >= LEAST_SHARE))
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            F.size("named").cast("bigint").alias("n_base"),
            F.array_min("named.start").cast("bigint").alias("first_word"),
            F.array_max("named.start").cast("bigint").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct("named.label")), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_distinct(F.concat("named.label", F.coalesce("found.label", none)))), ",").alias("labels"),
            F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"),
        )
    )
