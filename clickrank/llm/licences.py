"""Find licence notices in texts through their rarest words.

Each known phrase is indexed by its two rarest words and their places in it;
how rare a word is, is counted over all the texts.  A text's words are looked
up in this index.  Where both words of a phrase point at the same start, the
phrase's mandatory words are compared with the text there.  A text is read
once for this, and nothing is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.tables import positional
from clickrank.sources.tables import read_table

# Phrases that name a licence, and its label.
BASE_PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
# Sentences of licence notices.  The words between bars are mandatory.
NOTICES = [
    ("|permission is hereby granted free of charge| to any person obtaining a copy", "mit"),
    ("|redistribution and use in source and binary forms| with or without modification", "bsd"),
    ("permission to |use copy modify and or distribute this software for any purpose|", "isc"),
    ("you can |redistribute it and or modify it under the terms of the gnu|", "gpl"),
    ("|gnu lesser general public license|", "lgpl"),
    ("|gnu affero general public license|", "agpl"),
    ("subject to the terms of the |mozilla public license|", "mpl"),
    ("licensed under a |creative commons attribution|", "cc-by"),
    ("|released into the public domain|", "public-domain"),
    ("|all rights reserved|", "reserved"),
]
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MOST = 1024


def _phrases() -> list[tuple[list[str], int, int, str]]:
    """Words, first mandatory word, end of the mandatory words, and label."""
    out = [(text.split(), 0, len(text.split()), label) for text, label in BASE_PHRASES]
    for text, label in NOTICES:
        before, inner, _ = text.split("|")
        start = len(before.split())
        out.append((text.replace("|", " ").split(), start, start + len(inner.split()), label))
    return out


def rarity(words: DataFrame, column: str) -> dict[str, float]:
    """The inverse document frequency of every phrase word, over all rows."""
    vocabulary = sorted({w for words, *_ in _phrases() for w in words})
    here = F.array_intersect(F.array(*map(F.lit, vocabulary)), column)
    counted = words.select(F.explode(F.array_append(here, F.lit(""))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    n = {r.word: r.n for r in counted.collect()}
    return {w: math.log((1 + n.get("", 0)) / (1 + n.get(w, 0))) for w in vocabulary}


def _lookup(index: dict[str, list[int]]) -> Column:
    return F.create_map(*(x for word, codes in index.items() for x in (F.lit(word), F.array(*(F.lit(c).cast("long") for c in codes)))))


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``places``, ``base_labels``, ``labels`` and ``score``, replacing columns of these names.

    ``places`` lists (start, phrase, label, base) of every phrase found, with
    starts in words from 0; ``base`` marks those that name a licence.  The
    score, from 0 to 1, says how rare the words of the most telling phrase
    found are, against the most telling one known.  A text without words,
    or null, has no places and score 0.
    """
    new = ["n_words", "places", "base_labels", "labels", "score"]
    plain, names, old = positional(docs.drop(*new))
    # Letters beyond ASCII are lowered too; no phrase contains one.
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(names[text]).cast("string"), F.lit(""))), F.lit(WORD), 0)
    plain = plain.withColumn("words", words)
    idf = rarity(plain, "words")
    phrases = _phrases()
    telling = [sum(idf[w] for w in set(own[a:b])) for own, a, b, _ in phrases]
    most = max(max(telling), 1e-9)

    # A code is a phrase's number and how far its word lies behind the phrase's first mandatory word.
    rarest: tuple[dict, dict] = ({}, {})
    for number, (own, start, end, _) in enumerate(phrases):
        by_rarity = sorted(range(start, end), key=lambda i: (-idf[own[i]], i))
        for index, at in zip(rarest, by_rarity):
            index.setdefault(own[at], []).append((at - start) * _MOST + number)

    known = F.array(*map(F.lit, sorted({w for index in rarest for w in index})))
    spots = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(known, w), F.struct(w.alias("word"), i.cast("long").alias("at")))), lambda x: x.isNotNull())

    def starts(index: dict) -> Column:
        """Phrase starts that the words of one index point at, as start * _MOST + phrase."""
        table = _lookup(index)
        own = F.transform("spots", lambda s: F.transform(F.coalesce(table[s["word"]], F.array().cast("array<long>")), lambda c: s["at"] * _MOST - c + 2 * F.pmod(c, F.lit(_MOST))))
        return F.flatten(own)

    mandatory = F.array(*(F.struct(F.array(*map(F.lit, own[a:b])).alias("words"), F.lit(label).alias("label"), F.lit(i < len(BASE_PHRASES)).alias("base"), F.lit(t / most).alias("score")) for i, ((own, a, b, label), t) in enumerate(zip(phrases, telling))))

    def place(code: Column) -> Column:
        phrase, start = mandatory[F.pmod(code, F.lit(_MOST)).cast("int")], F.floor(code / _MOST)
        same = F.slice("words", (start + 1).cast("int"), F.size(phrase["words"])) == phrase["words"]
        return F.when(same, F.struct(start.alias("start"), F.array_join(phrase["words"], " ").alias("phrase"), phrase["label"].alias("label"), phrase["base"].alias("base"), phrase["score"].alias("score")))

    found = F.array_sort(F.filter(F.transform(F.filter("codes", lambda c: c >= 0), place), lambda p: p.isNotNull()))
    none = F.array().cast("array<struct<word:string,at:bigint>>")

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return (
        plain.withColumn("spots", F.when(F.arrays_overlap("words", known), spots).otherwise(none))
        .withColumn("codes", F.array_intersect(starts(rarest[0]), starts(rarest[1])))
        .withColumn("found", found)
        .select(
            *old,
            F.size("words").cast("long").alias("n_words"),
            F.transform("found", lambda p: p.dropFields("score")).alias("places"),
            labels(F.filter("found", lambda p: p["base"])).alias("base_labels"),
            labels(F.col("found")).alias("labels"),
            F.coalesce(F.array_max(F.transform("found", lambda p: p["score"])), F.lit(0.0)).alias("score"),
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, where licences are named and which licence notices it holds."""
    found = find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = found.withColumn("starts", F.transform(F.filter("places", lambda p: p["base"]), lambda p: p["start"]))
    return base.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"),
        "base_labels",
        "labels",
        "score",
    )
