"""Text operators against plain versions, on generated documents with odd rows. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from clickrank.llm import near_text
from clickrank.llm.decontamination import decontaminate, find_passages
from clickrank.llm.language import UNKNOWN, identify, profiles
from clickrank.llm.licences import BASE_PHRASES, find_licences
from clickrank.llm.near_text import drop_near_duplicates, near_duplicates

from . import plain

DOCS = "doc_id long, text string"
ODD = [None, "", " \n\t", "!?", "one", "Zwei Wörter", "x" * 200_000, "a b " * 50_000, "\ufeffÄ é 中文 a\u00a0b \U0001f600", "same text here", "same text here"]


def documents(seed=1):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [rnd.choices(words, k=80) for _ in range(6)]
    out = list(ODD)
    for _ in range(60):
        own = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 6)):
            own[rnd.randrange(len(own))] = rnd.choice(words)
        out.append(rnd.choice([" ", "\n"]).join(own))
    return list(enumerate(out))


def benchmark(docs):
    rnd = random.Random(2)
    long = [text.split() for _, text in docs[-20:]]
    items = [" ".join(rnd.choice(long)[5:25]).upper() for _ in range(4)]
    return [(str(i), t) for i, t in enumerate([*items, "same text", None, "", "...", "Never found in any of the documents at all"])] + [(None, "one")]


@pytest.mark.parametrize("max_bytes", [1 << 20, 400])
def test_passages(spark, max_bytes):
    docs = documents()
    items = benchmark(docs)
    found = find_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"), max_bytes=max_bytes)
    got = [(r.doc_id, r.n_words, sum(s.end_word - s.first_word for s in r.spans), r["items"]) for r in found.collect()]
    assert sorted(got) == sorted(plain.passages(docs, items))
    assert any(hit for _, _, hit, _ in got)


def test_passages_are_cut_out_or_drop_the_document(spark):
    docs = spark.createDataFrame([(1, "Before it, THE secret-answer is here. After", 5), (2, "clean", 6), (3, None, None)], "_0 long, spans string, items int")
    items = spark.createDataFrame([("a", "the secret answer is")], "item_id string, text string")
    assert [tuple(r) for r in decontaminate(docs, items, "spans", drop=False).orderBy("_0").collect()] == [(1, "Before it,  here. After", 5), (2, "clean", 6), (3, None, None)]
    assert [tuple(r) for r in decontaminate(docs, items, "spans").orderBy("_0").collect()] == [(2, "clean", 6), (3, None, None)]
    assert decontaminate(docs, items.limit(0), "spans").count() == 3 and decontaminate(docs.limit(0), items, "spans").count() == 0


@pytest.mark.parametrize("tile,sent", [(1000, 1000), (4, 0)])
def test_near_duplicates(spark, monkeypatch, tile, sent):
    monkeypatch.setattr(near_text, "TILE_CLASSES", tile)
    monkeypatch.setattr(near_text, "BROADCAST_NODES", sent)
    # 9 of 12 shingles shared is exactly the limit, 9 of 13 is below it.
    words = [f"limit{i}" for i in range(40)]
    at_limit = [(900, " ".join(words[:16])), (901, " ".join(words[:13]).upper()), (910, " ".join(words[20:37])), (911, " ".join(words[20:33]))]
    docs = documents() + at_limit
    got = near_duplicates(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain.near_duplicates(docs))
    assert {r.id: r.component for r in got if r.id >= 900} == {900: 900, 901: 900, 910: 910, 911: 911}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([("x", 3, "one two"), ("x", 1, "one two"), ("y", None, "one two"), ("z", 5, None), ("z", 5, None)], "_1 string, id long, component string")
    left = drop_near_duplicates(docs, "id", "component")
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=str) == sorted([("x", 1, "one two"), ("y", None, "one two"), ("z", 5, None), ("z", 5, None)], key=str)
    assert drop_near_duplicates(docs.limit(0), "id", "component").count() == 0


def test_licences(spark):
    texts = [*ODD, "MIT License; the mit license", "GNU General Public License, CC-BY and Apache License", "cc by cc by", "general public license", "© all rights reserved",
             "Permission is hereby granted, free of charge, to anyone"]
    docs = list(enumerate(texts))
    found = {r.doc_id: r for r in find_licences(spark.createDataFrame(docs, DOCS).withColumn("score", F.lit("old"))).collect()}
    for id, text in docs:
        row = found[id]
        starts = [p.start for p in row.places if p.base]
        assert (row.n_words, len(starts), min(starts, default=None), max(starts, default=None), row.base_labels) == plain.phrase_places(text, BASE_PHRASES)
        assert 0 <= row.score <= 1 and bool(row.places) == bool(row.labels)
    assert [found[len(ODD) + i].labels for i in (3, 4, 5)] == ["", "reserved", "mit"]
    assert find_licences(spark.createDataFrame([], DOCS)).count() == 0


def test_languages_of_texts_not_learnt_from(spark):
    rnd = random.Random(4)
    syllables = {"north": ["ska", "tro", "fjel", "und"], "south": ["mia", "lo", "ccio", "ane"], "east": ["shch", "ov", "yat", "nik"]}

    def text(lang):
        return " ".join("".join(rnd.choices(syllables[lang], k=rnd.randint(1, 3))) for _ in range(40))

    learnt = [(text(lang), lang) for lang in syllables for _ in range(30)] + [(None, "north"), ("lost", None)]
    known = profiles(spark.createDataFrame(learnt, "text string, lang string"))
    new = [(text(lang), lang) for lang in syllables for _ in range(20)]
    told = identify(spark.createDataFrame(new, "text string, lang_pred string").withColumnRenamed("lang_pred", "truth"), known).collect()
    assert sum(r.lang_pred == r.truth for r in told) >= 57
    odd = identify(spark.createDataFrame([(t,) for t in ODD], "text string"), known).collect()
    assert [r.lang_pred == UNKNOWN for r in odd] == [not any(c.isalpha() for c in t or "") for t in ODD]
    assert all(0 <= r.lang_score <= 1 for r in odd)
    assert identify(spark.createDataFrame([("text",)], "text string"), {}).first().lang_pred == UNKNOWN


def test_copies_of_a_text_teach_its_language_once(spark):
    few = [(f"word{'abcdefghij'[i]} " * (i + 1) + "klang", "few") for i in range(10)]
    many = [(f"{i:b}".replace("0", "mo ").replace("1", "ta "), "many") for i in range(300)]
    schema = "text string, lang string"
    once = profiles(spark.createDataFrame(few + many, schema), per_language=20)
    copied = profiles(spark.createDataFrame(few * 500 + many + many[:150] * 20, schema), per_language=20)
    assert set(once) == set(copied) == {"few", "many"}
    assert all(once[name].tolist() == copied[name].tolist() for name in once)
    assert once["few"].tolist() == profiles(spark.createDataFrame(few, schema))["few"].tolist()
