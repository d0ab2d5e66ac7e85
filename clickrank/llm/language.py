"""Tell the language of texts by the rank order of their character n-grams.

The most frequent runs of one to three letters of a language, in order, are
its profile.  A text's own most frequent n-grams are compared with each
profile: every n-gram costs the distance between its two ranks, or the most if
the profile lacks it, and the language with the lowest sum wins.

Letters are compared in lower case; everything between them counts as one
gap.  An n-gram is known by a 16-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.llm.tables import positional
from clickrank.llm.words import text_buffer, text_slices
from clickrank.sources.tables import read_table

PROFILE = 400
UNKNOWN = "und"
# About so many distinct texts of each language are enough for its profile.
TRAINING_TEXTS = 2000
_BITS = 16
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of each letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            table[ord(c)] = ord(c.lower()[0])
    return table


def _ngram_counts(texts: pa.Array) -> Iterator[np.ndarray | None]:
    """How often each hashed n-gram occurs in each text, or None for a text without letters."""
    data, offsets = text_buffer(texts)
    letters = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    ends = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    for a, b in zip(ends[:-1], ends[1:]):
        own = np.concatenate(([0], letters[a:b], [0])).astype(np.uint64)
        own = own[np.concatenate(([True], (own[1:] != 0) | (own[:-1] != 0)))]
        if len(own) < 2:
            yield None
            continue
        single = own * _FACTORS[0]
        double = single[:-1] + own[1:] * _FACTORS[1]
        triple = double[:-1] + own[2:] * _FACTORS[2]
        hashes = np.concatenate((single[own != 0], double, triple))
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _FACTORS[1]
        yield np.bincount((hashes >> np.uint64(64 - _BITS)).astype(np.int64), minlength=1 << _BITS)


def _ranked(counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; equally frequent ones by hash."""
    found = np.flatnonzero(counts)
    if len(found) > size:
        least = np.partition(counts[found], len(found) - size)[len(found) - size]
        found = found[counts[found] >= least]
    return found[np.argsort(-counts[found], kind="stable")][:size]


def profiles(texts: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE, per_language: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language, learnt from labelled texts.

    About ``per_language`` distinct texts of each language are used, chosen by a
    hash of the text, or all if there are fewer.  Each counts once, however many
    copies it has.  Rows without a text or language teach nothing.
    """
    known = texts.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")
    different = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    numbers = {r.lang: r.n for r in different.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not numbers:
        return {}
    share = F.element_at(F.create_map(*(F.lit(v) for k, n in numbers.items() for v in (k, per_language / n))), F.col("lang"))
    some = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            for name, own in zip(batch.column("lang").to_pylist(), _ngram_counts(batch.column("text"))):
                if own is not None:
                    sums[name] = sums.get(name, 0) + own
        for name, own in sums.items():
            found = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(found), pa.array(own[found])], ["lang", "gram", "n"])

    counted = some.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = counted.groupBy("lang").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))), 1, size).alias("top"))
    return {r.lang: np.array([g.gram for g in r.top]) for r in top.collect()}


def _judge(batches: Iterator[pa.RecordBatch], text: str, names: list[str], ranks: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole, text)):
        langs, scores = [], []
        for counts in _ngram_counts(batch.column(text)):
            if counts is None or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            own = _ranked(counts, size)
            there = ranks[:, own]
            apart = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
            best = int(apart.argmin())
            langs.append(names[best])
            scores.append(1 - float(apart[best]) / (size * len(own)))
        new = {"lang_pred": pa.array(langs, pa.string()), "lang_score": pa.array(scores, pa.float64())}
        yield pa.RecordBatch.from_arrays([new.get(f.name, batch.column(i)) for i, f in enumerate(batch.schema)], schema=batch.schema)


def identify(docs: DataFrame, known: dict[str, np.ndarray], text: str = "text", size: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, from 0 to 1, replacing columns of these names.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language is known.  Equally near languages: the first by name.
    """
    docs = docs.drop("lang_pred", "lang_score")
    names = sorted(known)
    ranks = np.full((len(names), 1 << _BITS), -1, np.int32)
    for row, name in zip(ranks, names):
        row[known[name]] = np.arange(len(known[name]))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    plain, at, old = positional(docs)
    out = plain.withColumns({"lang_pred": F.lit(None).cast("string"), "lang_score": F.lit(None).cast("double")})
    return out.mapInArrow(lambda x: _judge(x, at[text], names, shared.value, size), out.schema).select(*old, "lang_pred", "lang_score")


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language as told from its text; a third of the documents is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    known = profiles(docs.where(~_held_out()))
    found = identify(docs.select("doc_id", "text"), known)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
