"""Find and remove benchmark passages in training documents.

Every run of ``width`` consecutive words of a benchmark item is a window; an
item of fewer words is one window.  The hashes of all windows are broadcast,
each document's word windows are looked up in them in one pass over the
documents, and every hit is verified on the words themselves.  No document is
shuffled.

The benchmark is measured before it is broadcast.  One that exceeds
``MAX_BENCHMARK_BYTES`` is split into blocks below that bound, and the
documents are scanned once per block; hits of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.llm.tables import positional
from clickrank.llm.words import (
    ALNUM,
    text_buffer,
    text_slices,
    window_hashes,
    word_hashes,
    word_spans,
    words_by_text,
)
from clickrank.sources.tables import read_table

WINDOW = 10
MAX_BENCHMARK_BYTES = 16 << 20
_FILTER_BITS = 22

_SPAN = T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "end_word", "start", "end")])
_FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(_SPAN)),
    T.StructField("items", T.ArrayType(T.StringType())),
]


class Windows:
    """The word windows of a block of benchmark items, in sorted order of their hashes."""

    def __init__(self, ids: list[str | None], texts: list[str | None], width: int):
        self.ids = ids
        self.data, offsets = text_buffer(pa.array(texts, pa.string()))
        self.starts, self.ends = word_spans(self.data, offsets, ALNUM)
        words = word_hashes(self.data, self.starts, self.ends)
        first = words_by_text(self.starts, offsets)
        found = []
        for item, (a, b) in enumerate(zip(first[:-1], first[1:])):
            size = min(width, b - a)
            if size:
                hashes = window_hashes(words[a:b], size)
                found.append((hashes, np.full(len(hashes), size), a + np.arange(len(hashes)), np.full(len(hashes), item)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.uint64)] + [np.zeros(0, int)] * 3
        order = np.lexsort((columns[0], columns[1]))
        hashes, sizes, self.at, self.item = (c[order] for c in columns)
        self.by_size = {}
        for size in np.unique(sizes):
            a, b = np.searchsorted(sizes, [size, size + 1])
            seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
            seen[hashes[a:b] >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_size[int(size)] = (hashes[a:b], a, np.packbits(seen))

    def words(self, at: int, size: int) -> bytes:
        return _joined(self.data, self.starts, self.ends, at, size)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, size: int) -> bytes:
    return b" ".join(data[a:b].tobytes().lower() for a, b in zip(starts[at : at + size], ends[at : at + size]))


def _hits(windows: Windows, filters: dict, data, starts, ends, first) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (first word, number of words, items) of each verified occurrence of a window."""
    words = word_hashes(data, starts, ends)
    for size, (hashes, base, _) in windows.by_size.items():
        found = window_hashes(words, size)
        maybe = np.flatnonzero(filters[size][found >> np.uint64(64 - _FILTER_BITS)])
        lo = np.searchsorted(hashes, found[maybe], side="left")
        hi = np.searchsorted(hashes, found[maybe], side="right")
        text = np.searchsorted(first, maybe, side="right")
        inside = (hi > lo) & (maybe + size <= first[np.minimum(text, len(first) - 1)])
        for at, a, b in zip(maybe[inside], lo[inside] + base, hi[inside] + base):
            own = _joined(data, starts, ends, at, size)
            items = [windows.item[k] for k in range(a, b) if windows.words(windows.at[k], size) == own]
            if items:
                yield int(at), size, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(batches: Iterator[pa.RecordBatch], shared, text: str) -> Iterator[pa.RecordBatch]:
    windows: Windows = shared.value
    filters = {size: np.unpackbits(bits).astype(bool) for size, (_, _, bits) in windows.by_size.items()}
    for batch in (part for whole in batches for part in text_slices(whole, text)):
        data, offsets = text_buffer(batch.column(text))
        starts, ends = word_spans(data, offsets, ALNUM)
        first = words_by_text(starts, offsets)
        spans = [[(s["first_word"], s["end_word"]) for s in x or ()] for x in batch.column("spans").to_pylist()]
        items = [set(x or ()) for x in batch.column("items").to_pylist()]
        for at, size, found in _hits(windows, filters, data, starts, ends, first):
            row = int(np.searchsorted(first, at, side="right")) - 1
            spans[row].append((at - int(first[row]), at - int(first[row]) + size))
            items[row].update(windows.ids[k] for k in found if windows.ids[k] is not None)
        placed = []
        for row, own in enumerate(spans):
            if own:
                base, a = int(offsets[row]), int(first[row])
                chars = np.concatenate(([0], np.cumsum((data[base : offsets[row + 1]] & 0xC0) != 0x80)))
                own = [
                    {"first_word": x, "end_word": y, "start": int(chars[starts[a + x] - base]), "end": int(chars[ends[a + y - 1] - base])}
                    for x, y in _merged(own)
                ]
            placed.append(own)
        new = {"n_words": np.diff(first), "spans": placed, "items": [sorted(x) for x in items]}
        yield pa.RecordBatch.from_arrays(
            [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema], schema=batch.schema
        )


def _marked(docs: DataFrame, items: DataFrame, text: str, width: int, max_bytes: int) -> DataFrame:
    items = items.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    n_blocks = -(-size // max_bytes) or 1
    out = docs.withColumns({f.name: F.lit(None).cast(f.dataType) for f in _FOUND})
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Windows([r.id for r in rows], [r.text for r in rows], width))
        out = out.mapInArrow(lambda x, s=shared: _scan(x, s, text), out.schema)
    return out


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    width: int = WINDOW,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Mark the benchmark passages of each document.

    ``items`` has ``item_id`` and ``text``.  Adds to ``docs``: ``n_words``;
    ``spans``, the words hit as merged runs with their word and character
    positions (ends exclusive); ``items``, the sorted ids, as text, of the
    items with a window that occurs.  Columns of these names are replaced.

    A null or wordless text has no words and no hits; a null or wordless item
    occurs nowhere; an item without an id marks words but is not listed; an
    empty benchmark marks nothing.
    """
    docs = docs.drop(*(f.name for f in _FOUND))
    plain, names, old = positional(docs)
    return _marked(plain, items, names[text], width, max_bytes).select(*old, *(f.name for f in _FOUND))


def cut_spans(text: str = "text", spans: str = "spans") -> F.Column:
    """The text without the characters of its spans."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))
    kept = F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            F.concat(acc["kept"], F.col(text).substr((acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))).alias("kept"),
            s["end"].alias("at"),
        ),
    )
    rest = F.col(text).substr((kept["at"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(kept["kept"], rest)).otherwise(F.col(text))


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", drop: bool = True, width: int = WINDOW) -> DataFrame:
    """Drop the documents that hold a benchmark passage or, with ``drop=False``, cut the passages out.

    Returns the columns of ``docs``; documents without a passage stay as they are.
    """
    plain, names, old = positional(docs)
    marked = _marked(plain, items, names[text], width, MAX_BENCHMARK_BYTES)
    if drop:
        return marked.where(F.size("spans") == 0).select(old)
    return marked.withColumn(names[text], cut_spans(names[text])).select(old)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that lie in benchmark passages and a digest of the items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark")).drop("text")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )
