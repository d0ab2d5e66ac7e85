"""Encode texts to token ids and back, encoding passages that documents share only once.

A rolling hash of the last 16 bytes decides where a text is cut, so equal
passages are cut alike wherever they stand.  A worker encodes each chunk once
and reuses its ids in all later documents; texts never move between machines.

A cut may fall inside a word or a merge.  Chunks therefore end at whole words,
and the word that holds the cut is encoded together with its neighbours.  The
join is right when the neighbours get the same ids there as in their chunks;
until they do, more words are taken in, and in the end the whole text.

Where a vocabulary drops white space and case, chunks that are new to a worker
are put together from the ids of their words.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.llm.packing import WordTokens, vocabulary_path
from clickrank.llm.words import NON_SPACE, text_buffer, text_slices
from clickrank.sources.tables import read_table

CHUNK_BITS = 10  # a cut every 1,024 bytes on average
MIN_WORDS = 16  # between two cuts
MAX_CACHED_IDS = 8_000_000

_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


def content_cuts(data: np.ndarray, bits: int = CHUNK_BITS) -> np.ndarray:
    """Positions before which the last 16 bytes hash to a value that starts with ``bits`` zeros."""
    rolling = _VALUES[data]
    for width in (1, 2, 4, 8):
        wider = rolling.copy()
        wider[width:] += rolling[:-width] * np.uint64(pow(_STEP, width, 2**64))
        rolling = wider
    return np.flatnonzero(rolling >> np.uint64(64 - bits) == 0) + 1


def _gaps(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of single spaces between two words of a text; words start there."""
    word = NON_SPACE[data]
    gap = (data == 0x20) & np.append(False, word[:-1]) & np.append(word[1:], False)
    gap[offsets[offsets < len(data)]] = False
    gap[offsets[offsets > 0] - 1] = False
    return np.flatnonzero(gap)


def _by_words(vocabulary: str) -> bool:
    """Whether the vocabulary drops white space and case."""
    parts = json.loads(vocabulary)
    steps = (parts["normalizer"] or {}).get("normalizers", [])
    return bool(parts["model"].get("end_of_word_suffix")) and any(step["type"] == "Lowercase" for step in steps)


class ChunkTokens:
    """Token ids of texts by a tokenizer file; remembers the ids of chunks."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordTokens(vocabulary) if _by_words(vocabulary) else None
        self.known: dict[bytes, np.ndarray] = {}
        self.held = 0
        self.encoded = 0  # chunks encoded so far

    def _learn(self, chunks: list[bytes]) -> None:
        if self.held > MAX_CACHED_IDS:
            self.known, self.held = {}, 0
        new = list(dict.fromkeys(c for c in chunks if c not in self.known))
        texts = [c.decode("utf-8", "replace") for c in new]
        if self.words:
            found = self.words.texts(pa.array(texts, pa.string()))
        else:
            found = (encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        for chunk, ids in zip(new, found):
            self.known[chunk] = np.array(ids, "<u4")
            self.held += len(self.known[chunk]) + len(chunk) // 4
        self.encoded += len(new)

    def _joins(self, joins: list[tuple[bytes, bytes, bytes, np.ndarray, np.ndarray]]) -> list[np.ndarray | None]:
        """Ids of each middle part, or None where its neighbours' ids differ from those in their chunks."""
        parts = [[p.decode("utf-8", "replace") for p in join[:3]] for join in joins]
        out = []
        for (left, middle, _), (*_, before, after), found in zip(parts, joins, self.tokenizer.encode_batch(["".join(p) for p in parts], add_special_tokens=False)):
            ids, spans = found.ids, found.offsets
            a = sum(end <= len(left) for _, end in spans)
            b = sum(start < len(left) + len(middle) for start, _ in spans)
            agreed = 0 < a <= b < len(ids) and ids[:a] == before[-a:].tolist() and ids[b:] == after[: len(ids) - b].tolist()
            out.append(np.array(ids[a:b], "<u4") if agreed else None)
        return out

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text without special tokens."""
        data, offsets = text_buffer(texts)
        raw, gaps = data.tobytes(), _gaps(data, offsets)
        cuts = np.unique(np.searchsorted(gaps, content_cuts(data)))
        firsts = np.searchsorted(gaps, offsets)
        # By text: the numbers of the gaps after its cuts.
        places, at = [], 0
        for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            own, free = [], first + MIN_WORDS + 1
            for cut in cuts[np.searchsorted(cuts, free) : np.searchsorted(cuts, last - MIN_WORDS)].tolist():
                if cut >= free:
                    own.append(cut)
                    free = cut + MIN_WORDS + 1
            places.append(own)
        chunks = []
        for own, start, end in zip(places, offsets[:-1].tolist(), offsets[1:].tolist()):
            edges = [start, *(int(gaps[k - i]) for k in own for i in (1, 0)), end]
            chunks.append([raw[a:b] for a, b in zip(edges[::2], edges[1::2])])
        self._learn([c for own in chunks for c in own])
        ids = [[self.known[c] for c in own] for own in chunks]

        joined: dict[tuple[int, int], np.ndarray] = {}
        open_ = [(i, j) for i, own in enumerate(places) for j in range(len(own))]
        words = 1
        while open_ and words <= MIN_WORDS:
            joins = []
            for i, j in open_:
                k = places[i][j]
                a, b, c, d = gaps[[k - 1 - words, k - 1, k, k + words]].tolist()
                joins.append((raw[a:b], raw[b:c], raw[c:d], ids[i][j], ids[i][j + 1]))
            found = dict(zip(open_, self._joins(joins)))
            joined |= {key: own for key, own in found.items() if own is not None}
            open_, words = [key for key, own in found.items() if own is None], words * 2
        for i in {i for i, _ in open_}:
            whole = self.tokenizer.encode(raw[offsets[i] : offsets[i + 1]].decode("utf-8", "replace"), add_special_tokens=False)
            ids[i], places[i] = [np.array(whole.ids, "<u4")], []
        return [
            np.concatenate([part for j, own in enumerate(parts) for part in ((joined[i, j - 1], own) if j else (own,))])
            for i, parts in enumerate(ids)
        ]


_WORKER: dict[int, ChunkTokens] = {}


def _tokens(vocabulary: str) -> ChunkTokens:
    key = zlib.crc32(vocabulary.encode())
    if key not in _WORKER:
        _WORKER[key] = ChunkTokens(vocabulary)
    return _WORKER[key]


def _encoded(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    tokens = _tokens(shared.value)
    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        ids = pa.array([own.tobytes() for own in tokens.texts(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokens(shared.value).tokenizer
    for batch in (part for whole in batches for part in text_slices(whole, "ids")):
        ids = [np.frombuffer(own or b"", "<u4").tolist() for own in batch.column("ids").to_pylist()]
        texts = pa.array(tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("ids"), texts], ["id", "ids", "text"])


def _shared(df: DataFrame, vocabulary: str):
    with open(vocabulary, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``id`` and ``ids``, the text's token ids as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is the path of a tokenizer file; it is read here and sent to
    the executors.  The ids are those of the whole text without special
    tokens.  A null or empty text has none.  Every row is encoded, repeated
    ones too; other columns are left out; an empty table gives an empty one.
    """
    shared = _shared(docs, vocabulary)
    schema = T.StructType([T.StructField("id", docs.schema[id].dataType), T.StructField("ids", T.BinaryType())])
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(lambda x: _encoded(x, shared), schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``, what the tokenizer makes of the ``ids`` of ``encode``; no or null ids give an empty text."""
    shared = _shared(encoded, vocabulary)
    rows = encoded.select("id", "ids")
    return rows.mapInArrow(lambda x: _decoded(x, shared), T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of the ids and of the text they decode to."""
    vocabulary = vocabulary_path()
    texts = decode(encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return texts.select(
        F.col("id").alias("doc_id"),
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
