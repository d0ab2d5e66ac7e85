"""Tokenize documents and pack them into training sequences of fixed capacity.

Only the number of pieces of each length is needed to plan the packing, and a
length is at most the capacity.  The driver runs best-fit over these counts,
longest pieces first, and gets runs: so many pieces of a length go to so many
sequences, at this offset.  Pieces are numbered within their length and take
the place that the runs plan for their number.

Tokenizing works on words.  White space ends a token in every vocabulary of
the supported kind, so each distinct word is tokenized once per worker and the
ids of a text are put together from those of its words.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.llm.tables import numbered, stored
from clickrank.llm.words import NON_SPACE, text_buffer, text_slices, word_hashes, word_spans, words_by_text
from clickrank.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
VOCABULARY = "word_bpe_49k.json"
MAX_CACHED_WORDS = 1_000_000
# Pieces of one length that are numbered together, about.
PART_PIECES = 20_000
_ENCODED = 2048

_SPACE_BEFORE = np.isin(np.arange(256), [ord("."), ord(",")])
_ASCII_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])


class WordTokens:
    """Token ids of words, each tokenized once; forgets all words when it holds too many.

    For vocabularies that drop white space and lower the case of words.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.clear()

    def clear(self) -> None:
        # Sorted hashes and the number of each one's word; arrays take a fraction of a dictionary's memory.
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        lengths, ids = [], []
        for at in range(0, len(words), _ENCODED):  # an encoding is large against its ids
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[at : at + _ENCODED], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        order = np.argsort(hashes)
        places = np.searchsorted(self.hashes, hashes[order])
        self.number = np.insert(self.number, places, len(self.number) + order)
        self.hashes = np.insert(self.hashes, places, hashes[order])
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, *ids])

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        data, offsets = text_buffer(texts)
        starts, ends = word_spans(data, offsets, NON_SPACE)
        # A full stop or comma after a letter is a token of its own; apart, it leaves fewer distinct words.
        cut = np.flatnonzero((ends - starts > 1) & _SPACE_BEFORE[data[ends - 1]] & _ASCII_LETTER[data[ends - 2]]) if len(ends) else ends
        starts, ends = np.insert(starts, cut + 1, ends[cut] - 1), np.insert(ends, cut, ends[cut] - 1)
        # Special tokens are told apart by case, other words are not.
        exact = b"<|" in data.tobytes()
        code, hashes = pd.factorize(word_hashes(data, starts, ends, exact))
        if len(self.hashes) > MAX_CACHED_WORDS:
            self.clear()
        places = np.searchsorted(self.hashes, hashes)
        known = places < len(self.hashes)
        known[known] = self.hashes[places[known]] == hashes[known]
        if not known.all():
            seen = np.empty(len(hashes), np.int64)
            seen[code[::-1]] = np.arange(len(code))[::-1]
            self._learn(hashes[~known], [data[starts[w] : ends[w]].tobytes().decode() for w in seen[~known]])
            places = np.searchsorted(self.hashes, hashes)
        slots = self.number[places][code]
        lengths = self.start[slots + 1] - self.start[slots]
        stops = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.arange(stops[-1]) + np.repeat(self.start[slots] - stops[:-1], lengths)]
        first = stops[words_by_text(starts, offsets)]
        for a, b in zip(first[:-1], first[1:]):
            yield ids[a:b]


_WORKER: dict[int, WordTokens] = {}


def _pieces(batches: Iterator[pa.RecordBatch], shared, capacity: int, end_id: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.value
    tokens = _WORKER.setdefault(zlib.crc32(vocabulary.encode()), None) or WordTokens(vocabulary)
    _WORKER[zlib.crc32(vocabulary.encode())] = tokens
    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        row, piece, start, length, crc, kept = [], [], [], [], [], []
        for i, ids in enumerate(tokens.texts(batch.column("text"))):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            for k, at in enumerate(range(0, len(ids), capacity)):
                own = ids[at : at + capacity]
                row.append(i)
                piece.append(k)
                start.append(at)
                length.append(len(own))
                crc.append(zlib.crc32(own))
                kept.append(own)
        columns = [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
        names = ["id", "piece", "start", "length", "ids_crc32"]
        if keep_ids:
            flat = np.concatenate(kept).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(np.cumsum([0, *length]).astype(np.int32), flat))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(columns, names)


def tokenize(
    docs: DataFrame,
    vocabulary: str,
    id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    keep_ids: bool = True,
) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    ``vocabulary`` is the path of a tokenizer file; it is read here and sent to
    the executors.  Returns ``id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of little-endian 32-bit ids) and, if kept, ``ids``.  A null
    or empty text is one piece that holds ``end_id`` alone.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [("id", docs.schema[id].dataType), ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(("ids", T.ArrayType(T.IntegerType())))
    return docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        lambda x: _pieces(x, shared, capacity, end_id, keep_ids), T.StructType([T.StructField(*f) for f in fields])
    )


def plan(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Best-fit over the number of pieces of each length.

    Returns, by length, runs of (first number, first sequence, pieces per
    sequence, offset): from its first number on, a run fills one sequence after
    the other with that many pieces, starting at the offset.
    """
    rooms: list[int] = []  # sorted; of sequences that are open
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, sequences)
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used = 0

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((first, n))

    for length in sorted(counts, reverse=True):
        left, number = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            else:
                room, first, n = capacity, used, -(-left // (capacity // length))
                used += n
            each = min(room // length, left)
            filled = min(n, left // each)
            runs[length].append((number, first, each, capacity - room))
            number, left = number + filled * each, left - filled * each
            keep(room - each * length, first, filled)
            keep(room, first + filled, n - filled)
    return dict(runs)


def _assign(batches: Iterator[pa.RecordBatch], runs: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            own = runs[int(length)]
            number, first, each, start = own[np.searchsorted(own[:, 0], numbers[rows], side="right") - 1].T
            sequence[rows] = first + (numbers[rows] - number) // each
            offset[rows] = start + (numbers[rows] - number) % each * length
        yield pa.RecordBatch.from_arrays(
            [{"sequence_id": pa.array(sequence), "offset": pa.array(offset)}.get(f.name, batch.column(i)) for i, f in enumerate(batch.schema)],
            schema=batch.schema,
        )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of known ``length``, using few sequences.

    ``pieces`` is read several times: pass a stored table with the columns of
    ``tokenize``.  Each piece keeps its ``ids``, if it has them.  Offsets in a
    sequence run from 0 without gaps.  A piece of full length is a sequence of
    its own; it stays where it is stored and gets a negative number.
    """
    full = pieces.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")
    })
    pieces = pieces.where(F.col("length") < capacity)
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = {length: np.array(own, np.int64) for length, own in plan(counts, capacity).items()}
    parts = max(64, -(-max(counts.values(), default=0) // PART_PIECES))
    ranked = numbered(pieces, ["length"], ["id", "piece", "ids_crc32"], "number", parts).withColumns({
        "sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")
    })
    shared = pieces.sparkSession.sparkContext.broadcast(runs)
    return ranked.mapInArrow(lambda x: _assign(x, shared.value), ranked.schema).drop("number").unionByName(full)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence; a sequence holds at most its capacity."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def vocabulary_path() -> str:
    """The packing vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@F.pandas_udf(T.LongType())
def ids_checksum(ids: pd.Series) -> pd.Series:
    """CRC-32 of token ids as little-endian 32-bit numbers."""
    return ids.map(lambda own: zlib.crc32(np.ascontiguousarray(own, "<u4"))).astype("int64")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, with a checksum of the ids there."""
    packed = pack(stored(tokenize(read_table(spark, data_dir, "documents"), vocabulary_path()), "pieces"))
    return packed.withColumn("ids_crc32", ids_checksum("ids")).drop("ids").withColumnRenamed("id", "doc_id")
