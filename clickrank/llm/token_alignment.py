"""Align the tokens that two tokenizers make of the same texts.

Both token lists cover the same bytes.  Where a token of each ends at the same
byte, the text can be cut without cutting a token, and the tokens between two
such places form a group.  The places are found by galloping: for every end in
the shorter list, steps of doubling length bracket its place in the longer
one, and a binary search finishes.  Ranks of neighbouring places tell how many
tokens of each side a group holds.

Tokens that share a group are linked.  How many documents link two ids is
counted over the whole corpus; these counts are then applied to the documents
in blocks of bounded size, so that no broadcast grows with the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.llm.tables import stored
from clickrank.llm.words import text_slices
from clickrank.sources.tables import read_table

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
MAX_PAIRS = 4_000_000  # id pairs in one broadcast, of 13 bytes each

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts may hold a run of white space that overflows the stack of the fast encoder.
_LONG = 100_000


def _byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: itself if printable, else the next from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Ids and token bytes of a byte-level vocabulary; special tokens in a text are plain text."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): id for token, id in json.loads(vocabulary)["model"]["vocab"].items()}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, id in ranks.items():
            self.tokens[id] = token
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.any_length = Tokenizer.from_str(vocabulary)
        self.any_length.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.fast.encode_ordinary(t) if len(t) <= _LONG else self.any_length.encode(t, add_special_tokens=False).ids for t in texts
        ]


class PieceTokens:
    """Ids and token bytes of a sentence-piece model, which puts a space before each text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def gallop(values: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """The number of ``ends`` below each value, searched from a guessed place outwards; both are sorted."""
    below = ends[guess] < values
    low, high = np.where(below, guess, -1), np.where(below, len(ends), guess)
    open_, step = np.arange(len(values)), 1
    while len(open_):
        probe = guess[open_] + np.where(below[open_], step, -step)
        inside = (probe >= 0) & (probe < len(ends))
        open_, probe = open_[inside], probe[inside]
        less = ends[probe] < values[open_]
        low[open_[less]], high[open_[~less]] = probe[less], probe[~less]
        open_, step = open_[less == below[open_]], step * 2
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) >> 1
        less = ends[middle] < values[open_]
        low[open_[less]], high[open_[~less]] = middle[less], middle[~less]
    return high


def _places(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """As ``gallop``; every 16th value is placed first, the others start from a guess between them."""
    if len(values) <= 64:
        return gallop(values, ends, np.arange(len(values)) * len(ends) // len(values))
    guess = np.interp(np.arange(len(values)), np.arange(0, len(values), 16), _places(values[::16], ends))
    return gallop(values, ends, np.minimum(guess.astype(np.int64), len(ends) - 1))


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the ends that both hold; each is strictly rising."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = _places(a, b)
    same = np.flatnonzero(b[np.minimum(places, len(b) - 1)] == a)
    return same, places[same]


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


class Aligner:
    """Groups of tokens of two tokenizers over lists of texts."""

    def __init__(self, vocabulary: str, model: bytes):
        self.sides = ByteTokens(vocabulary), PieceTokens(model)
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        self.width = len(self.sides[1].tokens)
        self.digits = _digits(max(self.width, len(self.sides[0].tokens)))

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both sides over all texts, how many of each a group holds, and the end of each text in ids and groups."""
        spaced = [" " + t for t in texts]
        a, b = self.sides[0].encode(spaced), self.sides[1].encode(texts)
        piece = self.sides[1].tokens.__getitem__
        for i, whole in enumerate(spaced):  # byte-level tokens always join to their text
            if len(whole) == 1 or b"".join(map(piece, b[i])) != whole.encode():
                a[i], b[i] = [], []
        stops = np.cumsum([list(map(len, a)), list(map(len, b))], axis=1)
        a, b = _flat(a), _flat(b)
        # Both sides cover the same bytes, so texts end at the same place and their ends can follow one another.
        at_a, at_b = common_ends(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]))
        return a, b, np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1), np.vstack([stops, np.searchsorted(at_a, stops[0])])


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def linked_pairs(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, base: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked ids as ``base + a * width + b``, sorted, and how many links each has; groups have a ``base``."""
    first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    single, small = in_a * in_b == 1, in_a * in_b <= 4096
    some = np.flatnonzero(small & ~single)
    sizes = (in_a * in_b)[some]
    within, wide = _within(sizes), np.repeat(in_b[some], sizes)
    codes = np.concatenate([
        base[single] + a[first_a[single]] * width + b[first_b[single]],
        np.repeat(base[some], sizes) + a[np.repeat(first_a[some], sizes) + within // wide] * width + b[np.repeat(first_b[some], sizes) + within % wide],
    ])
    codes.sort()
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    codes, links = codes[starts], np.diff(starts, append=len(codes))
    if small.all():
        return codes, links
    codes, links = [codes], [links]
    for g in np.flatnonzero(~small):  # by distinct ids, whose number the vocabularies bound
        (x, n), (y, m) = (np.unique(own[at : at + size], return_counts=True) for own, at, size in ((a, first_a[g], in_a[g]), (b, first_b[g], in_b[g])))
        codes.append((base[g] + x[:, None] * width + y).ravel())
        links.append((n[:, None] * m).ravel())
    codes, places = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.zeros(len(codes), np.int64)
    np.add.at(total, places, np.concatenate(links))
    return codes, total


def _digits(n: int) -> np.ndarray:
    """The decimal digits of each number below ``n`` as a row of bytes, padded with zeros and one more column."""
    width = len(str(n)) + 1
    return np.frombuffer(b"".join(str(i).encode().ljust(width, b"\0") for i in range(n)), np.uint8).reshape(n, width)


def groups_texts(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, stops: np.ndarray, digits: np.ndarray) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    rows = np.empty((len(a) + len(b), digits.shape[1]), np.uint8)
    at_a = np.arange(len(a)) + np.repeat(np.cumsum(in_b) - in_b, in_a)
    at_b = np.arange(len(b)) + np.repeat(np.cumsum(in_a), in_b)
    rows[at_a], rows[at_b] = digits[a], digits[b]
    rows[:, -1] = ord(",")
    rows[at_a[np.cumsum(in_a) - 1], -1] = ord("|")
    rows[at_b[np.cumsum(in_b) - 1], -1] = ord(";")
    used = rows != 0
    ends = np.append(0, np.cumsum(np.count_nonzero(used, axis=1)))[np.append(0, stops[0] + stops[1])]
    whole = rows[used].tobytes()
    return [whole[start : max(start, end - 1)] for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]


_WORKER: dict[int, Aligner] = {}


def _aligned(batches: Iterator[pa.RecordBatch], shared) -> Iterator[tuple[pa.Array, Aligner, tuple[np.ndarray, ...]]]:
    key = hash(shared.value)
    if key not in _WORKER:
        _WORKER[key] = Aligner(*shared.value)
    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        texts = [t.decode("utf-8", "replace") for t in batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()]
        yield batch.column("id"), _WORKER[key], _WORKER[key].texts(texts)


def _lists(values: np.ndarray, stops: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, stops).astype(np.int32), values)


def _groups(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    for id, _, (*columns, stops) in _aligned(batches, shared):
        lists = [_lists(own.astype(np.int32), stops[side]) for own, side in zip(columns, (0, 1, 2, 2))]
        yield pa.RecordBatch.from_arrays([id, *lists], ["id", "a_ids", "b_ids", "a_sizes", "b_sizes"])


def _links(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    for id, aligner, (a, b, in_a, in_b, stops) in _aligned(batches, shared):
        sizes = np.diff(stops, axis=1, prepend=0)
        span = len(aligner.sides[0].tokens) * aligner.width
        codes, links = linked_pairs(a, b, in_a, in_b, np.repeat(np.arange(len(id)) * span, sizes[2]), aligner.width)
        ends = np.searchsorted(codes, np.arange(1, len(id) + 1) * span)
        total = np.append(0, np.cumsum(links))[np.append(0, ends)]
        digests = [hashlib.sha256(own).hexdigest() if own else "" for own in groups_texts(a, b, in_a, in_b, stops, aligner.digits)]
        columns = [*map(pa.array, sizes), pa.array(np.diff(total)), pa.array(digests), _lists(codes % span, ends), _lists(links, ends)]
        yield pa.RecordBatch.from_arrays([id, *columns], ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])


def _texts(docs: DataFrame, vocabulary: str, model: str, id: str, text: str):
    """The texts by id, and both tokenizer files, read here for the executors."""
    with open(vocabulary, encoding="utf-8") as one, open(model, "rb") as other:
        shared = docs.sparkSession.sparkContext.broadcast((one.read(), other.read()))
    return docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")), shared


def align(docs: DataFrame, vocabulary: str, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``id``, the tokens ``a_ids`` and ``b_ids``, and by group their numbers ``a_sizes`` and ``b_sizes``.

    ``vocabulary`` is the path of a byte-level tokenizer file (a), ``model``
    that of a sentence-piece model (b).  Both see the text after one space.
    A text that is null, empty or changed by a tokenizer has no tokens.
    Repeated rows are aligned each; other columns are left out; an empty table
    gives an empty one.
    """
    rows, shared = _texts(docs, vocabulary, model, id, text)
    numbers = T.ArrayType(T.IntegerType())
    names = ["a_ids", "b_ids", "a_sizes", "b_sizes"]
    schema = T.StructType([T.StructField("id", docs.schema[id].dataType), *(T.StructField(n, numbers) for n in names)])
    return rows.mapInArrow(lambda x: _groups(x, shared), schema)


def _weighed(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    pairs, counts, best = shared.value
    for batch in batches:
        codes, links = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "links"))
        sizes = np.diff(batch.column("pairs").offsets.to_numpy())
        places = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
        links = np.where(pairs[places] == codes, links, 0)  # other pairs are in another block
        columns = {}
        for name, weights in (("n_best", best), ("count_sum", counts)):
            sums = np.concatenate(([0], np.cumsum(links * weights[places])))
            stops = np.cumsum(sizes)
            columns[name] = pa.array(batch.column(name).to_numpy() + sums[stops] - sums[stops - sizes])
        yield pa.RecordBatch.from_arrays([columns.get(f.name, batch.column(i)) for i, f in enumerate(batch.schema)], schema=batch.schema)


def weigh_links(docs: DataFrame, vocabulary: str, model: str, id: str = "doc_id", text: str = "text", max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Return each document's alignment in numbers, its links weighed by how many documents share them.

    Columns: ``id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``
    (empty without tokens), ``n_best`` (links to a partner that no other one of
    the same a token beats in documents) and ``count_sum`` (documents that
    share the link's ids, summed over links).  Texts and rows count as in
    ``align``.
    """
    rows, shared = _texts(docs, vocabulary, model, id, text)
    names = ["n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([
        T.StructField("id", docs.schema[id].dataType),
        *(T.StructField(n, T.LongType()) for n in names),
        T.StructField("groups_sha256", T.StringType()),
        *(T.StructField(n, T.ArrayType(T.LongType())) for n in ("pairs", "links")),
    ])
    found = stored(rows.mapInArrow(lambda x: _links(x, shared), schema), "token-links")

    width = PieceTokens(shared.value[1]).model.get_piece_size()
    counts = stored(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    token = F.floor(F.col("pair") / width)
    best = counts.groupBy(token.alias("a")).agg(F.max("n").alias("most"))
    counts = counts.join(best, token == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))

    found = found.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    blocks = -(-counts.count() // max_pairs)
    for k in range(blocks):
        block = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == k).toArrow().sort_by("pair")
        if not len(block):
            continue
        arrays = found.sparkSession.sparkContext.broadcast(tuple(block.column(c).to_numpy() for c in ("pair", "n", "best")))
        found = found.mapInArrow(lambda x, arrays=arrays: _weighed(x, arrays), found.schema)
        if k < blocks - 1:
            found = stored(found, "weighed-links")
            arrays.destroy()
    return found.drop("pairs", "links")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how the tokens of a byte-level and a sentence-piece vocabulary line up."""
    vocabulary, model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_MODEL))
    return weigh_links(read_table(spark, data_dir, "documents"), vocabulary, model).withColumnRenamed("id", "doc_id")
