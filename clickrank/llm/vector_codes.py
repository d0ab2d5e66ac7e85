"""Compress vectors to short codes: one codebook entry for each of a few consecutive parts.

Components are scaled to whole numbers first, so every distance and mean is
exact and the codebooks do not depend on how Spark splits the table.

The codebooks are trained by Lloyd's rounds over parts that stay where they
are.  Parts are cached by (position, entry, salt); the salt spreads an entry
that holds many parts over many tasks.  In each round the tasks sum up the
parts that they hold, the sums give the new entries, and only parts whose
nearest entry changed are shuffled to their new place.  Lost cached parts are
computed again from the table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.tables import positional, stored
from clickrank.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Scaled components beyond this limit count as the limit, so that sums of squares fit 64 bits.
LIMIT = 2**27
_ROWS = 4096


def _cuts(dims: int, parts: int) -> list[int]:
    return [dims * i // parts for i in range(parts + 1)]


def _usable(vector: Column) -> Column:
    real = vector.cast("array<double>")
    return real.isNotNull() & F.forall(real, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _whole(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down."""
    scaled = F.transform(vector.cast("array<double>"), lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LIMIT))), F.lit(float(-LIMIT)))))
    return scaled.cast("array<int>")


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the first among equals, and its squared distance."""
    peak = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    # Doubles multiply faster and are exact up to 2**53; wrapped 64-bit sums end at the right value.
    kind = float if 4 * int(peak) ** 2 * max(1, book.shape[1]) < 2**53 else np.int64
    book = book.astype(kind)
    entries, errors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(parts), _ROWS):
        some = parts[at : at + _ROWS].astype(kind)
        gaps = (some * some).sum(axis=1)[:, None] - 2 * (some @ book.T) + (book * book).sum(axis=1)
        entries.append(gaps.argmin(axis=1))
        errors.append(gaps.min(axis=1).astype(np.int64))
    return np.concatenate(entries), np.concatenate(errors)


def _rows(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), -1)


def _assigned(spark: SparkSession, books: list[np.ndarray]):
    shared = spark.sparkContext.broadcast(books)

    @F.arrow_udf("int")
    def entry(position: pa.Array, part: pa.Array) -> pa.Array:
        positions, out = position.to_numpy(zero_copy_only=False), np.zeros(len(position), np.int32)
        for p in np.unique(positions):
            own = np.flatnonzero(positions == p)
            out[own] = nearest(_rows(part.take(pa.array(own))), shared.value[p])[0]
        return pa.array(out)

    return entry("position", "part")


def _moved(books: list[np.ndarray], members: DataFrame) -> list[np.ndarray]:
    """Put each entry at the mean of its parts, rounded down; entries without parts stay."""
    width = max(book.shape[1] for book in books)
    sums = members.groupBy("position", "entry").agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(width)))
    books = [book.copy() for book in books]
    for position, entry, n, *total in sums.collect():  # a row for each entry
        book = books[position]
        book[entry] = [s // n for s in total[: book.shape[1]]]
    return books


def train(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> list[np.ndarray]:
    """Return the codebook of each part: a row of whole numbers for each entry.

    Entries start as the parts of the vectors with the smallest ids; there are
    fewer if there are fewer vectors, and no codebooks without any.  Vectors
    that are null or hold a null or non-finite component are left out, and so
    are those that are not as long as the vector with the smallest id.  If the
    length is no multiple of ``parts``, the parts' lengths differ by one.
    Repeated rows count each time.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")).where(_usable(F.col("vector"))).select("id", _whole(F.col("vector"), scale).alias("whole"))
    order = [F.asc_nulls_last("id"), "whole"]
    first = rows.orderBy(*order).first()
    if first is None:
        return []
    dims = len(first.whole)
    cuts = _cuts(dims, parts)
    rows = rows.where(F.size("whole") == dims)
    seeds = np.array([r.whole for r in rows.orderBy(*order).limit(entries).collect()], np.int64).reshape(-1, dims)
    books = [seeds[:, a:b] for a, b in zip(cuts, cuts[1:])]

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = ["position", "entry", "salt"]
    split = F.array(*(F.slice("whole", a + 1, b - a) for a, b in zip(cuts, cuts[1:])))
    members = rows.select(F.pmod(F.xxhash64("id"), F.lit(tasks)).cast("int").alias("salt"), F.posexplode(split).alias("position", "part"))
    members = members.withColumn("entry", _assigned(spark, books)).select(*place, "part").repartition(tasks, *place).persist()
    for round_ in range(rounds):
        if round_:
            told = members.withColumn("next", _assigned(spark, books)).persist()
            stay = told.where("next = entry").drop("next")
            leave = told.where("next != entry").withColumn("entry", F.col("next")).drop("next").repartition(tasks, *place)
            held, members = (told, members), stay.union(leave).persist()
        books = _moved(books, members)
        if round_:
            for old in held:
                old.unpersist()
    members.unpersist()
    return books


def encode(vectors: DataFrame, books: list[np.ndarray], vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Add ``codes``, the nearest entry of each part, and ``error``, the squared distance to them in scaled units.

    Rows that ``train`` leaves out are left out here as well.  All columns are
    kept; those named like a new one give way to it.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    dims = sum(book.shape[1] for book in books)

    @F.arrow_udf("struct<codes: array<int>, error: bigint>")
    def code(whole: pa.Array) -> pa.Array:
        rows, at, codes, error = _rows(whole), 0, [], np.zeros(len(whole), np.int64)
        for book in shared.value:
            entry, gap = nearest(rows[:, at : at + book.shape[1]], book)
            at, error = at + book.shape[1], error + gap
            codes.append(entry)
        codes = np.stack(codes, axis=1).astype(np.int32)
        lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32), codes.ravel())
        return pa.StructArray.from_arrays([lists, pa.array(error)], ["codes", "error"])

    plain, names, old = positional(vectors)
    whole = _whole(F.col(names[vector]), scale)
    kept = plain.where(_usable(F.col(names[vector]))).where(F.size(names[vector]) == dims if books else F.lit(False))
    kept = kept.withColumn("found", code(whole))
    others = [c for c, name in zip(old, vectors.columns) if name not in ("codes", "error")]
    return kept.select(*others, "found.codes", "found.error")


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, its code, its error and the errors of its label, with a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings")
    books = train(vectors)
    coded = stored(encode(vectors, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id",
        F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"),
    )
