"""Near-duplicate documents: link texts whose word shingles overlap, and find the groups they form.

1. Each document's set of shingles is reduced to registers: for each of
   ``BANDS * ROWS`` hash functions, the exponent of the set's smallest hash in
   base ``BASE``, truncated to 16 bits.  Registers of a union are the larger
   ones of its parts, and two sets agree on one with a probability close to
   their similarity.
2. Documents with equal sets are one class.  Classes that agree on all
   registers of a band fall into one bucket, and buckets that share a class
   join to a cluster.  Every class of a bucket is tied to its smallest one
   only, so a bucket makes as many rows as it has classes.
3. Within a cluster, the likelihood of the registers of two classes, given
   both set sizes, rules out pairs that are far from similar.  The others are
   confirmed on their full shingle sets.  A pair already connected is not
   compared again: only the links that hold a group together leave the task.
   Large clusters are cut into tiles, and each task compares two tiles.  At
   first every tile meets one tile only, which connects most groups of near
   copies; then classes outside a cluster's largest connected part meet all
   others.

At similarity 0.75 a pair misses all bands with probability 1e-6; pairs that
meet through others in their cluster are compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.operators.components import components
from clickrank.llm.tables import positional, sorted_groups, stored
from clickrank.llm.words import NON_SPACE, mix, text_buffer, text_slices, window_hashes, word_hashes, word_spans, words_by_text
from clickrank.sources.tables import read_table

SHINGLE = 5
SIMILARITY = (3, 4)  # shared / all shingles, at least
BANDS, ROWS = 36, 4
BASE = 1.001
TILE_CLASSES, TILE_SHINGLES = 1000, 2_000_000
# Up to this many ids of 8 bytes are sent to every executor.
BROADCAST_NODES = 1_000_000
# Pairs whose registers are exp(16) times likelier at a lower similarity are not confirmed.
LIKELIHOOD_GAP = 16.0

_FACTORS = np.random.default_rng(5).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, offsets = text_buffer(texts)
    starts, ends = word_spans(data, offsets, NON_SPACE)
    words = word_hashes(data, starts, ends)
    first = words_by_text(starts, offsets)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(window_hashes(words[a:b], max(1, min(size, b - a))))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The truncated exponents of the smallest hashes of a set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048, None] * _FACTORS).min(axis=0), out=least)
    return (-np.log((least.astype(float) + 1) / 2.0**64) / np.log(BASE)).clip(0, 2**16 - 1).astype(np.uint16)


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    bands = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    shifts = np.arange(ROWS, dtype=np.uint64) * np.uint64(16)
    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        counts, sums, mixes, keys = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), size):
            counts.append(len(shingles))
            sums.append(shingles.sum(dtype=np.uint64))
            mixes.append(np.bitwise_xor.reduce(mix(shingles)) if len(shingles) else np.uint64(0))
            packed = (registers(shingles).astype(np.uint64).reshape(BANDS, ROWS) << shifts).sum(axis=1, dtype=np.uint64)
            keys.append(mix(packed ^ bands).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(counts, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(mixes, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(np.cumsum([0] + [len(k) for k in keys]).astype(np.int32), np.concatenate(keys)),
            ],
            ["id", "n_shingles", "sum_hash", "mix_hash", "bands"],
        )


def _plausible(own: np.ndarray, others: np.ndarray, n_own: int, n_others: np.ndarray, least: float) -> np.ndarray:
    """Whether the registers of two sets can come from sets of similarity ``least`` or more."""
    equal = (own == others).sum(axis=1)
    out = (equal >= 0.4 * len(own)) & (np.minimum(n_own, n_others) >= least * np.maximum(n_own, n_others))
    if not out.any():
        return out
    equal, others, n_others = equal[out], others[out], n_others[out]
    above = (own > others).sum(axis=1)
    below = len(own) - equal - above
    share = (n_own / (n_own + n_others))[:, None]
    at = np.concatenate(([least], np.linspace(0.2, least, 24)))[None, :]
    score = (
        equal[:, None] * np.log(at)
        + above[:, None] * np.log(np.maximum(share - (1 - share) * at, 1e-9))
        + below[:, None] * np.log(np.maximum(1 - share - share * at, 1e-9))
    )
    out[out] = score[:, 0] >= score.max(axis=1) - LIKELIHOOD_GAP
    return out


def _links(groups: Iterator[pa.Table], size: int, share: tuple[int, int]) -> Iterator[tuple[list, list]]:
    """The links that connect the similar classes of each pair of tiles."""
    up, down = share
    for group in groups:
        ids, tile, crossing = group.column("id"), group.column("tile").to_numpy(), group.column("left")[0] != group.column("right")[0]
        if len(ids) < 2:
            continue
        sets = [s for chunk in group.column("text").chunks for s in shingle_sets(chunk, size)]
        lengths = np.array([len(s) for s in sets])
        ends = np.cumsum(lengths)
        marks = np.stack([registers(s) for s in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        label = pd.factorize(group.column("known").to_pandas())[0]
        seen = np.zeros(len(distinct), dtype=bool)
        a, b = [], []
        for i in range(len(sets) - 1):
            rest = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
            if crossing:
                rest = rest[tile[rest] != tile[i]]
            rest = rest[_plausible(marks[i], marks[rest], lengths[i], lengths[rest], up / down)]
            if not len(rest):
                continue
            own = codes[ends[i] - lengths[i] : ends[i]]
            seen[own] = True
            for j in rest:
                if label[j] != label[i]:
                    shared = np.count_nonzero(seen[codes[ends[j] - lengths[j] : ends[j]]])
                    if down * shared >= up * (lengths[i] + lengths[j] - shared):
                        label[label == label[j]] = label[i]
                        a.append(ids[i].as_py())
                        b.append(ids[j].as_py())
            seen[own] = False
        if a:
            yield a, b


def _tiles(which: Column) -> Column:
    """How many tiles the classes of a cluster need, of those that ``which`` tells."""
    return F.ceil(F.greatest(F.count_if(which) / TILE_CLASSES, F.sum(F.when(which, F.col("n_shingles")).otherwise(0)) / TILE_SHINGLES)).cast("int")


def _unmet(sized: DataFrame, linked: DataFrame) -> DataFrame:
    """Place the classes of clusters that are not connected yet, so that all pairs which could connect them meet.

    Two classes of the largest connected part need not meet; every other class
    meets all of its cluster.
    """
    known = sized.join(linked.select("node", F.col("component").alias("known")), "node", "left").withColumn("known", F.coalesce("known", "node"))
    parts = known.groupBy("component", "known").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("component").agg(F.max(F.struct("n", "known"))["known"].alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    split = known.join(largest, "component").withColumn("rest", F.col("known") != F.col("main"))
    counts = split.groupBy("component").agg(_tiles(F.col("rest")).alias("rest_tiles"), _tiles(~F.col("rest")).alias("main_tiles"))
    own = F.when(F.col("rest"), F.pmod(F.xxhash64("node"), "rest_tiles")).otherwise(F.col("rest_tiles") + F.pmod(F.xxhash64("node"), "main_tiles"))
    last = F.col("rest_tiles") + F.when(F.col("rest"), F.col("main_tiles")).otherwise(0) - 1
    return split.join(counts, "component").select(
        "component", "node", "known", own.cast("int").alias("tile"), F.sequence(F.lit(0), last.cast("int")).alias("others")
    )


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    size: int = SHINGLE,
    similarity: tuple[int, int] = SIMILARITY,
) -> DataFrame:
    """Return ``id``, ``n_shingles`` and ``component`` for every row of ``docs``.

    Words are separated by ASCII white space, A-Z count as a-z.  ``component``
    is the smallest id that a document is connected with by links, its own if
    it has none.  ``similarity`` is a fraction of whole numbers, so a pair
    exactly at the limit is linked.

    Documents without words or text have no shingles and no links.  Rows that
    share an id count as one document; a row without an id is never the one
    that stands for its group.
    """
    id_type = docs.schema[id].dataType
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    columns = [("id", id_type), ("n_shingles", T.LongType()), ("sum_hash", T.LongType()), ("mix_hash", T.LongType()), ("bands", T.ArrayType(T.LongType()))]
    sketches = stored(docs.mapInArrow(lambda x: _sketches(x, size), T.StructType([T.StructField(*c) for c in columns])), "sketches")

    same = ["n_shingles", "sum_hash", "mix_hash"]
    classes = stored(
        sketches.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "classes",
    )
    keys = classes.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    clusters = stored(components(keys.join(shared.select("key", "first"), "key").select("id", "first")), "clusters")

    sized = stored(clusters.join(classes.select(F.col("id").alias("node"), "n_shingles"), "node"), "clusters")
    texts = docs.where("id is not null").select(F.col("id").alias("node"), "text")
    if sized.count() <= BROADCAST_NODES:  # then texts outside all clusters need not travel
        nodes = sized.select(F.xxhash64("node").alias("hash")).distinct()
        texts = texts.join(F.broadcast(nodes), F.xxhash64("node") == F.col("hash"), "left_semi")
    group = ["component", "left", "right"]
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in _links(sorted_groups(batches, group), size, similarity):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def links(placed: DataFrame) -> DataFrame:
        """Compare the classes of each ``tile`` with those of its ``others``."""
        pairs = placed.join(texts, "node").select(
            "component", F.col("node").alias("id"), "known", "tile", "text", F.explode("others").alias("other")
        ).withColumns({"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}).drop("other")
        return pairs.repartition(*group).sortWithinPartitions(*group).mapInArrow(find, schema)

    tiles = sized.groupBy("component").agg(_tiles(F.lit(True)).alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), "tiles").cast("int")
    others = F.when(F.col("tile") == 0, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(F.lit(0)))
    first = sized.join(tiles, "component").withColumns({"tile": tile, "known": F.col("node")}).withColumn("others", others)
    linked = stored(components(links(first)), "linked")
    unmet = stored(_unmet(sized.join(tiles.where("tiles > 1"), "component", "left_semi"), linked), "unmet")
    if not unmet.isEmpty():
        linked = components(linked.toDF("a", "b").unionByName(links(unmet)))
    grouped = (
        classes.join(linked, F.col("id") == F.col("node"), "left")
        .where("copies > 1 or component is not null")
        .select(*same, F.coalesce("component", "id").alias("component"))
    )
    return sketches.join(grouped, same, "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep the document with the smallest id of each group; columns stay as they are."""
    plain, names, old = positional(docs)
    found = near_duplicates(plain, names[id], names[text], **options)
    dropped = found.where("id != component").select(F.col("id").alias(names[id])).distinct()
    return plain.join(dropped, names[id], "left_anti").select(old)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of near-duplicates it belongs to and whether it stands for the group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
