"""Link embeddings by cosine similarity and find the groups they form.

Unit vectors with a cosine of at least ``c`` lie within a squared distance of
``2 - 2c``.  All vectors are turned by one random rotation, which spreads that
distance evenly, and split into blocks of few dimensions.  Two linked vectors
must stay within the block's share of the distance in at least one block.

Each block is searched by a range join on its first coordinate: the vectors
fall into slabs as wide as the block's largest distance, and a slab meets only
itself and the next.  Slabs are cut into tiles of bounded size, and a task
compares two tiles.  Tasks get the vectors as they are stored and turn only the
block that they search; candidates are confirmed on the stored vectors in
double precision, so that the rotation cannot move a pair across the limit.  A
link counts in the one block where its vectors are closest, so no pair has to
be stored or de-duplicated: a task returns link counts and the few links that
hold each group together.

Equal vectors are collapsed first and counted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.operators.components import components
from clickrank.llm.tables import sorted_groups, stored
from clickrank.sources.tables import read_table

COSINE = 0.95
BLOCK = 16
TILE = 8192
_ROWS = 512


@lru_cache(maxsize=8)
def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(3).standard_normal((dims, dims)))[0]


def _blocks(dims: int, cosine: float) -> list[tuple[int, int, float]]:
    """Start, end and largest squared distance of each block."""
    cuts = np.linspace(0, dims, max(1, round(dims / BLOCK)) + 1).round().astype(int)
    return [(a, b, (2 - 2 * cosine) * (b - a) / dims) for a, b in zip(cuts[:-1], cuts[1:])]


def _matrix(lists: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of doubles, each divided by a power of two near its largest component."""
    chunks = lists.chunks if isinstance(lists, pa.ChunkedArray) else [lists]
    vectors = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks]).astype(float).reshape(-1, dims)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _slabs(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """The slab of each block of each vector."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for dims in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == dims))
            blocks = _blocks(int(dims), cosine)
            firsts = _unit(_matrix(rows.column("vector"), dims)) @ _rotation(int(dims))[:, [a for a, _, _ in blocks]]
            slabs = np.floor(firsts / np.sqrt([room for _, _, room in blocks]) / (1 + 1e-9))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("id", "copies", "vector")), pa.array(np.full(len(rows), dims), pa.int32()), _lists(slabs.astype(np.int32))],
                ["id", "copies", "vector", "dims", "slabs"],
            )


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _compare(groups: Iterator[pa.Table], cosine: float) -> Iterator[pa.RecordBatch]:
    """Link counts by vector, and the links that connect each group, of every pair of tiles."""
    for group in groups:
        dims, block, step = (group.column(c)[0].as_py() for c in ("dims", "block", "step"))
        ids, copies = group.column("id").combine_chunks(), group.column("copies").to_numpy()
        vectors = _matrix(group.column("vector"), dims)
        unit, squares = _unit(vectors), (vectors * vectors).sum(axis=1)
        blocks = _blocks(dims, cosine)
        a, b, room = blocks[block]
        rooms = np.array([r for _, _, r in blocks])
        part = (unit @ _rotation(dims)[:, a:b]).astype(np.float32)
        half = (part * part).sum(axis=1) / 2
        crossing = step or group.column("left")[0] != group.column("right")[0]
        second = group.column("second").to_numpy(zero_copy_only=False)
        rows, others = (np.flatnonzero(~second), np.flatnonzero(second)) if crossing else (np.arange(len(ids)),) * 2
        near, links, label = np.zeros(len(ids), np.int64), [], np.arange(len(ids))
        for at in range(0, len(rows), _ROWS):
            some = rows[at : at + _ROWS]
            gap = half[some, None] + half[None, others] - part[some] @ part[others].T
            i, j = np.nonzero(gap <= room / 2 + 1e-5)
            i, j = some[i], others[j]
            if not crossing:
                i, j = i[i < j], j[i < j]
            for cut in range(0, len(i), 1 << 16):
                x, y = i[cut : cut + (1 << 16)], j[cut : cut + (1 << 16)]
                linked = np.einsum("ij,ij->i", vectors[x], vectors[y]) / np.sqrt(squares[x] * squares[y]) >= cosine
                x, y = x[linked], y[linked]
                apart = np.add.reduceat(((unit[x] - unit[y]) @ _rotation(dims)) ** 2, [p for p, _, _ in blocks], axis=1) / rooms
                home = np.where(apart < 1e-12, 0, apart).argmin(axis=1) == block
                x, y = x[home], y[home]
                np.add.at(near, x, copies[y])
                np.add.at(near, y, copies[x])
                while (open_ := label[x] != label[y]).any():
                    x, y = x[open_], y[open_]
                    links.append((x[0], y[0]))
                    label[label == label[y[0]]] = label[x[0]]
        found = np.flatnonzero(near)
        left = np.concatenate([found, np.array([x for x, _ in links], np.int64)]).astype(np.int64)
        right = pa.array([None] * len(found) + [int(y) for _, y in links], pa.int64())
        if len(left):
            counts = np.concatenate([near[found], np.zeros(len(links), np.int64)])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(left)), ids.take(right), pa.array(counts)], ["a", "b", "n"])


def linked_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``;
    ``component`` is the smallest id reachable by links, its own if there is
    none.  Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing, nor do vectors of different lengths.
    """
    id_type = vectors.schema[id].dataType
    real = F.col("vector").cast("array<double>")
    single = vectors.schema[vector].dataType == T.ArrayType(T.FloatType())
    number, stored_as = (T.FloatType(), F.col("vector")) if single else (T.DoubleType(), real)
    usable = F.forall(real, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(real, lambda x: x != 0)
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")).select(
        "id", "vector", *(F.when(usable, F.xxhash64(F.lit(k), real)).alias(f"hash{k}") for k in (0, 1))
    )
    same = ["hash0", "hash1"]
    classes = (
        rows.where("hash0 is not null and id is not null")
        .groupBy(*same)
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min_by(stored_as, "id").alias("vector"))
    )
    classes = stored(classes, "vector-classes")
    schema = T.StructType([
        T.StructField("id", id_type),
        T.StructField("copies", T.LongType()),
        T.StructField("vector", T.ArrayType(number)),
        T.StructField("dims", T.IntegerType()),
        T.StructField("slabs", T.ArrayType(T.IntegerType())),
    ])
    turned = stored(classes.select("id", "copies", "vector").mapInArrow(lambda x: _slabs(x, cosine), schema), "vector-slabs")

    slab = ["dims", "block", "slab"]
    sizes = turned.select("dims", F.posexplode("slabs").alias("block", "slab")).groupBy(*slab).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    # A slab meets itself (step 0) and, as the first or the second of the two, its neighbours (step 1).
    around = sizes.select(*slab, "tiles", F.explode(F.array(*(F.struct(F.lit(d).alias("shift")) for d in (-1, 0, 1)))).alias("m")).select(
        *slab, "tiles", F.col("m.shift").alias("shift"), (F.col("slab") + F.col("m.shift")).alias("to")
    )
    meets = around.join(sizes.select("dims", "block", F.col("slab").alias("to"), F.col("tiles").alias("others")), ["dims", "block", "to"])
    meets = meets.groupBy(*slab).agg(F.first("tiles").alias("tiles"), F.collect_list(F.struct("shift", "others")).alias("meets"))
    placed = (
        turned.select("id", "copies", "dims", "vector", F.posexplode("slabs").alias("block", "slab"))
        .join(meets, slab)
        .withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
        .withColumn("m", F.explode("meets"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("m.others") - 1)))
        .select(
            "dims",
            "block",
            F.least("slab", F.col("slab") + F.col("m.shift")).alias("slab"),
            F.abs("m.shift").alias("step"),
            F.expr("case m.shift when 0 then least(tile, other) when 1 then tile else other end").alias("left"),
            F.expr("case m.shift when 0 then greatest(tile, other) when 1 then other else tile end").alias("right"),
            F.expr("case m.shift when 0 then tile > other when 1 then false else true end").alias("second"),
            "id",
            "copies",
            "vector",
        )
    )
    group = [*slab, "step", "left", "right"]
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("n", T.LongType())])
    found = stored(
        placed.repartition(*group).sortWithinPartitions(*group).mapInArrow(lambda x: _compare(sorted_groups(x, group), cosine), schema),
        "vector-links",
    )
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.where("b is not null").select("a", "b"))
    known = (
        classes.select(*same, "id", "copies")
        .join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(*same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    return rows.drop("vector").join(known, same, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, its number of near-duplicates and the group it belongs to."""
    found = linked_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
