"""Spread documents over shards so that bytes, tokens and rows are balanced together.

Documents with equal texts form a group, and a group stays on one shard unless
it is large against a shard; then it is split.  Each group is a vector of its
shares of all bytes, tokens and rows, and goes where the dot product with the
shards' free room is highest, large groups first.

The few groups that carry much weight, at most ``3 * HEAVY`` per shard, are
placed on the driver.  All others are dealt by hash into batches of bounded
size, which tasks place on their own, each into its part of the room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.tables import numbered, sorted_groups, stored
from clickrank.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16
HEAVY = 200
BATCH_GROUPS = 20_000
# A group over this part of a shard is split.
LARGEST = 0.1
_GROUP = ["hash0", "hash1", "size", "chunk"]


def _place(items: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of each item, a row of shares; ``room`` holds a row per shard and is used up."""
    out = np.empty(len(items), np.int32)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        out[i] = (room @ items[i]).argmax()
        room[out[i]] -= items[i]
    return out


def _shares(rows, totals: list[float]) -> np.ndarray:
    return np.stack([np.asarray(rows[c], float) / t for c, t in zip(("bytes", "tokens", "n"), totals)], axis=1)


def _batches(groups: Iterator[pa.Table], totals: list[float], room: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
    for table in groups:
        table = table.sort_by([(c, "ascending") for c in _GROUP])
        shards = _place(_shares({c: table.column(c).to_numpy() for c in ("bytes", "tokens", "n")}, totals), room / n)
        yield from table.select(_GROUP).append_column("shard", pa.array(shards)).to_batches()


def shard(docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Return ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the gapless place in the shard, for every row.

    ``size`` is the text's length in UTF-8 plus ``ROW_BYTES``; a null text
    counts as an empty one.  Tokens are counted as words between white space.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id).alias("id"),
            (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.regexp_count(body, F.lit(r"\S+")).cast("long").alias("words"),
            F.xxhash64(body).alias("hash0"),
            F.xxhash64(F.lit(1), body).alias("hash1"),
        ),
        "measured",
    )
    total = rows.agg(F.sum("size"), F.sum("words"), F.count(F.lit(1))).first()
    totals = [max(1, t or 0) / shards for t in total]
    same = _GROUP[:3]
    chunks = F.ceil(F.greatest(*(F.sum(c) / (t * LARGEST) for c, t in (("size", totals[0]), ("words", totals[1]))), F.count(F.lit(1)) / (totals[2] * LARGEST)))
    split = rows.groupBy(*same).agg(F.least(chunks, F.count(F.lit(1))).cast("int").alias("chunks")).where("chunks > 1")
    rows = rows.join(split, same, "left").withColumn("chunk", F.coalesce(F.pmod(F.xxhash64("id"), "chunks"), F.lit(0)).cast("int")).drop("chunks")
    groups = stored(rows.groupBy(*_GROUP).agg(F.sum("size").alias("bytes"), F.sum("words").alias("tokens"), F.count(F.lit(1)).alias("n")), "text-groups")

    weight = F.greatest(F.col("bytes") / totals[0], F.col("tokens") / totals[1], F.col("n") / totals[2])
    heavy = groups.where(weight > 1 / HEAVY).orderBy(*_GROUP).toPandas()
    room = np.ones((shards, 3))
    heavy["shard"] = _place(_shares(heavy, totals), room)
    light = groups.where(weight <= 1 / HEAVY)
    n = -(-light.count() // BATCH_GROUPS) or 1
    dealt = light.withColumn("batch", F.pmod(F.xxhash64("hash1", "hash0"), F.lit(n)).cast("int")).repartition("batch").sortWithinPartitions("batch")
    schema = "hash0 long, hash1 long, size long, chunk int, shard int"
    places = dealt.mapInArrow(lambda x: _batches(sorted_groups(x, ["batch"]), totals, room, n), schema).unionByName(
        docs.sparkSession.createDataFrame(heavy[[*_GROUP, "shard"]].astype(object).values.tolist(), schema)
    )
    placed = stored(rows.join(places, _GROUP).select("id", "size", "text_crc32", "shard"), "placed")
    return numbered(placed, ["shard"], ["id", "text_crc32"], "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place, with shards of near equal size in bytes."""
    found = shard(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
