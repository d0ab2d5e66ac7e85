"""Looking back along each key's rows in time order, balanced when one key holds a large share of them.

A plain window over a key would sort all its rows in one task.  Here rows are
ordered within chunks of time, and only one summary row for each chunk is
ordered per key, to carry what came before across chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.windows import floor_div

DEFAULT_CHUNK_S = 3600


def latest_before(
    rows: DataFrame, value: str, out: str, key: str = "user_id", ts: str = "ts_s", chunk_s: int = DEFAULT_CHUNK_S
) -> DataFrame:
    """Add ``out``: the key's latest non-null ``value`` at or before the row's time, null if there is none.

    ``rows`` holds at most one row for each key and time; keys are not null.
    """
    chunked = rows.withColumn("_chunk", floor_div(F.col(ts), chunk_s))
    by_time = Window.partitionBy(key, "_chunk").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    by_chunk = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    last = chunked.groupBy(key, "_chunk").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(ts))).alias("_last"))
    carried = last.select(key, "_chunk", F.last("_last", ignorenulls=True).over(by_chunk).alias("_carried"))
    own = F.last(value, ignorenulls=True).over(by_time)
    return chunked.withColumn("_own", own).join(carried, [key, "_chunk"]).withColumn(out, F.coalesce("_own", "_carried")).drop("_chunk", "_own", "_carried")


def steps(
    rows: DataFrame, value: str, gap_s: int, key: str = "user_id", ts: str = "ts_s", chunk_s: int = DEFAULT_CHUNK_S
) -> DataFrame:
    """Pairs (``value``, ``next``) of neighbouring rows of a key with different values, less than ``gap_s`` apart.

    A key's rows are ordered by time, then value.  Repeated rows change nothing.
    """
    place = F.struct(F.col(ts).alias("at"), F.col(value).alias("value"))
    chunked = rows.select(key, floor_div(F.col(ts), chunk_s).alias("chunk"), place.alias("row")).distinct()
    inside = chunked.select(F.lag("row").over(Window.partitionBy(key, "chunk").orderBy("row")).alias("a"), F.col("row").alias("b"))
    ends = chunked.groupBy(key, "chunk").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    across = ends.select(F.lag("last").over(Window.partitionBy(key).orderBy("chunk")).alias("a"), F.col("first").alias("b"))
    near = F.try_subtract(F.col("b.at"), F.col("a.at")) < gap_s
    return inside.unionByName(across).where(near & (F.col("a.value") != F.col("b.value"))).select(
        F.col("a.value").alias(value), F.col("b.value").alias("next")
    )
