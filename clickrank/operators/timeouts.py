"""Starts not followed by an end within a time limit, per key.

The pattern is "create, then pay within ``limit_s`` seconds" of an order
stream: a start event at ``t`` is met when an end event of the same key lies
in ``[t, t + limit_s]``; otherwise it has timed out at ``t + limit_s``.

Plan: time is cut into buckets ``limit_s`` long.  An end in bucket ``b`` can
only meet starts of bucket ``b`` or ``b - 1``, so each end is sent to both
buckets and every start finds its first end at or after it with one running
minimum over the rows of its (key, bucket), read newest first.  That is one
shuffle, no join and no pairing of starts with ends; a key's rows are split
by time, so a busy key does not end up in one task, and the frame is a
running aggregate, linear in the rows of a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.windows import floor_div

# Time within which a created order must be paid: 15 minutes.
DEFAULT_LIMIT_S = 900


def timed_out_starts(
    events: DataFrame,
    start_value: str,
    end_value: str,
    limit_s: int = DEFAULT_LIMIT_S,
    key: str = "order_id",
    type_col: str = "event_type",
    ts: str = "ts_s",
) -> DataFrame:
    """Start events with no end event of their key within ``limit_s`` seconds.

    Returns one row per timed-out start (repeated starts stay repeated):
    the key, ``created_ts_s`` and ``deadline_s``.  Rows with a null key or
    time, or another event type, take no part.
    """
    if isinstance(limit_s, bool) or not isinstance(limit_s, int) or limit_s <= 0:
        raise ValueError(f"limit_s must be a positive whole number of seconds, got {limit_s!r}")
    rows = events.where(
        F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(type_col).isin(start_value, end_value)
    ).select(
        F.col(key).alias("_key"),
        F.col(ts).cast("long").alias("_ts"),
        (F.col(type_col) == F.lit(end_value)).alias("_is_end"),
    ).withColumn("_bucket", floor_div(F.col("_ts"), limit_s))
    # Each end also lands in the previous bucket, whose starts it can meet.
    placed = rows.withColumn(
        "_buckets",
        F.when(F.col("_is_end"), F.array(F.col("_bucket"), F.col("_bucket") - 1)).otherwise(
            F.array(F.col("_bucket"))
        ),
    ).select("_key", "_ts", "_is_end", F.explode("_buckets").alias("_bucket"))
    # Newest first, ends before starts at equal times, so the running minimum
    # at a start covers every end at or after it.
    newest_first = Window.partitionBy("_key", "_bucket").orderBy(
        F.desc("_ts"), F.desc("_is_end")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_end = F.min(F.when(F.col("_is_end"), F.col("_ts"))).over(newest_first)
    starts = placed.withColumn("_first_end", first_end).where(~F.col("_is_end"))
    deadline = F.col("_ts") + F.lit(limit_s)
    return starts.where(F.col("_first_end").isNull() | (F.col("_first_end") > deadline)).select(
        F.col("_key").alias(key),
        F.col("_ts").alias("created_ts_s"),
        deadline.alias("deadline_s"),
    )
