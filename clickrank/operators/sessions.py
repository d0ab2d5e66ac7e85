"""Gap-based sessions that stay balanced when one user holds a large share of rows.

A session is a maximal run of a user's rows in which consecutive event times
differ by less than ``gap_s``.  A plain window over each user would sort a
crawler's whole history in one task, so sessions are found in two steps:

1. Rows are placed once, by (user, chunk), a chunk being ``chunk_s`` seconds of
   event time.  Within each group, rows are ordered by time and split into
   segments at gaps.  Each group is bounded by the chunk length.
2. Only a chunk's first segment can go on with a session of an earlier chunk,
   and only if both have events less than a gap from the chunks' border.  The
   ends of such chunks (far fewer than rows) are ordered per user, and the
   sessions found to cross a border go back to the rows of their chunks.

All other sessions lie in one chunk, and so in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.windows import floor_div
from clickrank.operators.counts import spread

DEFAULT_GAP_S = 1800
DEFAULT_CHUNK_S = 4 * 3600


def assign_sessions(
    rows: DataFrame, gap_s: int = DEFAULT_GAP_S, chunk_s: int = DEFAULT_CHUNK_S,
    user_col: str = "user_id", ts_col: str = "ts_s",
) -> DataFrame:
    """``rows`` with ``session_start_s``: the first event time of the row's session.

    Rows are placed by user and ``_chunk``; ``_crosses`` tells whether the row's
    session has rows in other chunks too.  Rows without a user or time are in no session.
    """
    if isinstance(gap_s, bool) or not isinstance(gap_s, int) or gap_s <= 0:
        raise ValueError(f"gap_s must be a positive integer, got {gap_s!r}")
    if isinstance(chunk_s, bool) or not isinstance(chunk_s, int) or chunk_s <= 0:
        raise ValueError(f"chunk_s must be a positive integer, got {chunk_s!r}")
    ts, group = F.col(ts_col), [user_col, "_chunk"]
    timed = rows.where(F.col(user_col).isNotNull() & ts.isNotNull())
    placed = spread(timed.withColumn("_chunk", floor_div(ts, chunk_s)), *group)
    in_chunk = Window.partitionBy(*group).orderBy(ts)
    opens = ~_near(F.lag(ts).over(in_chunk), ts, gap_s)
    segments = placed.withColumn("_opened", F.when(opens, ts)).withColumn("_start", F.max("_opened").over(in_chunk)).drop("_opened")
    crossing = spread(_crossing_sessions(segments, gap_s, chunk_s, user_col, ts_col), *group)
    goes_on = F.coalesce((F.col("_start") == F.col("_first")) & F.col("_since").isNotNull(), F.lit(False))
    left_open = F.coalesce((F.col("_start") == F.col("_last")) & F.col("_left_open"), F.lit(False))
    return segments.join(crossing, group, "left").select(
        *rows.columns, "_chunk", F.when(goes_on, F.col("_since")).otherwise(F.col("_start")).alias("session_start_s"),
        (goes_on | left_open).alias("_crosses"),
    )


def _near(before: Column, after: Column, gap_s: int) -> Column:
    """Whether an event follows another in its session; false without an earlier one or when far beyond the gap."""
    return F.coalesce(F.try_subtract(after, before) < F.lit(gap_s), F.lit(False))


def _crossing_sessions(segments: DataFrame, gap_s: int, chunk_s: int, user_col: str, ts_col: str) -> DataFrame:
    """Chunks that share a session with another chunk of the user.

    ``_first`` and ``_last`` are the starts of the chunk's first and last
    segment, ``_since`` the start of the session that the first one goes on with,
    and ``_left_open`` tells whether a later chunk goes on with the last one.
    """
    ends = segments.groupBy(user_col, "_chunk").agg(
        F.min(ts_col).alias("_first"), F.max("_start").alias("_last"), F.max(ts_col).alias("_end")
    )
    length = F.lit(chunk_s).cast("long")
    at_border = (F.pmod("_first", length) < gap_s) | (F.pmod("_end", length) > chunk_s - gap_s)
    of_user = Window.partitionBy(user_col).orderBy("_chunk")
    linked = ends.where(at_border).withColumn("_goes_on", _near(F.lag("_end").over(of_user), F.col("_first"), gap_s))
    # A chunk that is one segment of a longer session opens none.
    opened = F.when(~F.col("_goes_on") | (F.col("_last") > F.col("_first")), F.col("_last"))
    earlier = of_user.rowsBetween(Window.unboundedPreceding, -1)
    return linked.withColumn("_opened", opened).select(
        user_col, "_chunk", "_first", "_last",
        F.when(F.col("_goes_on"), F.max("_opened").over(earlier)).alias("_since"),
        F.lead("_goes_on", 1, False).over(of_user).alias("_left_open"),
    ).where(F.col("_since").isNotNull() | F.col("_left_open"))
