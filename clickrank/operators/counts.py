"""Per-key counts over sliding event-time windows.

The batch plan counts each key per pane (a tumbling slice that tiles every
window), with partial aggregation before the shuffle, and only then sums over
the windows that hold the pane.  A hot key is thus combined map-side.

Pane counts are then placed by key alone, so window sums are made in the task
that holds the key's panes.  They are running totals in the order of windows:
only finished sums are expanded into one row per window, so nothing has to be
grouped or shuffled after that.  A key has at most one row per pane of the time
span, so even the hottest key brings a bounded number of rows to its task.  The
placement uses the session's shuffle partition count explicitly: pane counts
are small next to the rows they expand into, and sizing the tasks by the pane
bytes, as adaptive coalescing would, leaves too few tasks for the expanded work.

Counts that are to be ranked within small groups can be placed by group and
block of windows instead (``ranked_by``).  A group's windows are then complete
in one task, and the expanded rows, many times more than the pane counts, are
ranked where they arise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.windows import (
    DEFAULT_SIZE_S,
    DEFAULT_SLIDE_S,
    check_window,
    floor_div,
    pane_index,
    pane_length,
    window_end_ms,
    window_range_of_pane,
    window_starts_of_pane,
)


def spread(df: DataFrame, *keys: str, times: int = 1) -> DataFrame:
    """Place rows by ``keys`` in as many tasks as the session has shuffle partitions, or ``times`` as many.

    Grouping almost unique rows before they are shuffled holds a whole input
    split in memory, and adaptive coalescing fills tasks by compressed size;
    placed like this, a task groups its share of the rows only.
    """
    return df.repartition(times * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def pane_counts(
    rows: DataFrame,
    keys: list[str],
    pane_s: int,
    ts_col: str = "ts_s",
    aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Count rows per (pane, keys); ``aggs`` adds further pane-level aggregates."""
    extra = [c.alias(n) for n, c in (aggs or {}).items()]
    return rows.groupBy(pane_index(F.col(ts_col), pane_s).alias("pane"), *keys).agg(
        F.count(F.lit(1)).alias("n"), *extra
    )


def expand_panes_to_windows(
    panes: DataFrame, size_s: int, slide_s: int, pane_s: int
) -> DataFrame:
    """One row per (window, pane row): adds ``window_end_ms``, drops ``pane``."""
    k = F.explode(window_starts_of_pane(F.col("pane"), pane_s, size_s, slide_s)).alias("k")
    cols = [c for c in panes.columns if c != "pane"]
    return panes.select(k, *cols).select(
        window_end_ms(F.col("k"), size_s, slide_s).alias("window_end_ms"), *cols
    )


def sliding_counts(
    rows: DataFrame,
    keys: list[str],
    size_s: int = DEFAULT_SIZE_S,
    slide_s: int = DEFAULT_SLIDE_S,
    ts_col: str = "ts_s",
    count_col: str = "view_count",
    ranked_by: list[str] | None = None,
) -> DataFrame:
    """Rows per (window_end_ms, keys) over sliding windows, by pane pre-aggregation.

    For ``ranked_by``, see :func:`sum_panes_of_keys`.
    """
    check_window(size_s, slide_s)
    panes = pane_counts(rows, keys, pane_length(size_s, slide_s), ts_col)
    return sum_panes(panes, keys, size_s, slide_s, count_col, ranked_by)


def sum_panes(
    panes: DataFrame,
    keys: list[str],
    size_s: int = DEFAULT_SIZE_S,
    slide_s: int = DEFAULT_SLIDE_S,
    count_col: str = "view_count",
    ranked_by: list[str] | None = None,
) -> DataFrame:
    """Counts per (window_end_ms, keys) from counts ``n`` per (pane, keys)."""
    if keys:
        return sum_panes_of_keys(panes, keys, {count_col: "n"}, size_s, slide_s, ranked_by)
    windows = expand_panes_to_windows(panes, size_s, slide_s, pane_length(size_s, slide_s))
    return windows.groupBy("window_end_ms").agg(F.sum("n").cast("long").alias(count_col))


def sum_panes_of_keys(
    panes: DataFrame,
    keys: list[str],
    sums: dict[str, str],
    size_s: int = DEFAULT_SIZE_S,
    slide_s: int = DEFAULT_SLIDE_S,
    ranked_by: list[str] | None = None,
) -> DataFrame:
    """Sums per (window_end_ms, keys) of columns per (pane, keys); ``sums`` maps new names to columns.

    The first column must be positive.  A pane's values join the sums at the
    first window that holds the pane and leave them after the last, so running
    totals of these changes give each run of windows with equal sums, and only
    finished sums are expanded into windows.

    With ``ranked_by``, some of the keys, rows are placed by these and by the
    ``block`` of windows, a column added to the result: grouping by ``block``,
    window and these keys then needs no shuffle.  A block has twice as many
    windows as hold one moment: in longer ones fewer panes reach two blocks, in
    shorter ones more tasks share the rows of a hot group.
    """
    first, last = window_range_of_pane(F.col("pane"), pane_length(size_s, slide_s), size_s, slide_s)
    placed_by, times = keys, 1
    if ranked_by is not None:
        length = 2 * -(-size_s // slide_s)
        panes = panes.select("*", F.explode(F.sequence(floor_div(first, length), floor_div(last, length))).alias("block"))
        start = F.col("block") * F.lit(length)
        first, last = F.greatest(first, start), F.least(last, start + F.lit(length - 1))
        keys, placed_by = ["block", *keys], ["block", *ranked_by]
        times = 2  # a task also sorts its expanded rows for the ranking
    joins = F.struct(first.alias("k"), *[F.col(c).cast("long").alias(name) for name, c in sums.items()])
    leaves = F.struct((last + 1).alias("k"), *[(-F.col(c).cast("long")).alias(name) for name, c in sums.items()])
    changes = spread(panes, *placed_by, times=times).select(*keys, F.inline(F.array(joins, leaves)))
    key = Window.partitionBy(*keys).orderBy("k")
    # Changes at the same window share one total, and the last of them starts the run.
    runs = changes.select(*keys, "k", F.lead("k").over(key).alias("next"), *[F.sum(name).over(key).alias(name) for name in sums])
    runs = runs.where((F.col("next") > F.col("k")) & (F.col(next(iter(sums))) > 0))
    windows = runs.select(F.explode(F.sequence("k", F.col("next") - 1)).alias("window"), *keys, *sums)
    return windows.select(window_end_ms(F.col("window"), size_s, slide_s).alias("window_end_ms"), *keys, *sums)


def sliding_distinct_counts(
    rows: DataFrame,
    keys: list[str],
    distinct_col: str,
    size_s: int = DEFAULT_SIZE_S,
    slide_s: int = DEFAULT_SLIDE_S,
    ts_col: str = "ts_s",
    count_col: str = "distinct_count",
) -> DataFrame:
    """Distinct ``distinct_col`` values per (window_end_ms, keys).

    Values are reduced to one row per pane first.  A value's pane then counts
    only for the windows that its previous pane did not reach, so no window
    sees a value twice: values need not be told apart again, and runs of windows
    are summed up before they are expanded.
    """
    check_window(size_s, slide_s)
    g = pane_length(size_s, slide_s)
    panes = rows.select(pane_index(F.col(ts_col), g).alias("pane"), *keys, distinct_col).distinct()
    before = F.lag("pane").over(Window.partitionBy(*keys, distinct_col).orderBy("pane"))
    first, last = window_range_of_pane(F.col("pane"), g, size_s, slide_s)
    _, reached = window_range_of_pane(before, g, size_s, slide_s)
    runs = panes.select(*keys, distinct_col, F.greatest(first, reached + 1).alias("first"), last.alias("last")).where("first <= last")
    runs = runs.groupBy(*keys, "first", "last").agg(F.count(distinct_col).alias("n"))
    if keys:  # as in sum_panes
        runs = runs.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    windows = runs.select(*keys, "n", F.explode(F.sequence("first", "last")).alias("k"))
    return windows.groupBy(window_end_ms(F.col("k"), size_s, slide_s).alias("window_end_ms"), *keys).agg(F.sum("n").alias(count_col))
