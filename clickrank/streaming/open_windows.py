"""Sliding windows of a stream, counted per pane and summed up once, when they close.

A view lies in many sliding windows but in one pane (see
:mod:`clickrank.functions.windows`), so what a stream keeps between
micro-batches is a table of counts per (pane, key).  Each batch adds its events
to the panes that belong to an open window and writes them as the next table;
tables take turns in two folders, and a batch that is run again reads the same
one as before.

Event time is the largest time of any event, views or not, less a delay.
Windows whose end it has passed close with the batch that follows, whose events
still count in them, or when the available input is done.  A later event counts
only in those of its windows that are open.  What a closing yields is stored
under the event time that caused it, so repeating it replaces the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.behavior import PAGE_VIEW, is_match
from clickrank.functions.windows import (
    DEFAULT_SIZE_S,
    DEFAULT_SLIDE_S,
    check_window,
    floor_div,
    pane_index,
    pane_length,
    window_end_ms,
    window_range_of_pane,
)
from clickrank.operators.counts import sliding_distinct_counts, sum_panes, sum_panes_of_keys
from clickrank.streaming.runner import END_OF_INPUT_S

_PANES = "pane bigint, key bigint, n bigint, ts_s bigint, changed boolean"
_TIMES = "batch bigint, seen_s bigint, closed_s bigint"


class EventClock:
    """Per micro-batch, the largest event time seen and the time up to which results were closed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, f"{folder}/times"
        spark.createDataFrame([], _TIMES).write.mode("ignore").parquet(f"{self.folder}/start")

    def at(self, batch_id: int) -> tuple[int | None, int | None]:
        return tuple(self._all().where(F.col("batch") == batch_id).agg(F.max("seen_s"), F.max("closed_s")).first())

    def newest(self) -> int:
        """Number of the newest batch; -1 before the first."""
        return self._all().agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]

    def write(self, name: str, batch_id: int, seen: int | None, closed: int | None) -> None:
        row = self.spark.createDataFrame([(batch_id, seen, closed)], _TIMES)
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{name}")

    def _all(self) -> DataFrame:
        return self.spark.read.schema(_TIMES).option("recursiveFileLookup", "true").parquet(self.folder)


class OpenWindows:
    """The open windows of one stream, kept in ``folder``.

    ``totals`` makes rows with a ``window_end_ms`` from counts ``n`` per
    (pane, key); ``emit`` gets those of the windows that close, and the event
    time they closed at, which names them.
    """

    def __init__(self, spark: SparkSession, folder: str, emit: Callable[[DataFrame, int], None], delay_s: int = 0,
                 key: str = "item_id", behavior: str = PAGE_VIEW, size_s: int = DEFAULT_SIZE_S,
                 slide_s: int = DEFAULT_SLIDE_S, totals: Callable[[OpenWindows, DataFrame], DataFrame] | None = None):
        check_window(size_s, slide_s)
        self.spark, self.folder, self.emit, self.delay_s = spark, folder, emit, int(delay_s)
        self.key, self.behavior, self.size_s, self.slide_s = key, behavior, size_s, slide_s
        self.pane_s = pane_length(size_s, slide_s)
        self.totals = totals or OpenWindows.counts
        self.clock = EventClock(spark, folder)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Count a micro-batch of events, then close the windows whose end earlier batches had passed."""
        seen, closed = self.clock.at(batch_id - 1)
        counting = is_match(F.col("behavior"), self.behavior)
        new = events.select(
            pane_index(F.col("ts_s"), self.pane_s).alias("pane"), F.when(counting, F.col(self.key)).alias("key"),
            counting.cast("long").alias("n"), "ts_s", F.lit(True).alias("changed"),
        )
        # The pane of the largest event time is always open, so this time is never lost.
        both = new.unionByName(self._open(batch_id - 1, closed).withColumn("changed", F.lit(False)))
        panes = both.groupBy("pane", "key").agg(
            F.sum("n").alias("n"), F.max("ts_s").alias("ts_s"), F.bool_or("changed").alias("changed")
        )
        panes.write.mode("overwrite").parquet(self._slot(batch_id))
        now = self._panes(batch_id).agg(F.max("ts_s")).first()[0]
        until = closed if seen is None else seen - self.delay_s
        self._close(batch_id, closed, until)
        self.clock.write(str(batch_id % 2), batch_id, now, until)

    def finish(self, end: bool = False) -> None:
        """Close the windows that event time has passed; with ``end``, all of them, for no more events will come."""
        batch_id = self.clock.newest()
        seen, closed = self.clock.at(batch_id)
        until = END_OF_INPUT_S if end else closed if seen is None else seen - self.delay_s
        self._close(batch_id, closed, until)
        self.clock.write("finished", batch_id, seen, until)

    def still_open(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Events of times that, after a batch, lie in an open window."""
        _, closed = self.clock.at(batch_id)
        return events if closed is None else events.where(self._reaches(pane_index(F.col("ts_s"), self.pane_s), closed))

    def changed_counts(self, batch_id: int) -> DataFrame:
        """Counts, so far, of the open windows and keys that a batch added to."""
        _, closed = self.clock.at(batch_id - 1)
        panes = self._open(batch_id, closed).where("n > 0").withColumnRenamed("key", self.key)
        panes = panes.withColumn("changed", F.col("changed").cast("int"))
        counts = sum_panes_of_keys(panes, [self.key], {"view_count": "n", "changed": "changed"}, self.size_s, self.slide_s)
        return self._after(counts.where("changed > 0").drop("changed"), closed)

    def counts(self, panes: DataFrame) -> DataFrame:
        """window_end_ms, key and view_count."""
        return sum_panes(panes.withColumnRenamed("key", self.key), [self.key], self.size_s, self.slide_s)

    def distinct_keys(self, panes: DataFrame) -> DataFrame:
        """window_end_ms and the number of different keys, as ``visitor_count``."""
        at = panes.select("key", (F.col("pane") * F.lit(self.pane_s)).alias("ts_s"))
        return sliding_distinct_counts(at, [], "key", self.size_s, self.slide_s, count_col="visitor_count")

    def _close(self, batch_id: int, after: int | None, until: int | None) -> None:
        if until is not None and (after is None or until > after):
            closing = self._after(self.totals(self, self._open(batch_id, after).where("n > 0")), after)
            self.emit(closing.where(F.col("window_end_ms") <= F.lit(until * 1000)), until)

    @staticmethod
    def _after(windows: DataFrame, closed: int | None) -> DataFrame:
        return windows if closed is None else windows.where(F.col("window_end_ms") > F.lit(closed * 1000))

    def _open(self, batch_id: int, closed: int | None) -> DataFrame:
        """Panes, as of a batch, that lie in a window which ends after ``closed``."""
        panes = self._panes(batch_id)
        return panes if closed is None else panes.where(self._reaches(F.col("pane"), closed))

    def _reaches(self, pane: Column, closed: int) -> Column:
        _, last = window_range_of_pane(pane, self.pane_s, self.size_s, self.slide_s)
        return window_end_ms(last, self.size_s, self.slide_s) > F.lit(closed * 1000)

    def _slot(self, batch_id: int) -> str:
        return f"{self.folder}/panes/{batch_id % 2}"

    def _panes(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return self.spark.createDataFrame([], _PANES)
        return self.spark.read.schema(_PANES).parquet(self._slot(batch_id))


def closed_pairs(events: DataFrame, closed_s: int, behavior: str = PAGE_VIEW, size_s: int = DEFAULT_SIZE_S,
                 slide_s: int = DEFAULT_SLIDE_S) -> int:
    """Number of (view, window) pairs of ``events`` whose window ends at ``closed_s`` or before."""
    g = pane_length(size_s, slide_s)
    first, last = window_range_of_pane(pane_index(F.col("ts_s"), g), g, size_s, slide_s)
    last = F.least(last, floor_div(F.lit(closed_s - size_s), slide_s))
    views = events.where(is_match(F.col("behavior"), behavior))
    return views.agg(F.coalesce(F.sum(F.greatest(last - first + 1, F.lit(0))), F.lit(0))).first()[0]
