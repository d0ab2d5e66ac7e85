"""Streaming hot items: counts per sliding window, ranked once each window closes.

Streams reject ``row_number``, so the top N is found by chained aggregations
that each emit once, when the watermark passes the window's end (append
mode):

1. count views per (window, item);
2. per window, keep the top N as a sorted array.

Each task cuts its counts to its own top N of a window before they are shuffled
for step 2, so that neither this shuffle nor a row of its state grows with a
window's catalogue.

Every behaviour moves the watermark: rows are not filtered before the
watermark (the optimizer would push such a filter below it).  Instead,
non-views group under a null item with a zero count and are dropped after
the count.  Records that exist only to close windows at the end of a finite
input carry ``is_real = false`` and are counted nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from clickrank.functions.behavior import PAGE_VIEW, matches
from clickrank.operators import ingest as ing
from clickrank.streaming.runner import is_real

# Numbers of item groups to rank before all items of a window are ranked
# together.  None are needed unless a window's top items from very many tasks
# should be merged in several steps; each costs one more stateful operator.
DEFAULT_BUCKETS = ()

# Stream event time runs on a scale of one millisecond per second, so that
# times sent in milliseconds or microseconds by mistake still have a place in
# the range of timestamps.  It is shifted by a whole number of days: a stream's
# watermark starts at the epoch, and without the shift windows that end before
# 1970 would count as late from the first batch.
TIME_SHIFT_S = 86_400 * 40_000_000_000
# Event times a stream can place; records with others go to the quarantine.
MIN_STREAM_TS_S = -TIME_SHIFT_S + 86_400 * 366
MAX_STREAM_TS_S = 5_700_000_000_000_000


def _interval(seconds: int) -> str:
    return f"{int(seconds)} milliseconds"


def placeable(ts: Column) -> Column:
    """Whether a stream can place an event time."""
    return F.coalesce((ts >= F.lit(MIN_STREAM_TS_S)) & (ts < F.lit(MAX_STREAM_TS_S)), F.lit(False))


def usable_events(records: DataFrame) -> DataFrame:
    """Events of topic records that are valid and whose time a stream can place, with the raw value."""
    return ing.tag_records(records).where(F.col("is_valid") & placeable(F.col("ts_s"))).select("value", *ing.EVENT_COLUMNS)


def stream_events(records: DataFrame, delay_s: int = 0) -> DataFrame:
    """Valid topic records as events with ``event_time``, ``is_real`` and a watermark."""
    tagged = ing.tag_records(is_real(records))
    events = tagged.where("is_valid").select(
        "topic", "partition", "offset", "timestamp", "value", *ing.EVENT_COLUMNS, "is_real"
    )
    return with_event_time(events, delay_s)


def with_event_time(events: DataFrame, delay_s: int = 0) -> DataFrame:
    """Add ``event_time`` and the watermark; events that a stream cannot place are left to the quarantine."""
    ts = F.col("ts_s")
    return (
        events.where(placeable(ts) | ~F.col("is_real"))
        .withColumn("event_time", F.timestamp_millis(ts + F.lit(TIME_SHIFT_S)))
        .withWatermark("event_time", _interval(delay_s))
    )


def end_ms(window: str = "window") -> Column:
    """Epoch milliseconds of a window's end, undoing the scale and shift of event time."""
    return (F.unix_millis(F.col(f"{window}.end")) - F.lit(TIME_SHIFT_S)) * F.lit(1000)


def _counting(events: DataFrame, behavior: str) -> Column:
    return F.coalesce(matches(F.col("behavior"), behavior) & F.col("is_real"), F.lit(False))


def window_counts(
    events: DataFrame,
    behavior: str = PAGE_VIEW,
    size_s: int = 3600,
    slide_s: int = 300,
    key: str = "item_id",
) -> DataFrame:
    """(window, key, view_count) for views, emitted when each window closes."""
    counting = _counting(events, behavior)
    w = F.window("event_time", _interval(size_s), _interval(slide_s))
    counts = events.groupBy(w.alias("window"), F.when(counting, F.col(key)).alias(key)).agg(
        F.count_if(counting).alias("view_count")
    )
    return counts.where(F.col("view_count") > 0)


def top_arrays(counts: DataFrame, n: int = 5, buckets: tuple[int, ...] = DEFAULT_BUCKETS) -> DataFrame:
    """(window, top) with ``top`` the window's first n of (-view_count, item_id), sorted.

    Each number of ``buckets`` must divide the one before it.  ``collect_top_k``
    holds n items at most, also while a task combines its own rows.
    """
    pair = F.struct((-F.col("view_count")).alias("neg_count"), F.col("item_id").alias("item_id"))
    best = InternalFunction.collect_top_k(F.col("pair"), n, True).alias("top")
    pairs = counts.select("window", pair.alias("pair"), F.xxhash64("item_id").alias("bucket"))
    for number in buckets:
        tops = pairs.groupBy("window", F.pmod("bucket", F.lit(number)).alias("bucket")).agg(best)
        pairs = tops.select("window", F.explode("top").alias("pair"), "bucket")
    return pairs.groupBy("window").agg(best)


def explode_ranked(tops: DataFrame) -> DataFrame:
    """window_end_ms, item_rank, item_id, view_count from the sorted arrays."""
    return tops.select(
        end_ms().alias("window_end_ms"),
        F.posexplode("top").alias("pos", "e"),
    ).select(
        "window_end_ms",
        (F.col("pos") + 1).cast("int").alias("item_rank"),
        F.col("e.item_id").alias("item_id"),
        (-F.col("e.neg_count")).cast("long").alias("view_count"),
    )


def hot_items_stream(
    events: DataFrame, behavior: str = PAGE_VIEW, size_s: int = 3600, slide_s: int = 300,
    n: int = 5, buckets: tuple[int, ...] = DEFAULT_BUCKETS,
) -> DataFrame:
    """Top n items per sliding window, each window appended once when it closes."""
    return explode_ranked(top_arrays(window_counts(events, behavior, size_s, slide_s), n, buckets))
