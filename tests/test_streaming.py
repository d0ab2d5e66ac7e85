"""Streaming jobs: watermark behaviour on tiny replays, and stream = batch on one micro-batch."""

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from clickrank.operators import ingest as ing
from clickrank.plans.hot_items import hot_items, item_view_counts
from clickrank.plans.ingest import topic_source
from clickrank.operators.sessions import assign_sessions
from clickrank.plans.profiles import sessions_summary
from clickrank.streaming import jobs

from .conftest import EVENT_DDL

T = 1704067200
FLUSH = 9000


def _replay(spark, batches):
    """Write each batch as one file, in order, and count views per window as a stream."""
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in batches:
        df = spark.createDataFrame(
            [(u, item, 1, b, T + s) for u, (b, item, s) in enumerate(rows)], EVENT_DDL
        )
        df.coalesce(1).write.mode("append").parquet(f"{run}/files")
        time.sleep(0.05)
    counts, dropped = jobs.window_counts_of_event_files(spark, f"{run}/files", run)
    got = {}
    for r in counts.collect():
        got.setdefault(r.item_id, set()).add(r.window_end_ms // 1000 - T)
    return got, dropped


FLUSH_ROW = ("buy", 0, FLUSH)


@pytest.mark.parametrize(
    "batches,expected,dropped",
    [
        ([[("pv", 1, 0), ("pv", 2, 299)]], {}, 0),
        ([[("pv", 1, 0), ("pv", 2, 300)]], {1: {300}}, 0),
        ([[("pv", 1, 0), ("buy", 2, 601)]], {1: {300, 600}}, 0),
        ([[("pv", 1, 901), ("pv", 9, 10)], [FLUSH_ROW]], {9: set(range(300, 3601, 300))}, 0),
        ([[("pv", 1, 901)], [("pv", 9, 10)], [FLUSH_ROW]], {9: set(range(300, 3601, 300))}, 0),
        ([[("pv", 1, 901)], [("pv", 1, 902)], [("pv", 9, 10)], [FLUSH_ROW]], {9: set(range(1200, 3601, 300))}, 3),
        ([[("pv", 1, 3601)], [("pv", 1, 3602)], [("pv", 9, 10)], [FLUSH_ROW]], {}, 12),
    ],
    ids=["nothing-closes", "boundary", "non-view-moves-time", "disorder-in-batch", "one-batch-late", "partly-late", "wholly-late"],
)
def test_watermark_cases(spark, batches, expected, dropped):
    got, n_dropped = _replay(spark, batches)
    if 9 in expected:
        assert got.get(9, set()) == expected[9]
    elif expected:
        assert got == expected
    else:
        assert got.get(9, set()) == set() and (len(batches) > 1 or got == {})
    assert n_dropped == dropped


@pytest.fixture(scope="module")
def topic_events(spark, sf01):
    return ing.parse_records(topic_source(sf01).read(spark)).cache()


def _same(a, b):
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    assert sorted(a.collect()) == sorted(b.select(*cols).collect())


def test_hot_items_stream_equals_batch(spark, sf01, topic_events):
    _same(jobs.run_hot_items_stream(spark, sf01), hot_items(topic_events))


def test_sql_stream_equals_batch(spark, sf01, topic_events):
    _same(jobs.run_hot_items_sql_stream(spark, sf01), hot_items(topic_events))


def test_closed_stream_keeps_only_closed_windows(spark, sf01, topic_events):
    got = jobs.run_hot_items_stream_closed(spark, sf01)
    w_ms = topic_events.agg(F.max("ts_s")).first()[0] * 1000
    expected = hot_items(topic_events).where(F.col("window_end_ms") <= w_ms)
    _same(got, expected)


def test_counts_stream_and_live_equal_batch(spark, sf01, topic_events):
    expected = item_view_counts(topic_events).select("window_end_ms", "item_id", "view_count")
    _same(jobs.run_item_view_counts_stream(spark, sf01), expected)
    _same(jobs.run_item_view_counts_live(spark, sf01).select(*expected.columns), expected)


def test_unique_visitors_stream_equals_batch(spark, sf01, topic_events):
    from clickrank.operators.counts import sliding_distinct_counts

    views = topic_events.where("behavior = 'pv'")
    expected = sliding_distinct_counts(views, [], "user_id", count_col="visitor_count")
    _same(jobs.run_window_unique_visitors_stream(spark, sf01), expected.select("window_end_ms", "visitor_count"))


def test_dedup_streams_count_each_value_once(spark, sf01):
    records = topic_source(sf01).read(spark)
    unique_valid = ing.tag_records(records).where("is_valid").dropDuplicates(["value"])
    _same(jobs.run_hot_items_dedup_stream(spark, sf01), hot_items(unique_valid.select(*ing.EVENT_COLUMNS)))
    got = jobs.run_topic_retry_dedup_stream(spark, sf01)
    assert got.count() == unique_valid.count()
    _same(got.select(*ing.EVENT_COLUMNS), unique_valid.select(*ing.EVENT_COLUMNS))


def test_sessions_stream_equals_batch(spark, sf01, topic_events):
    expected = sessions_summary(assign_sessions(topic_events.select("user_id", "item_id", "behavior", "ts_s")))
    got = jobs.run_user_sessions_stream(spark, sf01)
    _same(got, expected.select(*got.columns))


def test_table_stream_and_archive_hold_every_record_once(spark, sf01, topic_events):
    _same(jobs.run_topic_to_table_stream(spark, sf01), topic_events)
    archive = jobs.run_topic_raw_archive(spark, sf01)
    records = topic_source(sf01).read(spark)
    _same(archive.drop("send_hour"), records.select("topic", "partition", "offset", "timestamp", "key", "value"))
    bad_hours = archive.where(F.col("send_hour") != F.date_trunc("hour", "timestamp")).count()
    assert bad_hours == 0
