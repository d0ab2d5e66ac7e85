"""Batch and streaming jobs on odd event times, empty tables, ties at the limits and several micro-batches."""

import time

import pytest
from pyspark.sql import functions as F

from clickrank.operators import ingest as ing
from clickrank.operators.sessions import assign_sessions
from clickrank.plans.hot_items import hot_items, item_view_counts
from clickrank.plans.ingest import ingest_lines, run_behavior_log_store
from clickrank.plans.profiles import run_item_catalog, sessions_summary
from clickrank.sources.tables import new_run_dir, table_path
from clickrank.sources.topic import RECORD_SCHEMA, TopicSource
from clickrank.streaming import hot_items as S
from clickrank.streaming import jobs

from .conftest import EVENT_DDL

T = 1704067200


def land(spark, folder, lines, at=0):
    """Add log lines to a folder of topic records, as one file."""
    rows = [("hotitems", 0, at + i, None, 0, None, line.encode()) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.lit(T + at))).repartition(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_places_times_of_any_unit_like_the_batch_job(spark):
    folder = new_run_dir(spark, "topic")
    land(spark, folder, [f"1,{i},1,pv,{t}" for i, t in enumerate([T, T * 1000, T * 1_000_000, -5, -T, 0])])
    source = TopicSource(path=folder)
    expected = hot_items(ing.parse_records(source.read(spark)))
    assert expected.count() == 6 * 12
    assert rows(jobs.hot_items_stream_job(spark, source).result()) == rows(expected)


def test_stream_sets_aside_times_beyond_timestamps(spark):
    folder = new_run_dir(spark, "topic")
    land(spark, folder, [f"1,1,1,pv,{T}", "1,2,1,pv,9000000000000000000", "no line"])
    run = jobs.hot_items_stream_job(spark, TopicSource(path=folder))
    assert run.result().select("item_id").distinct().collect() == [(1,)]
    assert spark.read.parquet(f"{run.dir}/quarantine").count() == 2


def test_item_buckets_do_not_change_the_ranking(spark):
    counts = spark.range(500).select(
        F.lit("w").alias("window"), F.col("id").alias("item_id"), (F.col("id") % 7).alias("view_count")
    )
    few, many = (S.top_arrays(counts, 5, b).first().top for b in ((1,), (256, 16, 4)))
    assert few == many and [e.item_id for e in few] == [6, 13, 20, 27, 34]


def test_tasks_shuffle_only_their_top_items_of_a_window(spark):
    counts = spark.range(0, 20_000, numPartitions=4).select(
        (F.col("id") % 2).alias("window"), (10_000 - F.col("id")).alias("item_id"), (F.col("id") % 50).alias("view_count")
    )
    tops = S.top_arrays(counts, 5)
    plan = tops._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "partial_collect_top_k" in plan
    got = {r.window: [(-e.neg_count, e.item_id) for e in r.top] for r in tops.collect()}
    assert got == {w: [(48 + w, 50 * i - 9_998 - w) for i in range(5)] for w in (0, 1)}


def test_session_gap_matches_the_batch_job(spark):
    folder = new_run_dir(spark, "topic")
    land(spark, folder, [f"{user},1,1,pv,{T + s}" for user, gap in ((1, 1799), (2, 1800), (3, 1801)) for s in (0, gap)])
    source = TopicSource(path=folder)
    got = jobs.user_sessions_stream_job(spark, source).result()
    expected = sessions_summary(assign_sessions(ing.parse_records(source.read(spark)).select("user_id", "item_id", "behavior", "ts_s")))
    assert rows(got) == rows(expected.select(*got.columns)) and got.count() == 5


def test_sessions_join_over_several_batches_when_late_events_bridge_them(spark):
    folder = new_run_dir(spark, "topic")
    batches = [
        [(1, i, T + 10 * i) for i in range(40)] + [(2, 1, T)],
        [(1, i, T + 3000 + i) for i in range(30, 60)] + [(2, 1, T + 1799), (2, 2, T + 3599)],
        [(1, 99, T + 2000), (1, 3, T + 2000), (1, 5, T + 30_000)],  # joins both sessions of user 1
    ]
    for k, batch in enumerate(batches):
        land(spark, folder, [f"{u},{i},1,pv,{t}" for u, i, t in batch], at=100 * k)
    source = TopicSource(path=folder)
    got = jobs.user_sessions_stream_job(spark, source, delay_s=40_000, max_files_per_trigger=1).result()
    expected = sessions_summary(assign_sessions(ing.parse_records(source.read(spark)).select("user_id", "item_id", "behavior", "ts_s")))
    assert rows(got) == rows(expected.select(*got.columns))
    assert (1, T, T + 3059, 72, 72, 61) in rows(got)


def test_live_counts_are_right_after_every_batch_and_rejects_are_set_aside_once(spark):
    folder = new_run_dir(spark, "topic")
    for k in range(3):
        land(spark, folder, [f"1,{k % 2},1,pv,{T + k}", f"1,7,1,pv,{T + k + 86400}", f"broken {k}"], at=10 * k)
    source = TopicSource(path=folder)
    run = jobs.item_view_counts_live_job(spark, source, delay_s=90000, max_files_per_trigger=1)
    expected = item_view_counts(ing.parse_records(source.read(spark)))
    assert rows(run.result()) == rows(expected.select(*run.result().columns))
    assert spark.read.parquet(f"{run.dir}/quarantine").count() == 3


def test_late_pairs_count_views_and_not_other_events(spark):
    run = new_run_dir(spark, "late")
    late = [(1, 9, 1, "pv", T + 10)] * 3 + [(1, 9, 1, "buy", T + 10)]
    for batch in ([(1, 1, 1, "pv", T + 3601)], [(1, 1, 1, "pv", T + 3602)], late, [(1, 0, 1, "buy", T + 9000)]):
        spark.createDataFrame(batch, EVENT_DDL).repartition(1).write.mode("append").parquet(f"{run}/files")
        time.sleep(0.05)
    assert jobs.window_counts_of_event_files(spark, f"{run}/files", run)[1] == 36


def test_ingest_of_no_lines_gives_no_events(spark):
    lines = spark.createDataFrame([], jobs.LINES_SCHEMA)
    folder = new_run_dir(spark, "empty")
    assert ingest_lines(spark, lines, f"{folder}/out").count() == 0
    lines.write.parquet(table_path(folder, "behavior_lines"))
    assert run_behavior_log_store(spark, folder).count() == 0


def test_catalog_picks_the_smallest_category_of_a_tie(spark):
    folder = new_run_dir(spark, "catalog")
    spark.createDataFrame([(1, 1, -(2**31), "pv", T), (1, 1, 5, "pv", T)], EVENT_DDL).write.parquet(table_path(folder, "behavior_log"))
    assert run_item_catalog(spark, folder).first().category_id == -(2**31)


@pytest.mark.parametrize("times", [(-(2**62) - 5, 2**62 + 5)])
def test_sessions_far_apart(spark, times):
    events = spark.createDataFrame([(1, 1, 1, "pv", t) for t in times], EVENT_DDL)
    assert {r.session_start_s for r in assign_sessions(events).collect()} == set(times)
