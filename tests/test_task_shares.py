"""Grouping almost unique rows is spread over all tasks that the session asks for."""

import pytest

from clickrank.operators.counts import sliding_counts, sum_panes
from clickrank.operators.sessions import assign_sessions
from clickrank.plans.hot_items import run_hot_items_lenient, run_hot_items_per_category
from clickrank.plans.profiles import run_duplicate_events, run_view_bursts, sessions_summary


def tasks(df) -> int:
    return df.rdd.getNumPartitions()


def wanted(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repeated_rows(spark, sf001):
    assert tasks(run_duplicate_events(spark, sf001)) == wanted(spark)


def test_bursts_of_views(spark, sf001):
    assert tasks(run_view_bursts(spark, sf001)) == wanted(spark)


def test_rows_of_sessions(spark):
    rows = spark.createDataFrame([(u, 100 * t) for u in range(20) for t in range(10)], "user_id long, ts_s long")
    assert tasks(assign_sessions(rows)) == wanted(spark)


def test_sessions_are_summed_up_where_their_rows_were_placed(spark):
    rows = spark.createDataFrame([(1, 5, "pv", 100)], "user_id long, item_id long, behavior string, ts_s long")
    summary = sessions_summary(assign_sessions(rows))._jdf.queryExecution().executedPlan().toString()
    after_sessions_are_known = summary.split("Join")[0]
    assert "Window" in after_sessions_are_known and "Exchange" not in after_sessions_are_known


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_window_sums_are_not_grouped_once_expanded(spark):
    panes = spark.createDataFrame([(0, 1, 2), (1, 1, 3), (13, 1, 4), (5, None, 1)], "pane long, item_id long, n long")
    counts = sum_panes(panes, ["item_id"])
    assert "Aggregate" not in plan(counts)
    expected = {}
    for pane, item, n in [(0, 1, 2), (1, 1, 3), (13, 1, 4), (5, None, 1)]:
        for i in range(1, 13):
            end = (pane + i) * 300_000
            expected[end, item] = expected.get((end, item), 0) + n
    got = [tuple(r) for r in counts.collect()]
    assert len(got) == len(expected)
    assert {(end, item): n for end, item, n in got} == expected


def test_spellings_of_views_are_grouped_after_they_are_placed(spark, sf001):
    lenient = plan(run_hot_items_lenient(spark, sf001))
    assert "RepartitionByExpression [pane" in lenient.split("Aggregate [pane")[-1]
    assert "Join" not in lenient


def test_items_of_a_category_are_ranked_where_their_windows_are_expanded(spark, sf001):
    ranked = run_hot_items_per_category(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    after_counts_are_placed = ranked.split("Exchange")[0]
    assert "WindowGroupLimit" in after_counts_are_placed and "Generate explode(sequence" in after_counts_are_placed


@pytest.mark.parametrize("size_s, slide_s", [(3600, 300), (100, 30), (60, 60), (7, 5)])
def test_counts_placed_for_ranking_are_the_same(spark, size_s, slide_s):
    """Made-up views with repeats, times before 1970 and missing categories and items."""
    views = spark.createDataFrame(
        [(i % 3 or None, i % 5 or None, i * i % 1009 * 10 - 4000) for i in range(600)] * 2, "category_id int, item_id long, ts_s long"
    )
    keys = ["category_id", "item_id"]
    plain = sliding_counts(views, keys, size_s, slide_s)
    placed = sliding_counts(views, keys, size_s, slide_s, ranked_by=["category_id"])
    windows = placed.select("window_end_ms", "block").distinct()
    assert windows.count() == windows.select("window_end_ms").distinct().count()
    got, expected = ([tuple(r) for r in df.select(plain.columns).collect()] for df in (placed, plain))
    assert len(got) == len(set(got)) and set(got) == set(expected)
