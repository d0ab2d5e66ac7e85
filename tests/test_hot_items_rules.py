"""Ranking, counting and the report on the small hand-made log."""

import pytest
from pyspark.sql import functions as F

from clickrank.operators.counts import sliding_counts
from clickrank.plans.hot_items import hot_items, item_view_counts, rank_movement

from .conftest import events_from_lines

T = 1704067200
LOG = """
1,10,1,pv,1704067200
2,10,1,pv,1704067210
2,10,1,pv,1704067210
3,20,2,pv,1704067220
4,20,2,pv,1704067230
5,70,7,pv,1704067240
5,60,6,pv,1704067250
5,50,5,pv,1704067260
5,40,4,pv,1704067270
6,30,3,buy,1704067280
6,30,3,PV,1704067290
7,70,7,pv,1704067499
8,60,6,pv,1704067500
"""


@pytest.fixture(scope="module")
def log(spark):
    return events_from_lines(spark, LOG)


def _by_window(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.window_end_ms, r.item_rank)):
        out.setdefault(r.window_end_ms // 1000 - T, []).append((r.item_id, r.view_count))
    return out


def test_ranking_table(log):
    got = _by_window(hot_items(log).collect())
    assert got[300] == [(10, 3), (20, 2), (70, 2), (40, 1), (50, 1)]
    for end in range(600, 3601, 300):
        assert got[end] == [(10, 3), (20, 2), (60, 2), (70, 2), (40, 1)]
    assert got[3900] == [(60, 1)]
    assert len(got) == 13
    assert sum(len(v) for v in got.values()) == 61


def test_counts_sum_to_twelve_per_view(log):
    counts = item_view_counts(log)
    assert counts.count() == 73
    assert counts.agg(F.sum("view_count")).first()[0] == 132 == 12 * 11


def test_ranks_run_from_one_and_counts_never_rise(log):
    rows = hot_items(log).collect()
    by_w = {}
    for r in rows:
        by_w.setdefault(r.window_end_ms, []).append(r)
    for rs in by_w.values():
        rs.sort(key=lambda r: r.item_rank)
        assert [r.item_rank for r in rs] == list(range(1, len(rs) + 1))
        assert all(a.view_count >= b.view_count for a, b in zip(rs, rs[1:]))


def test_result_ignores_partitioning(log):
    a = sorted(hot_items(log).collect())
    b = sorted(hot_items(log.repartition(7)).collect())
    assert a == b


def test_rank_movement(log):
    rows = {(r.window_end_ms // 1000 - T, r.item_id): r for r in rank_movement(hot_items(log)).collect()}
    assert rows[(300, 10)].previous_rank is None
    assert rows[(600, 60)].previous_rank is None and rows[(600, 60)].rank_change is None
    assert rows[(600, 70)].previous_rank == 3 and rows[(600, 70)].rank_change == -1
    assert rows[(3900, 60)].previous_rank == 3 and rows[(3900, 60)].rank_change == 2


def test_tumbling_windows(log):
    counts = sliding_counts(log.where("behavior = 'pv'"), ["item_id"], 3600, 3600).collect()
    assert {(r.window_end_ms // 1000 - T, r.item_id): r.view_count for r in counts} == {
        (3600, 10): 3, (3600, 20): 2, (3600, 70): 2, (3600, 60): 2, (3600, 50): 1, (3600, 40): 1,
    }


def test_negative_and_odd_times_count(spark):
    log = events_from_lines(spark, "1,5,1,pv,-1\n1,6,1,pv,0\n1,7,1,pv,1710195253000")
    ends = {(r.item_id, r.window_end_ms) for r in item_view_counts(log).collect()}
    assert (5, 0) in ends and (5, 3300 * 1000) in ends
    assert (6, 300_000) in ends
    assert (7, (1710195253000 // 300 + 1) * 300_000) in ends
