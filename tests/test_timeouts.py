"""Timed-out starts and hourly traffic, checked against plain-Python recomputation."""

import random
from collections import Counter, defaultdict

import pytest

from clickrank.operators.timeouts import timed_out_starts
from clickrank.plans.traffic import hourly_traffic

ORDER_DDL = "order_id string, event_type string, ts_s bigint"


def py_timeouts(rows, limit):
    pays = defaultdict(list)
    for k, e, t in rows:
        if k is not None and t is not None and e == "pay":
            pays[k].append(t)
    out = []
    for k, e, t in rows:
        if k is None or t is None or e != "create":
            continue
        if not any(t <= p <= t + limit for p in pays[k]):
            out.append((k, t, t + limit))
    return sorted(out)


def got(df):
    return sorted(tuple(r) for r in df.collect())


def test_edges_of_the_limit(spark):
    rows = [
        ("a", "create", 100), ("a", "pay", 110),  # paid in time
        ("b", "create", 100), ("b", "pay", 200),  # paid exactly at the deadline
        ("c", "create", 100), ("c", "pay", 201),  # one second late
        ("d", "create", 100), ("d", "pay", 100),  # paid at the same second
        ("e", "pay", 50), ("e", "create", 100),  # payment before the order does not count
        ("f", "create", 100), ("f", "create", 100),  # repeated order, never paid
        ("g", "create", -150), ("g", "pay", -60),  # negative times, across a bucket edge
        ("h", "create", 199), ("h", "pay", 299),  # deadline in the next bucket
        ("i", "create", 100), ("i", "refund", 120),  # other event types take no part
        (None, "create", 100), ("j", "create", None),  # no key or no time
    ]
    df = spark.createDataFrame(rows, ORDER_DDL)
    assert got(timed_out_starts(df, "create", "pay", 100)) == py_timeouts(rows, 100)
    assert [r[0] for r in py_timeouts(rows, 100)] == ["c", "e", "f", "f", "i"]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_streams_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 30 + [f"k{i}" for i in range(20)]
    rows = [
        (rnd.choice(keys), rnd.choice(["create", "pay", "pay"]), rnd.randint(-2000, 2000))
        for _ in range(600)
    ]
    df = spark.createDataFrame(rows, ORDER_DDL)
    for limit in (1, 37, 300):
        assert got(timed_out_starts(df, "create", "pay", limit)) == py_timeouts(rows, limit)


def test_limit_is_checked(spark):
    df = spark.createDataFrame([("a", "create", 1)], ORDER_DDL)
    for bad in (0, -5, 1.5, True):
        with pytest.raises(ValueError):
            timed_out_starts(df, "create", "pay", bad)


def test_hourly_traffic_matches_brute_force(spark):
    rnd = random.Random(7)
    behaviors = ["pv", "pv", "cart", "buy", None, "PV", ""]
    rows = [
        (rnd.choice([1, 1, 1, 2, 3, 4, 5]), rnd.choice(behaviors), rnd.randint(-7200, 3 * 3600))
        for _ in range(500)
    ]
    df = spark.createDataFrame(rows, "user_id bigint, behavior string, ts_s bigint")
    per = defaultdict(Counter)
    views = defaultdict(Counter)
    for u, b, t in rows:
        h = (t // 3600) * 3600
        per[h][u] += 1
        views[h][u] += b == "pv"
    expect = sorted(
        (
            h,
            sum(c.values()),
            sum(views[h].values()),
            len(c),
            sum(1 for v in views[h].values() if v > 0),
            max(c.values()),
            round(max(c.values()) / sum(c.values()), 12),
        )
        for h, c in per.items()
    )
    out = sorted(
        (r.hour_start_s, r.requests, r.page_views, r.visitors, r.viewers, r.top_visitor_requests,
         round(r.top_visitor_share, 12))
        for r in hourly_traffic(df).collect()
    )
    assert out == expect
