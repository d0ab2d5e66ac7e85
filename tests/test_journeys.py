"""Chains of a user's rows across chunks of time against plain loops. All events are made up."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickrank.operators.chains import latest_before, steps
from clickrank.plans.journeys import channel_purchase_attribution, next_viewed_items

ROWS = "user_id long, item_id long, behavior string, ts_s long"


def history(seed=1):
    """One user with a third of all rows, and times at, before and beyond chunk limits."""
    rnd = random.Random(seed)
    times = [-3601, -1, 0, 1, 1799, 1800, 3599, 3600, 3601, 2**60, *(rnd.randrange(0, 20_000) for _ in range(200))]
    return [(rnd.choice([1, 1, 2, 3, 4]), rnd.randrange(6), rnd.choice(["pv", "pv", "buy", "PV", None]), rnd.choice(times)) for _ in range(500)]


@pytest.mark.parametrize("chunk_s", [1, 700, 3600, 10**7])
def test_steps(spark, chunk_s):
    rows = history()
    expected = Counter()
    by_user = defaultdict(set)
    for user, item, _, ts in rows:
        by_user[user].add((ts, item))
    for own in by_user.values():
        own = sorted(own)
        expected.update((a, b) for (s, a), (t, b) in zip(own, own[1:]) if a != b and t - s < 1800)
    got = steps(spark.createDataFrame(rows + rows[:50], ROWS), "item_id", 1800, chunk_s=chunk_s)
    assert Counter(tuple(r) for r in got.collect()) == expected


@pytest.mark.parametrize("chunk_s", [1, 700, 10**7])
def test_latest_before(spark, chunk_s):
    rows = {(u, ts): b for u, _, b, ts in history(2)}
    table = spark.createDataFrame([(u, ts, b) for (u, ts), b in rows.items()], "user_id long, ts_s long, said string")
    got = {(r.user_id, r.ts_s): r.found for r in latest_before(table, "said", "found", chunk_s=chunk_s).collect()}
    for (user, ts), found in got.items():
        before = [(t, b) for (u, t), b in rows.items() if u == user and t <= ts and b is not None]
        assert found == (max(before)[1] if before else None)
    assert got.keys() == rows.keys()


def test_next_items_are_cut_at_n_and_tied_by_item(spark):
    views = [(u, i, "pv", 10 * k) for u, items in enumerate([(1, 2), (1, 3), (1, 4), (1, 4, 4), (2, 2)]) for k, i in enumerate(items)]
    got = next_viewed_items(spark.createDataFrame(views + [(9, 1, "buy", 0), (9, 5, "pv", 1)], ROWS), n=2).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 4, 2), (1, 2, 2, 1)]


def test_purchases_are_credited_to_the_last_click(spark):
    clicks = [(1, "b", "click", 100), (1, "a", "click", 100), (1, "c", "Click", 150), (1, "", "click", 90_000), (1, None, "click", 90_001), (2, "z", "click", 501)]
    buys = [(1, 7, "buy", t) for t in (99, 100, 100, 89_999, 90_000, 200_000)] + [(2, 7, "buy", 500), (3, 7, "buy", 1), (3, 7, "BUY", 1)]
    got = channel_purchase_attribution(
        spark.createDataFrame(clicks, "user_id long, channel string, behavior string, ts_s long"), spark.createDataFrame(buys, ROWS)
    )
    assert {r.channel: (r.purchase_count, r.buyer_count) for r in got.collect()} == {None: (3, 3), "a": (3, 1), "": (2, 1)}
    assert got.agg(F.sum("purchase_count")).first()[0] == 8
