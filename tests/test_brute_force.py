"""Queries without a SQL reference, checked against plain-Python recomputation or their laws."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickrank.functions.behavior import normalize_text
from clickrank.operators import ingest as ing
from clickrank.operators.ranking import ordered_list
from clickrank.operators.sessions import assign_sessions
from clickrank.plans import hot_items as H
from clickrank.plans import ingest as I
from clickrank.plans import topic_stats as TS
from clickrank.plans import window_stats as W
from clickrank.plans.ingest import topic_source
from clickrank.plans.profiles import sessions_summary
from clickrank.sources.tables import read_table

from .conftest import EVENT_DDL

LINE = re.compile(r"[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+,[^,]*,[+-]?[0-9]+(,|\Z)")
I64, I32 = 2**63, 2**31


def py_parse(text):
    """The line rule in plain Python: the five fields, or None."""
    if text is None or not LINE.match(text):
        return None
    p = text.split(",")
    u, i, c, t = int(p[0]), int(p[1]), int(p[2]), int(p[4])
    if not (-I64 <= u < I64 and -I64 <= i < I64 and -I32 <= c < I32 and -I64 <= t < I64):
        return None
    return (u, i, c, p[3], t)


@pytest.fixture(scope="module")
def records(spark, odd):
    return topic_source(odd).read(spark).toPandas()


def test_topic_ingest_matches_python(spark, odd, records):
    expected = set()
    bad = set()
    for r in records.itertuples(index=False):
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        parsed = py_parse(text)
        key = (r.topic, r.partition, r.offset)
        if parsed is None:
            bad.add(key)
        else:
            expected.add(key + parsed)
    got = {tuple(x) for x in I.run_topic_payload_ingest(spark, odd).collect()}
    assert got == expected
    got_bad = {tuple(x)[:3] for x in I.run_malformed_topic_records(spark, odd).collect()}
    assert got_bad == bad
    assert len(got) + len(got_bad) == len(records)


def test_lines_ingest_matches_python(spark, odd):
    lines = read_table(spark, odd, "behavior_lines").toPandas()
    expected = {(r.line_id,) + py_parse(r.value) for r in lines.itertuples() if py_parse(r.value)}
    got = {tuple(x) for x in ing.parse_lines(read_table(spark, odd, "behavior_lines")).collect()}
    assert got == expected


def test_strict_ingest_fails_on_a_malformed_line_and_writes_nothing(spark, tmp_path):
    # Made-up log lines; the third one is deliberately malformed.
    rows = [(1, "f1", 1, "1,2,3,pv,100"), (2, "f1", 2, "1,2,3,cart,101"), (3, "f2", 1, "1, 2,3,pv,5")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")
    out = str(tmp_path / "strict")
    with pytest.raises(Exception, match="malformed line 1 of f2"):
        I.strict_events(lines).write.parquet(out)
    import os

    assert not os.path.exists(out) or not [f for f in os.listdir(out) if f.endswith(".parquet")]
    ok = I.strict_events(lines.where("line_id < 3")).collect()
    assert sorted(r.line_id for r in ok) == [1, 2]
    with pytest.raises(ing.MalformedInputError):
        ing.check_all_valid(lines)


def _exact_counts(spark, data_dir):
    return {(r.window_end_ms, r.item_id): r.view_count for r in W.run_item_view_counts(spark, data_dir).collect()}


def test_hot_items_approx_bounds(spark, sf01):
    exact = _exact_counts(spark, sf01)
    by_window = defaultdict(dict)
    for (w, i), c in exact.items():
        by_window[w][i] = c
    got = defaultdict(list)
    for r in W.run_hot_items_approx(spark, sf01).collect():
        got[r.window_end_ms].append(r)
    assert set(got) == set(by_window)
    for w, items in by_window.items():
        v = sum(items.values())
        counts = sorted(items.values(), reverse=True)
        c5 = counts[4] if len(counts) >= 5 else 0
        rows = sorted(got[w], key=lambda r: r.item_rank)
        assert len(rows) <= 5
        assert [r.item_rank for r in rows] == list(range(1, len(rows) + 1))
        for r in rows:
            assert abs(r.view_count - items.get(r.item_id, 0)) <= 0.01 * v
        shown = {r.item_id for r in rows}
        for i, c in items.items():
            if c > c5 + 0.01 * v:
                assert i in shown


def test_unique_visitors_approx_within_five_percent(spark, sf01):
    exact = {r.window_end_ms: r.visitor_count for r in W.run_window_unique_visitors(spark, sf01).collect()}
    approx = {r.window_end_ms: r.visitor_estimate for r in W.run_window_unique_visitors_approx(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for w, n in exact.items():
        assert approx[w] >= 1
        assert abs(approx[w] - n) <= 0.05 * n


def test_lenient_views_follow_normalization(spark, odd):
    log = read_table(spark, odd, "behavior_log").toPandas()
    views = log[log.behavior.map(lambda b: b is not None and normalize_text(b) == "pv")]
    counts = Counter()
    for r in views.itertuples():
        for i in range(1, 13):
            counts[((r.ts_s // 300 + i) * 300000, r.item_id)] += 1
    ranked = defaultdict(list)
    for (w, item), c in counts.items():
        ranked[w].append((-c, item))
    expected = set()
    for w, lst in ranked.items():
        for k, (negc, item) in enumerate(sorted(lst)[:5]):
            expected.add((w, k + 1, item, -negc))
    got = {tuple(r) for r in H.run_hot_items_lenient(spark, odd).collect()}
    assert got == expected


def test_normalization_examples():
    # Made-up behaviour spellings.
    assert normalize_text("ＰＶ") == "pv"
    assert normalize_text(" Pv​ ") == "pv"
    assert normalize_text("p v") == "p v"
    assert normalize_text("view") == "view"


def test_export_lines_round_trip(spark, odd):
    out = I.run_behavior_log_to_lines(spark, odd)
    parsed = ing.parse_lines(out.withColumn("line_id", F.lit(0)), keep=()).collect()
    log = read_table(spark, odd, "behavior_log").toPandas()
    ok = log[log.behavior.notna() & log.category_id.notna() & ~log.behavior.fillna("").str.contains("[,\r\n]")]
    assert len(parsed) == out.count() == len(ok)
    exp = Counter((int(r.user_id), int(r.item_id), int(r.category_id), r.behavior, int(r.ts_s)) for r in ok.itertuples())
    assert Counter(tuple(r) for r in parsed) == exp


def test_store_partitions_by_date_and_quarantines_the_rest(spark, odd):
    stored = I.run_behavior_log_store(spark, odd)
    valid = ing.parse_lines(read_table(spark, odd, "behavior_lines"))
    in_range = valid.where((F.col("ts_s") >= I.MIN_DATE_S) & (F.col("ts_s") < I.END_DATE_S))
    assert stored.count() == in_range.count()
    wrong = stored.where(F.col("event_date") != F.to_date(F.timestamp_seconds("ts_s"))).count()
    assert wrong == 0


def test_publish_keeps_every_line(spark, odd):
    out = I.run_log_to_topic_publish(spark, odd).toPandas()
    lines = read_table(spark, odd, "behavior_lines").toPandas()
    assert out.key.isna().all() and (out.topic == "hotitems").all()
    assert Counter(bytes(v) for v in out.value) == Counter(v.encode("utf-8") for v in lines.value)


def _py_disorder(groups):
    out = {}
    for key, ts in groups.items():
        best, late, lag = None, 0, 0
        for t in ts:
            if best is not None and t < best:
                late += 1
                lag = max(lag, best - t)
            best = t if best is None else max(best, t)
        out[key] = (len(ts), min(ts), max(ts), late, lag)
    return out


def test_partition_disorder_matches_python(spark, odd):
    ev = I.run_topic_payload_ingest(spark, odd).toPandas().sort_values(["topic", "partition", "offset"])
    groups = {k: list(g.ts_s) for k, g in ev.groupby(["topic", "partition"])}
    exp = _py_disorder(groups)
    for block in (3, 1000):
        got = {(r.topic, r.partition): tuple(r)[2:] for r in TS.run_partition_disorder(spark, odd, block=block).collect()}
        assert got == exp


def test_file_time_ranges_match_python(spark, odd):
    ev = ing.parse_lines(read_table(spark, odd, "behavior_lines"), keep=("file_name", "line_no")).toPandas()
    ev = ev.sort_values(["file_name", "line_no"])
    exp = {k: v[:4] for k, v in _py_disorder({k: list(g.ts_s) for k, g in ev.groupby("file_name")}).items()}
    got = {r.file_name: tuple(r)[1:] for r in TS.run_log_file_time_ranges(spark, odd, block=7).collect()}
    assert got == exp


def test_arrival_delay_profile_matches_python(spark, odd):
    ev = ing.parse_records(topic_source(odd).read(spark), keep=("timestamp",)).select(
        F.unix_micros("timestamp").alias("us"), "ts_s"
    ).toPandas()
    exp = defaultdict(lambda: [0, 0, None])
    for r in ev.itertuples():
        send = r.us // 1_000_000
        d = send - r.ts_s
        e = exp[(send // 3600) * 3600]
        e[0] += 1
        e[1] += d > 60
        e[2] = d if e[2] is None else max(e[2], d)
    got = {r.hour_start_s: [r.record_count, r.late_count, r.max_delay_s] for r in TS.run_arrival_delay_profile(spark, odd).collect()}
    assert got == dict(exp)


def test_window_item_lists_lead_with_hot_items(spark, sf01):
    lists = {r.window_end_ms: r.items for r in W.run_window_item_lists(spark, sf01).collect()}
    hot = defaultdict(list)
    for r in sorted(H.run_hot_items(spark, sf01).collect(), key=lambda r: r.item_rank):
        hot[r.window_end_ms].append((r.item_id, r.view_count))
    assert set(lists) == set(hot)
    for w, items in lists.items():
        assert [(e.item_id, e.view_count) for e in items[:5]] == hot[w]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hot_items_param_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    slide = rnd.choice([60, 300, 450, 700])
    size = slide * rnd.randint(1, 4) + rnd.choice([0, 0, 150])
    n = rnd.randint(1, 4)
    # Made-up events around a few epochs, including negative times.
    rows = [
        (rnd.randint(1, 5), rnd.randint(1, 6), 1, rnd.choice(["pv", "pv", "cart", None]), rnd.randint(-4000, 4000))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, EVENT_DDL)
    counts = Counter()
    for u, item, c, b, t in rows:
        if b != "pv":
            continue
        for k in range(math.floor((t - size) / slide) + 1, math.floor(t / slide) + 1):
            counts[((k * slide + size) * 1000, item)] += 1
    by_w = defaultdict(list)
    for (w, item), c in counts.items():
        by_w[w].append((-c, item))
    expected = {(w, k + 1, item, -nc) for w, lst in by_w.items() for k, (nc, item) in enumerate(sorted(lst)[:n])}
    got = {tuple(r) for r in H.hot_items(df, "pv", size, slide, n).collect()}
    assert got == expected


def test_param_checks_come_before_reading(spark):
    with pytest.raises(ValueError):
        H.run_hot_items_param(spark, "/nonexistent", size_s=300, slide_s=600)
    with pytest.raises(ValueError):
        H.run_hot_items_param(spark, "/nonexistent", n=0)


def test_rising_items_gain_is_the_difference_of_window_counts(spark, odd):
    counts = _exact_counts(spark, odd)
    gains = defaultdict(list)
    for (w, item), c in counts.items():
        g = c - counts.get((w - 300_000, item), 0)
        if g > 0:
            gains[w].append((-g, item))
    expected = {(w, k + 1, item, -ng) for w, lst in gains.items() for k, (ng, item) in enumerate(sorted(lst)[:5])}
    got = {tuple(r)[:4] for r in H.run_rising_items(spark, odd).collect()}
    assert got == expected


def test_ordered_list_sorts_whole_groups_as_columns(spark):
    # Made-up counts with many ties and an unknown item.
    rows = [(w, i if i else None, (i * 7) % 5) for w in (10, 20, 30) for i in range(40)]
    df = spark.createDataFrame(rows, "w bigint, item bigint, n bigint").repartition(5)
    lists = ordered_list(df, ["w"], ["item", "n"], {"n": "descending", "item": "ascending"}, "items")
    expected = {w: sorted(((i, n) for v, i, n in rows if v == w), key=lambda r: (-r[1], r[0] or 0)) for w in (10, 20, 30)}
    assert {r.w: [tuple(e) for e in r.items] for r in lists.collect()} == expected
    assert "collect_list" not in lists._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("gap_s, chunk_s", [(10, 40), (10, 25), (30, 7), (10, 10), (1, 40)])
def test_sessions_within_and_across_chunks(spark, gap_s, chunk_s):
    """Made-up events with repeats, equal and negative times, and missing users, items, behaviours and times."""
    rng = random.Random(gap_s * 100 + chunk_s)
    rows = [
        (rng.choice([1, 2, 3, 4, None]), rng.choice([7, 8, 9, None]), rng.choice(["pv", "buy", None]), rng.choice([None, *range(-300, 600)]))
        for _ in range(400)
    ]
    rows += rows[:40] + [(5, t % 3, "pv", t) for t in range(-90, 90)]
    users = defaultdict(list)
    for user, item, behavior, ts in rows:
        if user is not None and ts is not None:
            users[user].append((ts, item, behavior))
    expected = []
    for user, events in users.items():
        events.sort(key=lambda e: e[0])
        cuts = [0, *(i for i in range(1, len(events)) if events[i][0] - events[i - 1][0] >= gap_s), len(events)]
        for a, b in zip(cuts, cuts[1:]):
            part = events[a:b]
            views, items = sum(e[2] == "pv" for e in part), {e[1] for e in part}
            expected.append((user, part[0][0], part[-1][0], len(part), views, len(items)))
    df = spark.createDataFrame(rows, "user_id long, item_id long, behavior string, ts_s long")
    got = sessions_summary(assign_sessions(df, gap_s, chunk_s))
    assert got.columns == ["user_id", "session_start_s", "session_end_s", "event_count", "view_count", "item_count"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
