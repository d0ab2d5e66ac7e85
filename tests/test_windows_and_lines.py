"""Window arithmetic and the log-line rule on small hand-made rows."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickrank.functions.lines import decode_utf8, line_fields, line_is_valid
from clickrank.functions.windows import (
    check_window,
    pane_index,
    pane_length,
    window_end_ms,
    window_starts_of_pane,
)
from clickrank.streaming.hot_items import usable_events


def _window_ends(spark, ts_values, size, slide):
    g = pane_length(size, slide)
    df = spark.createDataFrame([(t,) for t in ts_values], "t long")
    out = df.select(
        "t", F.explode(window_starts_of_pane(pane_index(F.col("t"), g), g, size, slide)).alias("k")
    ).select("t", (window_end_ms(F.col("k"), size, slide) / 1000).cast("long").alias("end"))
    got = {}
    for r in out.collect():
        got.setdefault(r.t, set()).add(r.end)
    return got


def test_boundaries_match_the_documented_table(spark):
    got = _window_ends(spark, [-1, 0, 299, 300], 3600, 300)
    assert {t: (min(e), max(e), len(e)) for t, e in got.items()} == {
        -1: (0, 3300, 12),
        0: (300, 3600, 12),
        299: (300, 3600, 12),
        300: (600, 3900, 12),
    }


def _brute_ends(t, size, slide):
    first_k = math.floor((t - size) / slide) + 1
    return {k * slide + size for k in range(first_k, math.floor(t / slide) + 1)}


@settings(max_examples=25, deadline=None)
@given(
    ts=st.lists(st.integers(-10**7, 10**7), min_size=1, max_size=8),
    slide=st.integers(1, 900),
    mult=st.integers(1, 5),
    extra=st.integers(0, 899),
)
def test_any_size_and_slide_place_events_like_brute_force(spark, ts, slide, mult, extra):
    size = max(slide, slide * mult + extra)
    got = _window_ends(spark, ts, size, slide)
    for t in set(ts):
        assert got.get(t, set()) == _brute_ends(t, size, slide)


def test_invalid_windows_are_rejected():
    with pytest.raises(ValueError):
        check_window(300, 3600)
    with pytest.raises(ValueError):
        check_window(3600, 0)
    with pytest.raises(ValueError):
        check_window(3600.0, 300)


LINE_CASES = [
    ("1,10,7,pv,1704067200", True, "pv"),
    ("1,10,7,pv,1704067200,x", True, "pv"),
    ("+1,010,7,pv,1704067200", True, "pv"),
    ("1,10,7,,1704067200", True, ""),
    ('1,10,7,"pv",1704067200', True, '"pv"'),
    ("1,10,7, pv,1704067200", True, " pv"),
    ("1, 10,7,pv,1704067200", False, None),
    ("x,10,7,pv,1704067200", False, None),
    ("1,10,7,pv", False, None),
    ("1,10,7,pv,", False, None),
    ("1,10,2147483648,pv,1704067200", False, None),
    ("1,10,7,pv,1704067200.5", False, None),
    ("userId,itemId,categoryId,behavior,timestamp", False, None),
    ("", False, None),
    ("1,10,7,pv,1704067200\r", False, None),
    ("1,10,7,pv,1704067200\t", False, None),
    ("﻿1,10,7,pv,1704067200", False, None),
    ("1;10;7;pv;1704067200", False, None),
    ("99999999999999999999,10,7,pv,1", False, None),
    ("-5,10,-7,pv,-1", True, "pv"),
]


def test_line_rule(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in LINE_CASES], "value string")
    f = line_fields(F.col("value"))
    rows = df.select("value", line_is_valid(F.col("value"), f).alias("ok"), f["behavior"].alias("b")).collect()
    for (value, ok, behavior), r in zip(LINE_CASES, rows):
        assert r.ok is ok, value
        if ok:
            assert r.b == behavior


def test_utf8_decoding_replaces_each_bad_sequence_once(spark):
    # Made-up byte strings, some deliberately not valid UTF-8.
    samples = [b"1,2,3,p\xffv,4", b"a\xe2\x82b", b"\xf0\x9f\x98", b"\xed\xa0\x80x", b"\xc3\xa9", b""]
    df = spark.createDataFrame([(s,) for s in samples], "value binary")
    got = [r.s for r in df.select(decode_utf8(F.col("value")).alias("s")).collect()]
    assert got == [s.decode("utf-8", "replace") for s in samples]


def test_a_record_is_split_once_however_many_fields_and_filters_use_it(spark):
    # Made-up records: a view, one with a broken field and one without a value.
    records = spark.createDataFrame([(bytearray(b"1,2,3,pv,4"),), (bytearray(b"1,x,3,pv,4"),), (None,)], "value binary")
    events = usable_events(records)
    assert [tuple(r)[1:] for r in events.collect()] == [(1, 2, 3, "pv", 4)]
    assert events._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
