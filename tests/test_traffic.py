"""Web-server traffic. All requests are made up, but for the comparison with SQL over the stored tables."""

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from clickrank.plans.traffic import ACCESS_STATISTICS_SQL, access_statistics, hot_pages, merged_sizes, page_path, run_network_flow_stats
from clickrank.sources.tables import read_table

LOG = "ip string, user_id long, ts timestamp, method string, url string, status int, bytes long"


def at(seconds):
    return dt.datetime.fromtimestamp(1709251200 + seconds, dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_access_statistics_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW access_log AS SELECT * FROM '{data}/access_log.parquet'")
    expected = con.sql(ACCESS_STATISTICS_SQL)
    got = run_network_flow_stats(spark, data).select(*expected.columns)
    assert sorted(map(tuple, got.collect())) == sorted(expected.fetchall())


def test_page_paths(spark):
    cases = {
        "/": "/", "/Cart/?a=1": "/cart", "//item///5#top": "/item/5", "/hilfe/r%C3%BCckgabe": "/hilfe/rückgabe", "/HILFE/rückgabe/": "/hilfe/rückgabe",
        "/a+b": "/a+b", "/50%-off": "/50%-off", "?q=x": "/", "": None, None: None,
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: r.page for r in table.withColumn("page", page_path(F.col("url"))).collect()} == cases


def test_sizes_of_hours_merge_to_those_of_the_day(spark, sf01):
    log = read_table(spark, sf01, "access_log")
    hours = access_statistics(log)
    days = {r.start_s: r for r in merged_sizes(hours, 86400).collect()}
    sizes = {}
    for r in log.where("bytes is not null").select(F.unix_seconds("ts").alias("s"), "bytes").collect():
        sizes.setdefault(r.s // 86400 * 86400, []).append(r.bytes)
    for start, own in sizes.items():
        for q, found in ((0.5, days[start].size_p50), (0.95, days[start].size_p95)):
            below, upto = sum(x < found for x in own) / len(own), sum(x <= found for x in own) / len(own)
            assert below - 0.05 <= q <= upto + 0.05


def test_hot_pages_join_spellings_and_leave_out_files_and_errors(spark):
    requests = [("/Cart/", 200), ("/cart?x", 304), ("//cart", 200), ("/item/1", 200), ("/item/1", 404), ("/static/app.css", 200), (None, 200), ("/b", 200)]
    rows = [("1.1.1.1", None, at(i), "GET", url, status, None) for i, (url, status) in enumerate(requests)]
    got = hot_pages(spark.createDataFrame(rows, LOG), n=2).collect()
    assert Counter((r.page_rank, r.page, r.request_count) for r in got) == {(1, "/cart", 3): 12, (2, "/b", 1): 12}


def test_an_empty_log_has_no_traffic(spark):
    none = spark.createDataFrame([("1.1.1.1", None, None, None, None, None, None)], LOG)
    assert access_statistics(none).collect() == hot_pages(none).collect() == []
