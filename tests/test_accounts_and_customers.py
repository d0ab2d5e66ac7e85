"""Accounts and customers against SQL and plain loops. All rows written here are made up."""

import re

import duckdb
import numpy as np
import pytest

from clickrank.plans import accounts, customers
from clickrank.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql,table", [
    (accounts.run_account_takeovers, accounts.ACCOUNT_TAKEOVERS_SQL, "login_attempts"),
    (customers.run_abandoned_carts, customers.ABANDONED_CARTS_SQL, "behavior_log"),
], ids=["takeovers", "carts"])
def test_job_matches_sql(spark, request, job, sql, table, folder):
    data = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data}/{table}.parquet'")
    expected, got = con.sql(sql), job(spark, data)
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected.fetchall(), key=str)


def test_takeovers_at_the_limits(spark):
    fails = [(1, ip, "fail", t) for ip, t in (("a", 400), ("a", 400), ("", 700), (None, 1000), ("b", 1000), ("c", 1001), ("d", 399))]
    rows = [*fails, (1, "a", "success", 1000), (1, "a", "success", 1000), (1, None, "success", 1000), (1, "b", "success", 1002), (1, "a", "success", 399), (2, "a", "success", 1000)]
    got = accounts.account_takeovers(spark.createDataFrame(rows, "user_id long, ip string, event_type string, ts_s long"))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 1000, "a", 5, 2, True), (1, 1000, None, 5, 2, None)]


def plain_groups(uses):
    root = {u: u for u, _ in uses}

    def find(u):
        while root[u] != u:
            u = root[u]
        return u

    first, addresses = {}, {}
    for u, ip in uses:
        if ip not in (None, "", "-"):
            a, b = sorted((find(u), find(first.setdefault(ip.lower(), u))))
            root[b] = a
    for ip, u in first.items():
        addresses[find(u)] = addresses.get(find(u), 0) + 1
    members = [find(u) for u in root]
    return sorted((u, find(u), members.count(find(u)), addresses.get(find(u), 0)) for u in root)


def test_linked_accounts(spark, odd):
    chain = [(u, f"10.0.0.{u // 2}") for u in range(1, 40)] + [(u, f"10.0.0.{(u + 1) // 2}") for u in range(1, 20)]
    uses = chain + [(50, None), (51, "-"), (52, ""), (53, "FE80::A"), (54, "fe80::a"), (54, "fe80::a"), (55, "solo")]
    table = spark.createDataFrame(uses + [(None, "solo")], "user_id long, ip string")
    assert sorted(map(tuple, accounts.linked_accounts(table).collect())) == plain_groups(uses)
    assert accounts.linked_accounts(table.limit(0)).count() == 0
    stored = [(r.user_id, r.ip) for r in read_table(spark, odd, "login_attempts").where("event_type = 'success'").collect()]
    stored += [(r.user_id, r.ip) for r in read_table(spark, odd, "access_log").select("user_id", "ip").collect()]
    assert sorted(map(tuple, accounts.run_linked_accounts(spark, odd).collect())) == plain_groups([u for u in stored if u[0] is not None])


def test_erasure(spark, odd, tmp_path):
    gone = {r.user_id for r in read_table(spark, odd, "marketing_events").where("behavior = 'uninstall'").collect()} - {None}

    def owner(text):
        found = re.match(r"[^0-9,;]*([0-9]+)", text or "")
        return int(found[1]) if found else None

    def erased(table, r):
        if table == "behavior_lines":
            return owner(r.value) in gone
        if table == "topic_records":
            return any(owner(bytes(v or b"").decode(errors="replace")) in gone for v in (r.value, r.key))
        return r.user_id in gone

    users = spark.createDataFrame([(u,) for u in gone] + [(None,)], "id long")
    got = accounts.erase_users(spark, odd, users, str(tmp_path / "first")).collect()
    assert len(got) == 6 and sum(r.erased_count for r in got)
    for r in got:
        rows = read_table(spark, odd, r.table_name).collect()
        kept = [row for row in rows if not erased(r.table_name, row)]
        assert (r.erased_count, r.kept_count) == (len(rows) - len(kept), len(kept))
        assert sorted(map(str, read_table(spark, str(tmp_path / "first"), r.table_name).collect())) == sorted(map(str, kept))
    again = accounts.erase_users(spark, str(tmp_path / "first"), users, str(tmp_path / "second")).collect()
    assert [(r.erased_count, r.kept_count) for r in again] == [(0, r.kept_count) for r in got]


def test_segments_are_close_to_the_best_fit(spark, sf01):
    rows = customers.run_user_segments(spark, sf01).toPandas()
    con = duckdb.connect()
    expected = con.sql(f"""
        SELECT user_id, count(*) FILTER (behavior = 'pv'), count(*) FILTER (behavior IN ('cart', 'fav')), count(*) FILTER (behavior = 'buy'),
               count(DISTINCT floor(ts_s / 86400.0)) FROM '{sf01}/behavior_log.parquet' WHERE user_id IS NOT NULL GROUP BY 1""").fetchall()
    counts = rows[["view_count", "interest_count", "buy_count", "day_count"]].to_numpy()
    assert sorted(zip(rows.user_id, *counts.T)) == sorted(expected) and set(rows.segment) == {1, 2, 3, 4, 5}
    x = np.log1p(counts)
    x = (x - x.mean(0)) / x.std(0)

    def distances(centres):
        return ((x[:, None] - centres) ** 2).sum(2)

    own = rows.segment.to_numpy() - 1
    apart = distances(np.stack([x[own == s].mean(0) for s in range(5)]))
    cost = apart[np.arange(len(x)), own].sum()
    assert (apart.argmin(1) != own).mean() <= 0.01
    best, rnd = np.inf, np.random.default_rng(1)
    for _ in range(20):
        centres = x[rnd.choice(len(x), 5, replace=False)]
        for _ in range(30):
            near = distances(centres).argmin(1)
            centres = np.stack([x[near == s].mean(0) if (near == s).any() else centres[s] for s in range(5)])
        best = min(best, distances(centres).min(1).sum())
    assert cost <= 1.1 * best


def test_segments_of_few_users(spark):
    rows = spark.createDataFrame([(1, "pv", 0), (2, "buy", None), (None, "pv", 1)], "user_id long, behavior string, ts_s long")
    assert {r.user_id: r.day_count for r in customers.user_segments(rows).collect()} == {1: 1, 2: 0}
    assert customers.user_segments(rows.limit(0)).count() == 0
