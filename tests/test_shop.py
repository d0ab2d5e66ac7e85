import duckdb
import pytest

from clickrank.plans import journeys, shop

JOBS = [
    (shop.run_login_failure_alerts, shop.LOGIN_FAILURE_ALERTS_SQL),
    (shop.run_market_channel_stats, shop.MARKET_CHANNEL_STATS_SQL),
    (shop.run_order_payment_timeouts, shop.ORDER_PAYMENT_TIMEOUTS_SQL),
    (shop.run_order_payment_audit, shop.ORDER_PAYMENT_AUDIT_SQL),
    (shop.run_user_retention, shop.USER_RETENTION_SQL),
    (journeys.run_next_viewed_items, journeys.NEXT_VIEWED_ITEMS_SQL),
    (journeys.run_channel_purchase_attribution, journeys.CHANNEL_PURCHASE_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, request, job, sql, folder):
    data = request.getfixturevalue(folder)
    con = duckdb.connect()
    for table in ("login_attempts", "marketing_events", "order_events", "behavior_log"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data}/{table}.parquet'")
    expected, got = con.sql(sql), job(spark, data)
    assert got.columns == expected.columns
    found = sorted(map(tuple, got.collect()), key=str)
    assert found == sorted(expected.fetchall(), key=str) and found


def test_many_failures_in_one_second_raise_an_alert(spark):
    """Made-up attempts: a burst in one second, four failures, and five that are just too far apart."""
    burst = [(1, "10.0.0.1", " Fail", 7200)] * 50
    spread = [(2, "10.0.0.2", "fail", 599)] * 4 + [(3, None, "fail", t) for t in (599, 600, 601, 602, 1199)]
    within = [(4, "", "fail", t) for t in (599, 600, 601, 602, 1198)] + [(4, "", "success", 1199)]
    table = spark.createDataFrame(burst + spread + within, "user_id long, ip string, event_type string, ts_s long")
    assert sorted(map(tuple, shop.login_failure_alerts(table).collect())) == [(1, 7200, 7200, 46), (4, 0, 1198, 1)]
