"""Jobs over the shop's other tables: logins, marketing channels, orders; and how many users return.

Words are compared without regard to case and surrounding spaces, unless a
job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.windows import floor_div
from clickrank.operators.timeouts import DEFAULT_LIMIT_S, timed_out_starts
from clickrank.sources.tables import BEHAVIOR_LOG, read_table

FAILURES, WITHIN_S = 5, 600


def _word(column: str) -> Column:
    return F.lower(F.trim(F.col(column)))


LOGIN_FAILURE_ALERTS_SQL = """
WITH runs AS (
  SELECT user_id, ts_s, lag(ts_s, 4) OVER (PARTITION BY user_id ORDER BY ts_s) AS first_s FROM login_attempts
  WHERE lower(trim(event_type, ' ')) = 'fail' AND user_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT user_id, CAST(floor(ts_s / 3600.0) AS BIGINT) * 3600 AS hour_s, min(ts_s) AS first_alert_s, count(*) AS alert_count
FROM runs WHERE ts_s - first_s < 600 GROUP BY ALL
"""


def login_failure_alerts(attempts: DataFrame, failures: int = FAILURES, within_s: int = WITHIN_S) -> DataFrame:
    """Per user and UTC hour, the failed logins that were at least the ``failures``-th in less than ``within_s`` seconds.

    Every row is an attempt, however many fall in one second.  Failures are
    counted by second first; each second is placed in its own stretch of time
    and the next, so an account tried all week is split over many tasks.
    """
    fails = attempts.where((_word("event_type") == "fail") & F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
    seconds = fails.groupBy("user_id", "ts_s").agg(F.count(F.lit(1)).alias("n"))
    own = floor_div(F.col("ts_s"), within_s)
    placed = seconds.withColumn("own", own).withColumn("stretch", F.explode(F.array("own", F.col("own") + 1)))
    recent = Window.partitionBy("user_id", "stretch").orderBy("ts_s").rangeBetween(1 - within_s, 0)
    # Of a second's failures, those beyond the first failures - 1 of the whole run raise an alert.
    alerting = F.least("n", F.sum("n").over(recent) - (failures - 1))
    alerts = placed.withColumn("alerts", alerting).where((F.col("stretch") == F.col("own")) & (F.col("alerts") > 0))
    return alerts.groupBy("user_id", (floor_div(F.col("ts_s"), 3600) * F.lit(3600)).alias("hour_s")).agg(
        F.min("ts_s").alias("first_alert_s"), F.sum("alerts").alias("alert_count")
    )


def run_login_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_failure_alerts(read_table(spark, data_dir, "login_attempts"))


MARKET_CHANNEL_STATS_SQL = """
SELECT CAST(floor(ts_s / 86400.0) AS BIGINT) AS day, lower(trim(channel, ' ')) AS channel, lower(trim(behavior, ' ')) AS behavior,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM marketing_events GROUP BY ALL
"""


def run_market_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per UTC day, marketing channel and behaviour; ``day`` counts from the epoch."""
    keys = ["day", "channel", "behavior"]
    events = read_table(spark, data_dir, "marketing_events").select(
        floor_div(F.col("ts_s"), 86400).alias("day"), _word("channel").alias("channel"), _word("behavior").alias("behavior"), "user_id"
    )
    per_user = events.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(*keys).agg(F.sum("n").alias("event_count"), F.count("user_id").alias("user_count"))


ORDER_PAYMENT_TIMEOUTS_SQL = """
WITH ev AS (SELECT order_id, lower(trim(event_type, ' ')) AS kind, ts_s FROM order_events)
SELECT c.order_id, c.ts_s AS created_ts_s, c.ts_s + 900 AS deadline_s
FROM ev c
WHERE c.kind = 'create' AND c.order_id IS NOT NULL AND c.ts_s IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ev p WHERE p.kind = 'pay' AND p.order_id = c.order_id AND p.ts_s BETWEEN c.ts_s AND c.ts_s + 900
)
"""


def run_order_payment_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders created but not paid within 15 minutes."""
    orders = read_table(spark, data_dir, "order_events").withColumn("event_type", _word("event_type"))
    return timed_out_starts(orders, "create", "pay", DEFAULT_LIMIT_S)


ORDER_PAYMENT_AUDIT_SQL = """
WITH pays AS (SELECT DISTINCT order_id, tx_id FROM order_events WHERE event_type = 'pay' AND order_id IS NOT NULL),
shared AS (SELECT tx_id FROM pays WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING count(*) > 1)
SELECT order_id, order_id IN (SELECT order_id FROM order_events WHERE event_type = 'create' AND order_id IS NOT NULL) AS is_created,
       count(tx_id) AS tx_count, count(tx_id) FILTER (WHERE tx_id IN (SELECT tx_id FROM shared)) AS shared_tx_count
FROM pays GROUP BY order_id HAVING NOT is_created OR tx_count > 1 OR shared_tx_count > 0
"""


def run_order_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders that need a refund or a check: never created, paid by several transactions, or sharing one.

    Event types are compared exactly.  A payment without a transaction counts
    as a payment only.
    """
    events = read_table(spark, data_dir, "order_events").where(F.col("order_id").isNotNull() & F.col("event_type").isin("create", "pay"))
    kinds = events.groupBy("order_id").agg(
        F.bool_or(F.col("event_type") == "create").alias("is_created"), F.bool_or(F.col("event_type") == "pay").alias("is_paid")
    )
    named = events.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()).select("order_id", "tx_id").distinct()
    shared = named.groupBy("tx_id").agg((F.min("order_id") < F.max("order_id")).alias("shared"))
    by_order = named.join(shared, "tx_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("tx_count"), F.count_if("shared").alias("shared_tx_count"))
    return (
        kinds.where("is_paid").drop("is_paid").join(by_order, "order_id", "left").fillna(0, ["tx_count", "shared_tx_count"])
        .where("not is_created or tx_count > 1 or shared_tx_count > 0")
    )


USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(floor(ts_s / 86400.0) AS BIGINT) AS day FROM behavior_log WHERE user_id IS NOT NULL AND ts_s IS NOT NULL),
cohorts AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM days),
sizes AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_day, day - cohort_day AS day_offset, count(*) AS user_count, cohort_size, count(*) / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort_day) GROUP BY cohort_day, day - cohort_day, cohort_size
"""


def run_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users first seen on the same UTC day, how many were active again on each later day."""
    log = read_table(spark, data_dir, BEHAVIOR_LOG).where("user_id is not null and ts_s is not null")
    days = log.select("user_id", floor_div(F.col("ts_s"), 86400).alias("day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("cohort_day", (F.col("day") - F.col("cohort_day")).alias("day_offset")).agg(F.count(F.lit(1)).alias("user_count"))
    # Every user of a cohort is active on its first day.
    size = F.max(F.when(F.col("day_offset") == 0, F.col("user_count"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("user_count") / F.col("cohort_size"))
