"""Profiles of the behaviour log: values, items, users, sessions, time and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.behavior import BUY, CART, FAV, PAGE_VIEW, is_match, matches
from clickrank.functions.lines import EVENT_COLUMNS
from clickrank.functions.windows import tumbling_start_s
from clickrank.operators.counts import spread
from clickrank.operators.sessions import DEFAULT_CHUNK_S, DEFAULT_GAP_S, assign_sessions
from clickrank.sources.tables import BEHAVIOR_LINES, BEHAVIOR_LOG, read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BEHAVIOR_LOG)


# Reference result of behavior_values in DuckDB SQL.
BEHAVIOR_VALUES_SQL = """
SELECT behavior, CAST(length(behavior) AS INTEGER) AS char_length, count(*) AS event_count,
       coalesce(behavior = 'pv', false) AS is_view
FROM behavior_log GROUP BY behavior
"""


def run_behavior_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every behaviour value as written, with its length in code points and frequency."""
    return _log(spark, data_dir).groupBy("behavior").agg(F.count(F.lit(1)).alias("event_count")).select(
        "behavior",
        F.char_length("behavior").cast("int").alias("char_length"),
        "event_count",
        is_match(F.col("behavior")).alias("is_view"),
    )


# Reference result of item_catalog in DuckDB SQL.
ITEM_CATALOG_SQL = """
WITH per_cat AS (
  SELECT item_id, category_id, count(*) AS n FROM behavior_log
  WHERE category_id IS NOT NULL GROUP BY 1, 2
), top_cat AS (
  SELECT item_id, arg_max(category_id, n * 4294967296 - category_id) AS category_id,
         CAST(count(*) AS INTEGER) AS category_count
  FROM per_cat GROUP BY 1
), per_item AS (
  SELECT item_id, count(*) AS event_count, count(*) FILTER (WHERE behavior = 'pv') AS view_count,
         min(ts_s) AS first_ts_s, max(ts_s) AS last_ts_s
  FROM behavior_log GROUP BY 1
)
SELECT p.item_id, t.category_id, coalesce(t.category_count, 0) AS category_count,
       p.event_count, p.view_count, p.first_ts_s, p.last_ts_s
FROM per_item p LEFT JOIN top_cat t USING (item_id)
"""


def run_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item dimension: majority category (ties to the smallest), conflicts, activity, time span.

    Two aggregations: per (item, category), then per item over its few
    categories; the hot item is combined map-side in the first.
    """
    per_cat = _log(spark, data_dir).groupBy("item_id", "category_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(matches(F.col("behavior"))).alias("v"),
        F.min("ts_s").alias("lo"),
        F.max("ts_s").alias("hi"),
    )
    known = F.col("category_id").isNotNull()
    pick = F.when(known, F.struct(F.col("n"), (-F.col("category_id").cast("long")).alias("neg")))
    return per_cat.groupBy("item_id").agg(
        F.max_by(F.when(known, F.col("category_id")), pick).alias("category_id"),
        F.count("category_id").cast("int").alias("category_count"),
        F.sum("n").cast("long").alias("event_count"),
        F.sum("v").cast("long").alias("view_count"),
        F.min("lo").alias("first_ts_s"),
        F.max("hi").alias("last_ts_s"),
    )


# Reference result of user_activity_summary in DuckDB SQL.
USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS event_count,
       count(*) FILTER (WHERE behavior = 'pv') AS view_count,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_count,
       count(DISTINCT item_id) AS item_count, min(ts_s) AS first_ts_s, max(ts_s) AS last_ts_s
FROM behavior_log GROUP BY user_id
"""


def _behavior_counts(prefix_cols: dict[str, str]) -> list:
    return [F.count_if(matches(F.col("behavior"), v)).alias(n) for n, v in prefix_cols.items()]


def run_user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows of each behaviour, distinct items, first and last event time."""
    kinds = {"view_count": PAGE_VIEW, "cart_count": CART, "fav_count": FAV, "buy_count": BUY}
    per_item = _log(spark, data_dir).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("event_count"), *_behavior_counts(kinds),
        F.min("ts_s").alias("lo"), F.max("ts_s").alias("hi"),
    )
    return per_item.groupBy("user_id").agg(
        F.sum("event_count").cast("long").alias("event_count"),
        *[F.sum(n).cast("long").alias(n) for n in kinds],
        F.count(F.lit(1)).alias("item_count"),
        F.min("lo").alias("first_ts_s"),
        F.max("hi").alias("last_ts_s"),
    )


# Reference result of conversion_funnel in DuckDB SQL.
CONVERSION_FUNNEL_SQL = """
WITH m AS (SELECT * FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
agg AS (
  SELECT item_id,
         count(*) FILTER (WHERE behavior = 'pv') AS view_count,
         count(*) FILTER (WHERE behavior = 'cart') AS cart_count,
         count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
         count(*) FILTER (WHERE behavior = 'buy') AS buy_count,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewer_count,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyer_count
  FROM m GROUP BY item_id
)
SELECT *, CASE WHEN viewer_count = 0 THEN NULL ELSE buyer_count / viewer_count END AS buyer_view_ratio
FROM agg
"""


def run_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: views, carts, favourites, purchases, viewers, buyers and the buyer share."""
    kinds = {"view_count": PAGE_VIEW, "cart_count": CART, "fav_count": FAV, "buy_count": BUY}
    rows = _log(spark, data_dir).where(F.col("behavior").isin(*kinds.values()))
    per_user = rows.groupBy("item_id", "user_id").agg(*_behavior_counts(kinds))
    out = per_user.groupBy("item_id").agg(
        *[F.sum(n).cast("long").alias(n) for n in kinds],
        F.count_if(F.col("view_count") > 0).alias("viewer_count"),
        F.count_if(F.col("buy_count") > 0).alias("buyer_count"),
    )
    return out.withColumn(
        "buyer_view_ratio",
        F.when(F.col("viewer_count") > 0, F.col("buyer_count").cast("double") / F.col("viewer_count")),
    )


# Plausible event-time range of the log: the year 2024, in epoch seconds.
PLAUSIBLE_FROM_S = 1704067200
PLAUSIBLE_TO_S = 1735689600

# Reference result of event_time_outliers in DuckDB SQL (default range).
EVENT_TIME_OUTLIERS_SQL = f"""
SELECT user_id, item_id, category_id, behavior, ts_s,
       CASE WHEN ts_s < {PLAUSIBLE_FROM_S} THEN 'early' ELSE 'future' END AS reason
FROM behavior_log WHERE ts_s < {PLAUSIBLE_FROM_S} OR ts_s >= {PLAUSIBLE_TO_S}
"""


def run_event_time_outliers(
    spark: SparkSession, data_dir: str, lo_s: int = PLAUSIBLE_FROM_S, hi_s: int = PLAUSIBLE_TO_S
) -> DataFrame:
    """Rows whose event time is before ``lo_s`` ('early') or at or after ``hi_s`` ('future')."""
    if not lo_s < hi_s:
        raise ValueError("lo_s must be below hi_s")
    ts = F.col("ts_s")
    return _log(spark, data_dir).where((ts < lo_s) | (ts >= hi_s)).select(
        *EVENT_COLUMNS, F.when(ts < lo_s, F.lit("early")).otherwise(F.lit("future")).alias("reason")
    )


# Reference result of duplicate_events in DuckDB SQL.
DUPLICATE_EVENTS_SQL = """
SELECT user_id, item_id, category_id, behavior, ts_s, count(*) AS copies
FROM behavior_log GROUP BY ALL HAVING count(*) > 1
"""


def run_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated in all five columns, with their number of copies."""
    return (
        spread(_log(spark, data_dir), *EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# Reference result of hourly_behavior_counts in DuckDB SQL.
HOURLY_BEHAVIOR_COUNTS_SQL = """
SELECT CAST(floor(ts_s / 3600.0) AS BIGINT) * 3600 AS hour_start_s, behavior, count(*) AS event_count
FROM behavior_log GROUP BY 1, 2
"""


def run_hourly_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC hour and behaviour value exactly as written."""
    return _log(spark, data_dir).groupBy(
        tumbling_start_s(F.col("ts_s"), 3600).alias("hour_start_s"), "behavior"
    ).agg(F.count(F.lit(1)).alias("event_count"))


# Reference result of item_daily_views in DuckDB SQL.
ITEM_DAILY_VIEWS_SQL = """
SELECT CAST(floor(ts_s / 86400.0) AS BIGINT) * 86400 AS day_start_s, item_id,
       count(*) AS view_count, count(DISTINCT user_id) AS viewer_count
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1, 2
"""


def run_item_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and UTC day: views and distinct viewers."""
    views = _log(spark, data_dir).where(matches(F.col("behavior")))
    per_user = views.groupBy(
        tumbling_start_s(F.col("ts_s"), 86400).alias("day_start_s"), "item_id", "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day_start_s", "item_id").agg(
        F.sum("n").cast("long").alias("view_count"), F.count(F.lit(1)).alias("viewer_count")
    )


# Views by one user within one 5-minute pane at or above which the pane is a burst.
BURST_THRESHOLD = 10


def view_bursts_sql(threshold: int = BURST_THRESHOLD) -> str:
    """Reference result of view_bursts in DuckDB SQL."""
    return f"""
SELECT user_id, CAST(floor(ts_s / 300.0) AS BIGINT) * 300 AS pane_start_s,
       count(*) AS view_count, count(DISTINCT item_id) AS item_count
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1, 2 HAVING count(*) >= {int(threshold)}
"""


VIEW_BURSTS_SQL = view_bursts_sql()


def run_view_bursts(spark: SparkSession, data_dir: str, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """(user, pane) pairs with at least ``threshold`` views: crawler-like bursts."""
    if isinstance(threshold, bool) or not isinstance(threshold, int) or threshold < 1:
        raise ValueError(f"threshold must be a positive integer, got {threshold!r}")
    views = _log(spark, data_dir).where(matches(F.col("behavior")))
    placed = spread(
        views.select("user_id", tumbling_start_s(F.col("ts_s"), 300).alias("pane_start_s"), "item_id"), "user_id", "pane_start_s"
    )
    per_item = placed.groupBy("user_id", "pane_start_s", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return per_item.groupBy("user_id", "pane_start_s").agg(
        F.sum("n").cast("long").alias("view_count"), F.count(F.lit(1)).alias("item_count")
    ).where(F.col("view_count") >= threshold)


# Reference result of repeated_log_lines in DuckDB SQL.
REPEATED_LOG_LINES_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS file_count, min(line_id) AS first_line_id
FROM behavior_lines GROUP BY value HAVING count(*) > 1
"""


def run_repeated_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts found on more than one line, with copies, files and first line id."""
    lines = read_table(spark, data_dir, BEHAVIOR_LINES)
    per_file = lines.groupBy("value", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first")
    )
    return per_file.groupBy("value").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("file_count"),
        F.min("first").alias("first_line_id"),
    ).where(F.col("copies") > 1)


# Reference result of user_sessions in DuckDB SQL (gap of 1800 s).
USER_SESSIONS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) < 1800
                 THEN 0 ELSE 1 END AS new_s
  FROM behavior_log
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY ts_s
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT user_id, min(ts_s) AS session_start_s, max(ts_s) AS session_end_s, count(*) AS event_count,
       count(*) FILTER (WHERE behavior = 'pv') AS view_count, count(DISTINCT item_id) AS item_count
FROM s GROUP BY user_id, sid
"""


def sessions_summary(rows_with_sessions: DataFrame) -> DataFrame:
    """One row per (user, session) from the rows of :func:`assign_sessions`.

    Sessions that lie in one chunk are summed up where their rows are.  Only the
    others are placed anew, by item too, so that many tasks share a crawler's endless session.
    """
    inside = _summary_in_place(rows_with_sessions.where("not _crosses"))
    placed = spread(rows_with_sessions.where("_crosses"), "user_id", "session_start_s", "item_id")
    per_item = placed.groupBy("user_id", "session_start_s", "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(matches(F.col("behavior"))).alias("v"),
        F.max("ts_s").alias("hi"),
    )
    crossing = per_item.groupBy("user_id", "session_start_s").agg(
        F.max("hi").alias("session_end_s"),
        F.sum("n").cast("long").alias("event_count"),
        F.sum("v").cast("long").alias("view_count"),
        F.count(F.lit(1)).alias("item_count"),
    )
    return inside.unionByName(crossing)


def _summary_in_place(rows: DataFrame) -> DataFrame:
    """Sessions of one chunk each: running totals in the order of items, which are complete at a session's last row.

    A sort spills where tables of sessions and items would have to be held.
    """
    by_item = Window.partitionBy("user_id", "_chunk", "session_start_s").orderBy("item_id")
    so_far = by_item.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "user_id", "session_start_s",
        F.max("ts_s").over(so_far).alias("session_end_s"),
        F.count(F.lit(1)).over(so_far).alias("event_count"),
        F.count_if(matches(F.col("behavior"))).over(so_far).alias("view_count"),
        F.dense_rank().over(by_item).cast("long").alias("item_count"),
        F.lead(F.lit(False), 1, True).over(by_item).alias("is_last"),
    ).where("is_last").drop("is_last")


def run_user_sessions(
    spark: SparkSession, data_dir: str, gap_s: int = DEFAULT_GAP_S, chunk_s: int = DEFAULT_CHUNK_S
) -> DataFrame:
    """Sessions of each user split at idle gaps of ``gap_s`` seconds or more."""
    rows = _log(spark, data_dir).select("user_id", "item_id", "behavior", "ts_s")
    return sessions_summary(assign_sessions(rows, gap_s, chunk_s))
