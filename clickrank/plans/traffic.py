"""Traffic of the web server and of the shop, per UTC hour.

Every job first counts per (hour, client) or (hour, page) with map-side
partial sums, then per hour.  A robot that makes a large share of the requests
is one row per hour after the first step.  Response sizes are summed up in
mergeable sketches, whose size does not grow with the number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.behavior import is_match
from clickrank.functions.windows import DEFAULT_SIZE_S, DEFAULT_SLIDE_S, tumbling_start_s
from clickrank.operators.counts import sliding_counts
from clickrank.operators.ranking import top_n
from clickrank.sources.tables import BEHAVIOR_LOG, read_table

HOUR_S = 3600

# A client that makes at least this share of all requests is a robot; at most 1 / share clients do.
ROBOT_SHARE = 0.01

# Reference result of run_shop_traffic in DuckDB SQL.
SHOP_TRAFFIC_SQL = """
WITH per_user AS (
  SELECT CAST(floor(ts_s / 3600.0) AS BIGINT) * 3600 AS hour_start_s, user_id,
         count(*) AS n, count(*) FILTER (WHERE behavior = 'pv') AS pv
  FROM behavior_log GROUP BY 1, 2
)
SELECT hour_start_s,
       sum(n) AS requests,
       sum(pv) AS page_views,
       count(*) AS visitors,
       count(*) FILTER (WHERE pv > 0) AS viewers,
       max(n) AS top_visitor_requests,
       max(n) / sum(n) AS top_visitor_share
FROM per_user GROUP BY hour_start_s
"""


def hourly_traffic(events: DataFrame, hour_s: int = HOUR_S) -> DataFrame:
    """Traffic per tumbling period of ``hour_s`` seconds of events with user_id, behavior, ts_s.

    Columns: hour_start_s, requests (all rows), page_views, visitors (distinct
    users with any request), viewers (distinct users with a page view),
    top_visitor_requests and top_visitor_share (busiest user's requests and
    their share of the period's requests).
    """
    per_user = events.groupBy(
        tumbling_start_s(F.col("ts_s"), hour_s).alias("hour_start_s"), "user_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_match(F.col("behavior"))).alias("pv"),
    )
    return per_user.groupBy("hour_start_s").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("pv").cast("long").alias("page_views"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("pv") > 0).alias("viewers"),
        F.max("n").alias("top_visitor_requests"),
    ).withColumn(
        "top_visitor_share", F.col("top_visitor_requests") / F.col("requests")
    )


def run_shop_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic of the whole behaviour log."""
    log = read_table(spark, data_dir, BEHAVIOR_LOG).select("user_id", "behavior", "ts_s")
    return hourly_traffic(log)


def page_path(url: Column) -> Column:
    """The page that an address names: without query, decoded, in lower case, without doubled or final slashes.

    Null for a null or empty address.  A path with broken percent codes is
    left encoded.
    """
    path = F.regexp_extract(url, r"^([^?#]*)", 1)
    # In a path, unlike in a query, a plus sign is no space.
    path = F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
    path = F.rtrim(F.regexp_replace(F.lower(path), "/+", "/"), F.lit("/"))
    return F.when(url != "", F.when(path == "", F.lit("/")).otherwise(path))


def is_static(path: Column) -> Column:
    """Whether a path names a file that belongs to a page, such as a style sheet, script, image or font."""
    return F.coalesce(path.rlike(r"\.(css|js|map|ico|png|jpe?g|gif|svg|webp|woff2?|ttf)$"), F.lit(False))


# The exact columns of access_statistics in DuckDB SQL.
ACCESS_STATISTICS_SQL = """
WITH requests AS (
  SELECT CAST(floor(epoch(ts) / 3600.0) AS BIGINT) * 3600 AS hour_start_s, *, count(*) OVER (PARTITION BY ip) AS of_client, count(*) OVER () AS total
  FROM access_log WHERE ip IS NOT NULL AND ts IS NOT NULL
), clients AS (SELECT hour_start_s, ip, count(user_id) AS known FROM requests GROUP BY ALL)
SELECT hour_start_s, count(*) AS requests, count(DISTINCT ip) AS clients, any_value(anonymous) AS anonymous_clients,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors, count(*) FILTER (WHERE status >= 500) AS server_errors,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE of_client >= 0.01 * total) AS robot_requests,
       coalesce(string_agg(DISTINCT ip, ',' ORDER BY ip) FILTER (WHERE of_client >= 0.01 * total), '') AS robots
FROM requests JOIN (SELECT hour_start_s, count(*) FILTER (WHERE known = 0) AS anonymous FROM clients GROUP BY 1) USING (hour_start_s)
GROUP BY hour_start_s
"""


def access_statistics(requests: DataFrame, robot_share: float = ROBOT_SHARE) -> DataFrame:
    """Traffic of each UTC hour of a web server's log with ip, user_id, ts, url, status and bytes.

    Columns: ``requests``; ``clients`` and those among them without any login
    (``anonymous_clients``); ``users``; ``static_files``, ``redirects``,
    ``client_errors`` and ``server_errors``; ``bytes`` sent; the median and the
    95th percentile of response sizes, with the sketch they come from, so that
    hours can be merged to longer periods (see :func:`merged_sizes`); and the
    requests and addresses of ``robots``.  Rows without address or time are
    left out.
    """
    known = requests.where(F.col("ip").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "hour_start_s", tumbling_start_s(F.unix_seconds(F.col("ts").cast("timestamp")), HOUR_S)
    )
    status = F.col("status")
    # One row per hour, client and user; the sizes of all clients share one sketch per hour.
    per_user = known.groupBy("hour_start_s", "ip", "user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_static(page_path(F.col("url")))).alias("static_files"),
        F.count_if(status.between(300, 399)).alias("redirects"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status >= 500).alias("server_errors"),
        F.sum("bytes").alias("bytes"),
    )
    sums = ["requests", "static_files", "redirects", "client_errors", "server_errors", "bytes"]
    users = per_user.where("user_id is not null").groupBy("hour_start_s", "user_id").agg(F.lit(1)).groupBy("hour_start_s").agg(F.count(F.lit(1)).alias("users"))
    per_client = per_user.groupBy("hour_start_s", "ip").agg(*(F.sum(c).alias(c) for c in sums), F.count("user_id").alias("logins"))
    clients = per_client.groupBy("ip").agg(F.sum("requests").alias("n"))
    total = clients.agg(F.sum("n")).scalar()
    robots = clients.where(F.col("n") >= total * robot_share).select("ip", F.lit(True).alias("robot"))
    hours = per_client.join(F.broadcast(robots), "ip", "left").groupBy("hour_start_s").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums),
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.col("logins") == 0).alias("anonymous_clients"),
        F.coalesce(F.sum(F.when(F.col("robot"), F.col("requests"))), F.lit(0)).alias("robot_requests"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("robot"), F.col("ip")))), ",").alias("robots"),
    )
    sizes = known.groupBy("hour_start_s").agg(F.kll_sketch_agg_bigint("bytes").alias("size_sketch"))
    return hours.join(users, "hour_start_s", "left").fillna(0, ["users"]).join(sizes, "hour_start_s").select(
        "hour_start_s", "requests", "clients", "anonymous_clients", "users", "static_files", "redirects", "client_errors", "server_errors", "bytes",
        *_quantiles(F.col("size_sketch")), "size_sketch", "robot_requests", "robots",
    )


def _quantiles(sketch: Column) -> list[Column]:
    filled = F.kll_sketch_get_n_bigint(sketch) > 0
    return [F.when(filled, F.kll_sketch_get_quantile_bigint(sketch, F.lit(q))).alias(name) for name, q in (("size_p50", 0.5), ("size_p95", 0.95))]


def merged_sizes(hours: DataFrame, period_s: int) -> DataFrame:
    """Response-size quantiles of longer periods, from the hourly sketches alone."""
    merged = hours.groupBy(tumbling_start_s(F.col("hour_start_s"), period_s).alias("start_s")).agg(F.kll_merge_agg_bigint("size_sketch").alias("sketch"))
    return merged.select("start_s", *_quantiles(F.col("sketch")))


def run_network_flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic of the web server."""
    return access_statistics(read_table(spark, data_dir, "access_log"))


def hot_pages(requests: DataFrame, n: int = 5, size_s: int = DEFAULT_SIZE_S, slide_s: int = DEFAULT_SLIDE_S) -> DataFrame:
    """The ``n`` pages requested most in every sliding window, whatever the spelling of their address.

    Only answered requests count (states below 400), and no static files.
    """
    pages = requests.where((F.col("status") < 400) & F.col("ts").isNotNull()).select(
        page_path(F.col("url")).alias("page"), F.unix_seconds(F.col("ts").cast("timestamp")).alias("ts_s")
    )
    counts = sliding_counts(pages.where(F.col("page").isNotNull() & ~is_static(F.col("page"))), ["page"], size_s, slide_s, count_col="request_count")
    ranked = top_n(counts, ["window_end_ms"], [F.desc("request_count"), F.asc("page")], n, rank_col="page_rank")
    return ranked.select("window_end_ms", "page_rank", "page", "request_count")


def run_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_pages(read_table(spark, data_dir, "access_log"))
