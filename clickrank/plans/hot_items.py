"""Hot items: the most viewed items of every sliding event-time window.

Every 5 minutes of event time, the 5 most viewed items of the past hour.  A
view is a row whose behaviour is exactly ``pv``; every view counts, repeated
rows too.  Windows are epoch aligned and half-open; ties are broken by
``item_id`` ascending so that the result is deterministic.

Plan: filter views and prune to (item_id, ts_s) at the scan, count per
(5-minute pane, item) with map-side partial aggregation, expand each pane
count into the 12 windows holding the pane, sum per (window, item), and keep
ranks 1..5 with a two-phase ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.behavior import PAGE_VIEW, matches
from clickrank.functions.windows import DEFAULT_SIZE_S, DEFAULT_SLIDE_S, check_window, pane_index
from clickrank.operators.counts import sliding_counts, spread, sum_panes
from clickrank.operators.ranking import top_n
from clickrank.sources.tables import BEHAVIOR_LOG, new_run_dir, read_table, write_and_read

HOT_ITEMS_COLUMNS = ["window_end_ms", "item_rank", "item_id", "view_count"]
DEFAULT_N = 5

# Reference result of hot_items in DuckDB SQL over the table behavior_log.
HOT_ITEMS_SQL = """
WITH views AS (
  SELECT item_id, CAST(floor(ts_s / 300.0) AS BIGINT) AS pane
  FROM behavior_log WHERE behavior = 'pv'
), counts AS (
  SELECT (pane + i) * 300000 AS window_end_ms, item_id, count(*) AS view_count
  FROM views, range(1, 13) AS r(i)
  GROUP BY 1, 2
), ranked AS (
  SELECT window_end_ms,
         CAST(row_number() OVER (PARTITION BY window_end_ms
                                 ORDER BY view_count DESC, item_id) AS INTEGER) AS item_rank,
         item_id, view_count
  FROM counts
)
SELECT window_end_ms, item_rank, item_id, view_count FROM ranked WHERE item_rank <= 5
"""


def item_view_counts(
    events: DataFrame,
    behavior: str = PAGE_VIEW,
    size_s: int = DEFAULT_SIZE_S,
    slide_s: int = DEFAULT_SLIDE_S,
    key: str = "item_id",
    count_col: str = "view_count",
) -> DataFrame:
    """(window_end_ms, key, count) for rows whose behaviour is exactly ``behavior``."""
    views = events.where(matches(F.col("behavior"), behavior)).select(key, "ts_s")
    return sliding_counts(views, [key], size_s, slide_s, count_col=count_col)


def hot_items(
    events: DataFrame,
    behavior: str = PAGE_VIEW,
    size_s: int = DEFAULT_SIZE_S,
    slide_s: int = DEFAULT_SLIDE_S,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Top ``n`` items per sliding window: window_end_ms, item_rank, item_id, view_count."""
    check_window(size_s, slide_s)
    return rank_items(item_view_counts(events, behavior, size_s, slide_s), n)


def rank_items(counts: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` items with the highest ``view_count`` of each window, smaller ids first."""
    ranked = top_n(
        counts, ["window_end_ms"], [F.col("view_count").desc(), F.col("item_id").asc()], n
    )
    return ranked.select(*HOT_ITEMS_COLUMNS)


def write_ranked(spark: SparkSession, ranked: DataFrame, name: str) -> DataFrame:
    """Write ranked rows as a table in a fresh run folder and return it read back."""
    return write_and_read(ranked, new_run_dir(spark, name))


def run_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items of the stored behaviour log, written as a table."""
    return write_ranked(spark, hot_items(read_table(spark, data_dir, BEHAVIOR_LOG)), "hot_items")


def run_hot_items_param(
    spark: SparkSession,
    data_dir: str,
    behavior: str = PAGE_VIEW,
    size_s: int = DEFAULT_SIZE_S,
    slide_s: int = DEFAULT_SLIDE_S,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Hot items with behaviour, window size, slide and N as parameters.

    Parameters are checked before anything is read.  Panes are
    ``gcd(size_s, slide_s)`` long, so any size and slide are exact.
    """
    check_window(size_s, slide_s)
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    if not isinstance(behavior, str):
        raise ValueError("behavior must be a string")
    events = read_table(spark, data_dir, BEHAVIOR_LOG)
    return hot_items(events, behavior, size_s, slide_s, n)


def _views(events: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    return events.where(matches(F.col("behavior"), behavior))


def _rank_items(counts: DataFrame, n: int = DEFAULT_N, count_col: str = "view_count") -> DataFrame:
    return top_n(counts, ["window_end_ms"], [F.col(count_col).desc(), F.col("item_id").asc()], n)


# Reference result of hot_items_with_ties in DuckDB SQL.
HOT_ITEMS_WITH_TIES_SQL = """
WITH counts AS (
  SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300000 AS window_end_ms, item_id,
         count(*) AS view_count
  FROM behavior_log, range(1, 13) AS r(i) WHERE behavior = 'pv' GROUP BY 1, 2
), ranked AS (
  SELECT window_end_ms, item_id,
         CAST(rank() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC) AS INTEGER) AS item_rank,
         view_count
  FROM counts
)
SELECT * FROM ranked WHERE item_rank <= 5
"""


def run_hot_items_with_ties(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Top items per window keeping every item tied at the cut (competition rank)."""
    from clickrank.operators.ranking import top_n_with_ties

    counts = item_view_counts(read_table(spark, data_dir, BEHAVIOR_LOG))
    ranked = top_n_with_ties(counts, ["window_end_ms"], [F.col("view_count").desc()], n)
    return ranked.select("window_end_ms", "item_id", "item_rank", "view_count")


# Reference result of hot_items_deduplicated in DuckDB SQL.
HOT_ITEMS_DEDUPLICATED_SQL = """
WITH rows AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts_s FROM behavior_log),
counts AS (
  SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300000 AS window_end_ms, item_id,
         count(*) AS view_count
  FROM rows, range(1, 13) AS r(i) WHERE behavior = 'pv' GROUP BY 1, 2
), ranked AS (
  SELECT window_end_ms,
         CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS item_rank,
         item_id, view_count
  FROM counts
)
SELECT * FROM ranked WHERE item_rank <= 5
"""


def run_hot_items_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items where rows repeated in all five columns count once.

    Only views can count, so the de-duplication runs on view rows alone,
    keyed by the four columns that still vary (behaviour is ``pv`` in all).
    """
    views = _views(read_table(spark, data_dir, BEHAVIOR_LOG)).select(
        "user_id", "item_id", "category_id", "ts_s"
    ).distinct()
    counts = sliding_counts(views, ["item_id"])
    return _rank_items(counts).select(*HOT_ITEMS_COLUMNS)


# Reference result of hot_items_distinct_viewers in DuckDB SQL.
HOT_ITEMS_DISTINCT_VIEWERS_SQL = """
WITH counts AS (
  SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300000 AS window_end_ms, item_id,
         count(DISTINCT user_id) AS viewer_count
  FROM behavior_log, range(1, 13) AS r(i) WHERE behavior = 'pv' GROUP BY 1, 2
), ranked AS (
  SELECT window_end_ms,
         CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY viewer_count DESC, item_id) AS INTEGER) AS item_rank,
         item_id, viewer_count
  FROM counts
)
SELECT * FROM ranked WHERE item_rank <= 5
"""


def run_hot_items_distinct_viewers(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Top items per window by the number of distinct users who viewed them."""
    from clickrank.operators.counts import sliding_distinct_counts

    views = _views(read_table(spark, data_dir, BEHAVIOR_LOG))
    counts = sliding_distinct_counts(views, ["item_id"], "user_id", count_col="viewer_count")
    ranked = _rank_items(counts, n, "viewer_count")
    return ranked.select("window_end_ms", "item_rank", "item_id", "viewer_count")


# Reference result of item_rank_movement in DuckDB SQL.
ITEM_RANK_MOVEMENT_SQL = f"""
WITH hot AS ({HOT_ITEMS_SQL})
SELECT h.window_end_ms, h.item_rank, h.item_id, h.view_count,
       p.item_rank AS previous_rank, p.item_rank - h.item_rank AS rank_change
FROM hot h LEFT JOIN hot p
  ON p.window_end_ms = h.window_end_ms - 300000 AND p.item_id = h.item_id
"""


def rank_movement(hot: DataFrame, slide_ms: int = 300_000) -> DataFrame:
    """Each ranked row with the item's rank in the window ``slide_ms`` earlier.

    Each ranked row is emitted twice, as itself and as the previous-window
    rank of the next window, and one aggregate per (window, item) pairs them:
    one shuffle and no join.
    """
    cur = hot.select(
        "window_end_ms", "item_id", "item_rank", "view_count",
        F.lit(None).cast("int").alias("previous_rank"),
    )
    prev = hot.select(
        (F.col("window_end_ms") + F.lit(slide_ms)).alias("window_end_ms"), "item_id",
        F.lit(None).cast("int").alias("item_rank"), F.lit(None).cast("long").alias("view_count"),
        F.col("item_rank").alias("previous_rank"),
    )
    paired = cur.unionByName(prev).groupBy("window_end_ms", "item_id").agg(
        F.max("item_rank").alias("item_rank"),
        F.max("view_count").alias("view_count"),
        F.max("previous_rank").alias("previous_rank"),
    )
    return paired.where(F.col("item_rank").isNotNull()).select(
        "window_end_ms", "item_rank", "item_id", "view_count", "previous_rank",
        (F.col("previous_rank") - F.col("item_rank")).cast("int").alias("rank_change"),
    )


def run_item_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_movement(hot_items(read_table(spark, data_dir, BEHAVIOR_LOG)))


# Reference result of item_top_history in DuckDB SQL.
ITEM_TOP_HISTORY_SQL = f"""
WITH hot AS ({HOT_ITEMS_SQL})
SELECT item_id, count(*) AS window_count, CAST(min(item_rank) AS INTEGER) AS best_rank,
       min(window_end_ms) AS first_window_end_ms, max(window_end_ms) AS last_window_end_ms,
       max(view_count) AS max_view_count
FROM hot GROUP BY item_id
"""


def run_item_top_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: windows ranked in, best rank, first and last such window, top count."""
    hot = hot_items(read_table(spark, data_dir, BEHAVIOR_LOG))
    return hot.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("window_count"),
        F.min("item_rank").cast("int").alias("best_rank"),
        F.min("window_end_ms").alias("first_window_end_ms"),
        F.max("window_end_ms").alias("last_window_end_ms"),
        F.max("view_count").alias("max_view_count"),
    )


def run_hot_items_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items where case, spacing, zero-width and full-width variants of ``pv`` count."""
    from clickrank.functions.behavior import with_lenient_view

    events = read_table(spark, data_dir, BEHAVIOR_LOG)
    rows = events.select(pane_index(F.col("ts_s"), DEFAULT_SLIDE_S).alias("pane"), "item_id", "behavior")
    spelled = spread(rows, "pane", "item_id").groupBy("pane", "item_id", "behavior").agg(F.count(F.lit(1)).alias("n"))
    counts = sum_panes(with_lenient_view(spelled).where("is_view"), ["item_id"])
    return _rank_items(counts).select(*HOT_ITEMS_COLUMNS)


# Reference result of hot_items_by_behavior in DuckDB SQL.
HOT_ITEMS_BY_BEHAVIOR_SQL = """
WITH counts AS (
  SELECT behavior, (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300000 AS window_end_ms, item_id,
         count(*) AS event_count
  FROM behavior_log, range(1, 13) AS r(i) WHERE behavior IN ('cart', 'fav', 'buy') GROUP BY 1, 2, 3
), ranked AS (
  SELECT behavior, window_end_ms,
         CAST(row_number() OVER (PARTITION BY behavior, window_end_ms
                                 ORDER BY event_count DESC, item_id) AS INTEGER) AS item_rank,
         item_id, event_count
  FROM counts
)
SELECT * FROM ranked WHERE item_rank <= 5
"""


def run_hot_items_by_behavior(
    spark: SparkSession, data_dir: str, behaviors: tuple[str, ...] = ("cart", "fav", "buy")
) -> DataFrame:
    """Top items per window for each of the other behaviours, in one pass."""
    events = read_table(spark, data_dir, BEHAVIOR_LOG)
    rows = events.where(F.col("behavior").isin(*behaviors)).select("behavior", "item_id", "ts_s")
    counts = sliding_counts(rows, ["behavior", "item_id"], count_col="event_count")
    ranked = top_n(
        counts, ["behavior", "window_end_ms"],
        [F.col("event_count").desc(), F.col("item_id").asc()], DEFAULT_N,
    )
    return ranked.select("behavior", "window_end_ms", "item_rank", "item_id", "event_count")


def _tumbling_sql(length_s: int) -> str:
    return f"""
WITH counts AS (
  SELECT (CAST(floor(ts_s / {length_s}.0) AS BIGINT) + 1) * {length_s * 1000} AS window_end_ms,
         item_id, count(*) AS view_count
  FROM behavior_log WHERE behavior = 'pv' GROUP BY 1, 2
), ranked AS (
  SELECT window_end_ms,
         CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS item_rank,
         item_id, view_count
  FROM counts
)
SELECT * FROM ranked WHERE item_rank <= 5
"""


# Reference results of hot_items_hourly and hot_items_daily in DuckDB SQL.
HOT_ITEMS_HOURLY_SQL = _tumbling_sql(3600)
HOT_ITEMS_DAILY_SQL = _tumbling_sql(86400)


def run_hot_items_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top items per whole UTC hour (tumbling windows)."""
    return hot_items(read_table(spark, data_dir, BEHAVIOR_LOG), size_s=3600, slide_s=3600)


def run_hot_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top items per UTC day."""
    return hot_items(read_table(spark, data_dir, BEHAVIOR_LOG), size_s=86400, slide_s=86400)


# Reference result of hot_categories in DuckDB SQL.
HOT_CATEGORIES_SQL = """
WITH counts AS (
  SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300000 AS window_end_ms, category_id,
         count(*) AS view_count
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT window_end_ms,
         CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, category_id) AS INTEGER) AS category_rank,
         category_id, view_count
  FROM counts
)
SELECT * FROM ranked WHERE category_rank <= 5
"""


def run_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top item categories per sliding window."""
    events = read_table(spark, data_dir, BEHAVIOR_LOG)
    views = _views(events).where(F.col("category_id").isNotNull()).select("category_id", "ts_s")
    counts = sliding_counts(views, ["category_id"])
    ranked = top_n(
        counts, ["window_end_ms"], [F.col("view_count").desc(), F.col("category_id").asc()],
        DEFAULT_N, rank_col="category_rank",
    )
    return ranked.select("window_end_ms", "category_rank", "category_id", "view_count")


# Reference result of hot_items_per_category in DuckDB SQL.
HOT_ITEMS_PER_CATEGORY_SQL = """
WITH counts AS (
  SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300000 AS window_end_ms, category_id, item_id,
         count(*) AS view_count
  FROM behavior_log, range(1, 13) AS r(i) WHERE behavior = 'pv' GROUP BY 1, 2, 3
), ranked AS (
  SELECT window_end_ms, category_id,
         CAST(row_number() OVER (PARTITION BY window_end_ms, category_id
                                 ORDER BY view_count DESC, item_id) AS INTEGER) AS item_rank,
         item_id, view_count
  FROM counts
)
SELECT * FROM ranked WHERE item_rank <= 5
"""


def run_hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top items of each category per sliding window; null categories form one group."""
    views = _views(read_table(spark, data_dir, BEHAVIOR_LOG)).select("category_id", "item_id", "ts_s")
    counts = sliding_counts(views, ["category_id", "item_id"], ranked_by=["category_id"])
    ranked = top_n(
        counts, ["block", "window_end_ms", "category_id"],
        [F.col("view_count").desc(), F.col("item_id").asc()], DEFAULT_N,
    )
    return ranked.select("window_end_ms", "category_id", "item_rank", "item_id", "view_count")


# Reference result of top_items_overall in DuckDB SQL.
TOP_ITEMS_OVERALL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, item_id) AS INTEGER) AS item_rank,
       item_id, view_count
FROM (SELECT item_id, count(*) AS view_count FROM behavior_log WHERE behavior = 'pv' GROUP BY 1)
ORDER BY view_count DESC, item_id LIMIT 5
"""


def run_top_items_overall(spark: SparkSession, data_dir: str, k: int = DEFAULT_N) -> DataFrame:
    """The k most viewed items over the whole log.

    Planned as a per-partition top-k and a merge of k rows per partition,
    never a global sort of all items.
    """
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    from pyspark.sql import Window

    counts = _views(read_table(spark, data_dir, BEHAVIOR_LOG)).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("view_count")
    )
    top = counts.orderBy(F.col("view_count").desc(), F.col("item_id").asc()).limit(k)
    w = Window.orderBy(F.col("view_count").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("item_rank"), "item_id", "view_count")


# Reference result of rising_items in DuckDB SQL.
RISING_ITEMS_SQL = """
WITH panes AS (
  SELECT CAST(floor(ts_s / 300.0) AS BIGINT) AS pane, item_id, count(*) AS n
  FROM behavior_log WHERE behavior = 'pv' GROUP BY 1, 2
), gains AS (
  SELECT window_end_ms, item_id, sum(d) AS gain, sum(CASE WHEN d > 0 THEN d ELSE 0 END) AS new_views
  FROM (SELECT (pane + 1) * 300000 AS window_end_ms, item_id, n AS d FROM panes
        UNION ALL
        SELECT (pane + 13) * 300000, item_id, -n FROM panes)
  GROUP BY 1, 2
), ranked AS (
  SELECT window_end_ms,
         CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY gain DESC, item_id) AS INTEGER) AS item_rank,
         item_id, gain AS view_gain, new_views
  FROM gains WHERE gain > 0
)
SELECT * FROM ranked WHERE item_rank <= 5
"""


def rising_items(events: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Per sliding hour, the n items whose views grew most over the window 5 minutes earlier.

    Consecutive windows share all but one pane at each end, so an item's
    gain is its views in the newest pane minus its views in the pane that
    fell out.  Each pane count is therefore used twice (+ for the window it
    opens, - for the window it leaves), instead of twelve times.
    """
    from clickrank.functions.windows import pane_index

    views = _views(events).select("item_id", "ts_s")
    panes = views.groupBy(pane_index(F.col("ts_s"), DEFAULT_SLIDE_S).alias("pane"), "item_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    steps = DEFAULT_SIZE_S // DEFAULT_SLIDE_S
    enter = panes.select(((F.col("pane") + 1) * F.lit(DEFAULT_SLIDE_S * 1000)).alias("window_end_ms"), "item_id", F.col("n").alias("d"))
    leave = panes.select(((F.col("pane") + 1 + steps) * F.lit(DEFAULT_SLIDE_S * 1000)).alias("window_end_ms"), "item_id", (-F.col("n")).alias("d"))
    gains = enter.unionByName(leave).groupBy("window_end_ms", "item_id").agg(
        F.sum("d").cast("long").alias("view_gain"),
        F.sum(F.greatest(F.col("d"), F.lit(0))).cast("long").alias("new_views"),
    )
    ranked = top_n(gains.where(F.col("view_gain") > 0), ["window_end_ms"],
                   [F.col("view_gain").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end_ms", "item_rank", "item_id", "view_gain", "new_views")


def run_rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising items of the stored behaviour log."""
    return rising_items(read_table(spark, data_dir, BEHAVIOR_LOG))
