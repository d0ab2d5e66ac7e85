"""Per-window statistics behind the ranking: counts, item lists, visitors, panes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.behavior import matches
from clickrank.functions.windows import (
    DEFAULT_SIZE_S,
    DEFAULT_SLIDE_S,
    pane_index,
    pane_length,
)
from clickrank.operators.counts import (
    expand_panes_to_windows,
    pane_counts,
    sliding_distinct_counts,
)
from clickrank.operators.ranking import ordered_list, top_n
from clickrank.plans.hot_items import HOT_ITEMS_COLUMNS, item_view_counts
from clickrank.sources.tables import BEHAVIOR_LOG, read_table

_WINDOW_COUNTS_CTE = """
counts AS (
  SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300000 AS window_end_ms, item_id,
         count(*) AS view_count
  FROM behavior_log, range(1, 13) AS r(i) WHERE behavior = 'pv' GROUP BY 1, 2
)"""

# Reference result of item_view_counts in DuckDB SQL.
ITEM_VIEW_COUNTS_SQL = f"WITH {_WINDOW_COUNTS_CTE} SELECT window_end_ms, item_id, view_count FROM counts"


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BEHAVIOR_LOG).where(matches(F.col("behavior")))


def run_item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's views in every sliding one-hour window, every 5 minutes."""
    return item_view_counts(read_table(spark, data_dir, BEHAVIOR_LOG)).select(
        "window_end_ms", "item_id", "view_count"
    )


def run_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view rows with their event time as a timestamp."""
    return _views(spark, data_dir).select(
        "user_id", "item_id", "ts_s", F.timestamp_seconds("ts_s").alias("event_time")
    )


def run_window_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, every viewed item with its count, by count descending then item.

    The list is the result itself, so it holds all of a window's items.
    """
    counts = item_view_counts(read_table(spark, data_dir, BEHAVIOR_LOG))
    order = {"view_count": "descending", "item_id": "ascending"}
    return ordered_list(counts, ["window_end_ms"], ["item_id", "view_count"], order, "items")


# Reference result of window_page_views in DuckDB SQL.
WINDOW_PAGE_VIEWS_SQL = f"""
WITH {_WINDOW_COUNTS_CTE}
SELECT window_end_ms, sum(view_count)::BIGINT AS view_count, count(*) AS item_count
FROM counts GROUP BY 1
"""


def run_window_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total views and distinct viewed items per sliding window."""
    counts = item_view_counts(read_table(spark, data_dir, BEHAVIOR_LOG))
    return counts.groupBy("window_end_ms").agg(
        F.sum("view_count").cast("long").alias("view_count"),
        F.count(F.lit(1)).alias("item_count"),
    )


# Reference result of window_unique_visitors in DuckDB SQL.
WINDOW_UNIQUE_VISITORS_SQL = """
SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300000 AS window_end_ms,
       count(DISTINCT user_id) AS visitor_count
FROM behavior_log, range(1, 13) AS r(i) WHERE behavior = 'pv' GROUP BY 1
"""


def run_window_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per sliding window."""
    return sliding_distinct_counts(
        _views(spark, data_dir), [], "user_id", count_col="visitor_count"
    )


# Sketch size of the approximate visitor count: 2^14 registers, a relative
# standard error near 0.8%.
HLL_LG_K = 14


def run_window_unique_visitors_approx(
    spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Approximate distinct page-viewing users per sliding window.

    One HyperLogLog sketch per 5-minute pane; a window's estimate is the union
    of its 12 pane sketches.  Sketches are mergeable, so the union is exact
    with respect to the panes and independent of row order and partitioning.
    """
    g = pane_length(DEFAULT_SIZE_S, DEFAULT_SLIDE_S)
    panes = _views(spark, data_dir).groupBy(pane_index(F.col("ts_s"), g).alias("pane")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch")
    )
    windows = expand_panes_to_windows(panes, DEFAULT_SIZE_S, DEFAULT_SLIDE_S, g)
    return windows.groupBy("window_end_ms").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(1))
        .cast("long")
        .alias("visitor_estimate")
    )


# Reference result of item_pane_counts in DuckDB SQL.
ITEM_PANE_COUNTS_SQL = """
SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + 1) * 300000 AS pane_end_ms, item_id,
       count(*) AS view_count
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1, 2
"""


def run_item_pane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item in each 5-minute tumbling pane."""
    panes = pane_counts(_views(spark, data_dir), ["item_id"], DEFAULT_SLIDE_S)
    return panes.select(
        ((F.col("pane") + 1) * F.lit(DEFAULT_SLIDE_S * 1000)).cast("long").alias("pane_end_ms"),
        "item_id",
        F.col("n").alias("view_count"),
    )


# Share of a pane's views below which an item's pane count may be left out of
# the approximate ranking; bounds each reported count's error by this share of
# the window's views.
APPROX_ERROR_SHARE = 0.01


def run_hot_items_approx(
    spark: SparkSession, data_dir: str, error_share: float = APPROX_ERROR_SHARE
) -> DataFrame:
    """Approximate hot items with each count off by at most ``error_share`` of the window's views.

    Per pane, only heavy items are kept: those holding at least
    ``error_share`` of the pane's views, plus the pane's most viewed item so
    that every window keeps a row.  A kept item's window count misses at most
    its light panes, fewer than ``error_share`` of each pane's views, hence
    fewer than ``error_share`` of the window's views.  Each pane keeps at most
    ``1 / error_share`` items (plus ties at the top), so the expansion into
    windows and the ranking shuffle no longer grow with the catalogue.
    """
    g = pane_length(DEFAULT_SIZE_S, DEFAULT_SLIDE_S)
    panes = pane_counts(_views(spark, data_dir), ["item_id"], g)
    totals = panes.groupBy("pane").agg(F.sum("n").alias("pane_views"), F.max("n").alias("pane_max"))
    heavy = (
        panes.join(totals, "pane")
        .where((F.col("n") >= F.col("pane_views") * F.lit(error_share)) | (F.col("n") == F.col("pane_max")))
        .select("pane", "item_id", "n")
    )
    counts = (
        expand_panes_to_windows(heavy, DEFAULT_SIZE_S, DEFAULT_SLIDE_S, g)
        .groupBy("window_end_ms", "item_id")
        .agg(F.sum("n").cast("long").alias("view_count"))
    )
    ranked = top_n(counts, ["window_end_ms"], [F.col("view_count").desc(), F.col("item_id").asc()], 5)
    return ranked.select(*HOT_ITEMS_COLUMNS)
