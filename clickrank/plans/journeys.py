"""What users do next, and what brought them: recommendations and credit for marketing channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.behavior import matches
from clickrank.operators.chains import latest_before, steps
from clickrank.operators.ranking import top_n
from clickrank.operators.sessions import DEFAULT_GAP_S
from clickrank.sources.tables import BEHAVIOR_LOG, read_table

NEXT_VIEWED_ITEMS_SQL = """
WITH views AS (SELECT DISTINCT user_id, item_id, ts_s FROM behavior_log WHERE behavior = 'pv'),
neighbours AS (
  SELECT lag(item_id) OVER w AS item_id, item_id AS next_item_id, ts_s - lag(ts_s) OVER w AS apart_s
  FROM views WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, item_id)
), counts AS (
  SELECT item_id, next_item_id, count(*) AS step_count FROM neighbours
  WHERE apart_s < 1800 AND item_id <> next_item_id GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY step_count DESC, next_item_id) AS INTEGER) AS next_rank,
       next_item_id, step_count
FROM counts QUALIFY next_rank <= 5
"""


def next_viewed_items(events: DataFrame, n: int = 5, gap_s: int = DEFAULT_GAP_S) -> DataFrame:
    """For each item, the ``n`` items that its viewers most often open next, less than ``gap_s`` seconds later."""
    views = events.where(matches(F.col("behavior")) & F.col("user_id").isNotNull())
    counts = steps(views, "item_id", gap_s).groupBy("item_id", F.col("next").alias("next_item_id")).agg(F.count(F.lit(1)).alias("step_count"))
    ranked = top_n(counts, ["item_id"], [F.desc("step_count"), F.asc("next_item_id")], n, rank_col="next_rank")
    return ranked.select("item_id", "next_rank", "next_item_id", "step_count")


def run_next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_viewed_items(read_table(spark, data_dir, BEHAVIOR_LOG))


CHANNEL_PURCHASE_ATTRIBUTION_SQL = """
WITH clicks AS (
  SELECT user_id, ts_s, min(channel) AS channel FROM marketing_events
  WHERE behavior = 'click' AND channel IS NOT NULL GROUP BY ALL
)
SELECT channel, count(*) AS purchase_count, count(DISTINCT b.user_id) AS buyer_count
FROM (SELECT user_id, ts_s FROM behavior_log WHERE behavior = 'buy') b
ASOF LEFT JOIN clicks c ON b.user_id = c.user_id AND b.ts_s >= c.ts_s
GROUP BY channel
"""


def channel_purchase_attribution(marketing: DataFrame, events: DataFrame) -> DataFrame:
    """Purchases and buyers of each marketing channel; a purchase counts for the channel its buyer clicked last.

    Clicks and purchases are compared by their exact words.  Of several
    channels clicked in the same second the first in code point order counts;
    purchases without an earlier click count for a null channel.
    """
    clicks = marketing.where((F.col("behavior") == "click") & F.col("channel").isNotNull()).select("user_id", "ts_s", "channel", F.lit(0).alias("n"))
    buys = events.where(F.col("behavior") == "buy").select("user_id", "ts_s", F.lit(None).cast("string").alias("channel"), F.lit(1).alias("n"))
    seconds = clicks.unionByName(buys).groupBy("user_id", "ts_s").agg(F.min("channel").alias("clicked"), F.sum("n").alias("n"))
    credited = latest_before(seconds, "clicked", "channel").where("n > 0")
    per_buyer = credited.groupBy("channel", "user_id").agg(F.sum("n").alias("n"))
    return per_buyer.groupBy("channel").agg(F.sum("n").alias("purchase_count"), F.count("user_id").alias("buyer_count"))


def run_channel_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_purchase_attribution(read_table(spark, data_dir, "marketing_events"), read_table(spark, data_dir, BEHAVIOR_LOG))
