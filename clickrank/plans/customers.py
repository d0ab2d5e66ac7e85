"""Whom to address, and about what: carts left behind and groups of users with similar activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.behavior import BUY, CART, FAV, PAGE_VIEW
from clickrank.functions.windows import floor_div
from clickrank.sources.tables import BEHAVIOR_LOG, new_run_dir, read_table, write_and_read

REMINDER_S = 1_710_201_600  # 2024-03-12 00:00 UTC
WAIT_S = 86_400
SEGMENTS = 5
STARTS = 4
_COUNTS = ["view_count", "interest_count", "buy_count", "day_count"]

ABANDONED_CARTS_SQL = """
WITH ev AS (SELECT * FROM behavior_log WHERE ts_s <= 1710201600 AND user_id IS NOT NULL AND item_id IS NOT NULL),
carts AS (SELECT user_id, item_id, max(ts_s) AS cart_ts_s FROM ev WHERE behavior = 'cart' GROUP BY ALL)
SELECT user_id, item_id, cart_ts_s FROM carts c
WHERE cart_ts_s <= 1710201600 - 86400 AND NOT EXISTS (
  SELECT 1 FROM ev b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts_s >= c.cart_ts_s
)
"""


def abandoned_carts(events: DataFrame, now_s: int = REMINDER_S, wait_s: int = WAIT_S) -> DataFrame:
    """Items put in the cart at least ``wait_s`` seconds before ``now_s`` and not bought since, with the latest such time.

    Rows later than ``now_s`` have not happened yet.  Behaviours are compared exactly.
    """
    past = events.where(F.col("behavior").isin(CART, BUY) & (F.col("ts_s") <= now_s) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    last = past.groupBy("user_id", "item_id").agg(
        *(F.max(F.when(F.col("behavior") == b, F.col("ts_s"))).alias(name) for b, name in ((CART, "cart_ts_s"), (BUY, "buy_ts_s")))
    )
    unbought = F.col("buy_ts_s").isNull() | (F.col("buy_ts_s") < F.col("cart_ts_s"))
    return last.where((F.col("cart_ts_s") <= now_s - wait_s) & unbought).drop("buy_ts_s")


def run_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandoned_carts(read_table(spark, data_dir, BEHAVIOR_LOG))


def user_segments(events: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Split all users into ``k`` segments of similar activity, numbered from 1.

    Users are compared by the logarithms of their counts of views, carts and
    favourites, purchases, and active days, each scaled to unit deviation.
    Users with equal counts are one weighted point of the k-means fit; of
    several starts the closest fit is taken.  An empty table has no segments.
    """
    kind = F.col("behavior")
    days = events.where("user_id is not null").groupBy("user_id", floor_div(F.col("ts_s"), 86_400).alias("day")).agg(
        F.count_if(kind == PAGE_VIEW).alias("views"), F.count_if(kind.isin(CART, FAV)).alias("interests"), F.count_if(kind == BUY).alias("buys")
    )
    users = days.groupBy("user_id").agg(*(F.sum(c).alias(n) for c, n in zip(("views", "interests", "buys"), _COUNTS)), F.count("day").alias("day_count"))
    users = write_and_read(users, new_run_dir(events.sparkSession, "user-counts"))
    logs = [F.log1p(c) for c in _COUNTS]
    spread = users.agg(*(F.avg(x) for x in logs), *(F.stddev_pop(x) for x in logs)).first()
    if spread[0] is None:
        return users.select("user_id", F.lit(0).alias("segment"), *_COUNTS)
    scaled = [((x - mean) / (deviation or 1.0)).alias(f"{c}_scaled") for x, c, mean, deviation in zip(logs, _COUNTS, spread[:4], spread[4:])]
    vector = VectorAssembler(inputCols=[f"{c}_scaled" for c in _COUNTS], outputCol="features")
    points = vector.transform(users.groupBy(*_COUNTS).agg(F.count(F.lit(1)).cast("double").alias("weight")).select("*", *scaled)).select("features", "weight")
    points = write_and_read(points, new_run_dir(events.sparkSession, "user-points"))
    fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, solver="row", weightCol="weight").fit(points) for seed in range(STARTS)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost).setPredictionCol("nearest")
    return best.transform(vector.transform(users.select("*", *scaled))).select("user_id", (F.col("nearest") + 1).alias("segment"), *_COUNTS)


def run_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_segments(read_table(spark, data_dir, BEHAVIOR_LOG))
