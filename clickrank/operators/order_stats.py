"""Running maxima along an order, split into blocks so no group lands in one task.

For each row, ``prior_max`` is the largest value among rows that come
before it in its group's order.  The order is cut into blocks of
``block`` consecutive order positions; each block computes its own running
maximum, the block maxima get an exclusive prefix maximum per group (one row
per block, so small), and the two are combined.  A long group such as a
topic partition is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.windows import floor_div

DEFAULT_BLOCK = 100_000


def with_prior_max(
    df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
    block: int = DEFAULT_BLOCK, out: str = "prior_max",
) -> DataFrame:
    b = df.withColumn("_block", floor_div(F.col(order_col), block))
    w_in = Window.partitionBy(*group_cols, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    b = b.withColumn("_local", F.max(value_col).over(w_in))
    blocks = b.groupBy(*group_cols, "_block").agg(F.max(value_col).alias("_bmax"))
    w_blocks = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_bmax").over(w_blocks)).drop("_bmax")
    joined = b.join(blocks, on=[*group_cols, "_block"])
    return joined.withColumn(out, F.greatest("_local", "_before")).drop("_block", "_local", "_before")
