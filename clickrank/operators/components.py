"""Connected components of a link table, found by star contraction.

Each round hangs every node's larger neighbours on its smallest one, then does
the same with the smaller neighbours, until every component is a star around
its smallest node.  Nodes with many links are aggregated before the shuffle;
no component and no neighbour list is ever gathered in one place.  Each round
is written to the shared folder, so lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.sources.tables import new_run_dir, write_and_read


# Rounds on few links would otherwise spend their time on starting tasks and writing tiny files.
LINKS_PER_TASK = 200_000


def _stored(links: DataFrame, count: int | None = None) -> DataFrame:
    """``links`` written and read back; ``count`` says about how many there are, if that is known."""
    if count is not None:
        links = links.coalesce(max(links.sparkSession.sparkContext.defaultParallelism, count // LINKS_PER_TASK + 1))
    return write_and_read(links, new_run_dir(links.sparkSession, "links"))


def _least(links: DataFrame) -> DataFrame:
    """The smallest ``b`` of every node ``a``, as ``root``."""
    return links.groupBy("a").agg(F.min("b").alias("root")).hint("merge")


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest neighbour it has, or to itself."""
    least = _least(links).withColumnRenamed("a", "b")
    return links.join(least, "b", "left").select("a", F.coalesce("root", "b").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; no link is repeated before that."""
    links = links.repartition("a").distinct()
    return links.join(_least(links), "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it is connected with, for every linked node.

    ``links`` has two columns of one orderable type.  Links with a null end
    and links of a node to itself count for nothing; an empty table gives an
    empty one.
    """
    links = links.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.col("a").isNull() | F.col("b").isNull())
    links = links.toDF("a", "b", "open").where("not open and a > b").drop("open").distinct()
    links, before = _stored(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        larger = _stored(_hang_larger(links), state[0])
        links, before = _stored(_hang_smaller(larger), state[0]), state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
