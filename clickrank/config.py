"""Session settings for running the jobs at scale.

``apply(builder)`` sets what the jobs rely on or benefit from:

* UTC session time zone, so dates, hours and report labels are UTC.
* Adaptive execution: partitions coalesced to an advisory size after each
  shuffle, small join sides broadcast only once their measured size is
  known, skewed join partitions split.
* Scan splits sized so a task reads a bounded slice of each file.
* RocksDB state store with changelog checkpointing for streaming state that
  outgrows executor memory (window counts, seen values, sessions).

``spark.checkpoint.dir`` must name shared storage; it is left to the
cluster's configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Add the settings to a session builder; ``shuffle_partitions`` sizes the initial shuffles.

    On a large cluster choose about total shuffle bytes / 128 MB: adaptive
    execution coalesces down from there but never splits up.  The number
    also fixes the state partitions of a streaming query at its first run.
    """
    for k, v in SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(int(shuffle_partitions)))
    return builder
