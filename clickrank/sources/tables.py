"""Stored tables and the shared working folder.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder.  Results and stream state go to a fresh folder under the cluster's
shared ``spark.checkpoint.dir``, never to a machine-local path, so that a
job survives the loss of any executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BEHAVIOR_LOG = "behavior_log"
BEHAVIOR_LINES = "behavior_lines"
TOPIC_RECORDS = "topic_records"
EVENTS = "events"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Without one, a session whose tasks all run in this process (a ``local``
    master) gets a new temporary folder; on a cluster executors would not see
    each other's files there, so that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/clickrank/{name}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading the written table back cuts the lineage, so the caller's result
    no longer depends on recomputing the input after an executor loss.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
