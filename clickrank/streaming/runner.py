"""Running streaming queries over finite inputs, and closing their windows.

A query runs with ``trigger(availableNow=True)``: it reads everything
available, in as many micro-batches as its source settings make, and stops.
Offsets, state and sink commits live in the query's checkpoint folder, so a
stopped query started again with the same checkpoint resumes where it left
off, without loss or repeats.

Event time only moves with events, so the last windows of a finite input
never close by themselves.  ``END_OF_INPUT_S`` is the event time of a
closing record, appended once the real input is done: a valid, keyless,
non-view record that moves the watermark past every window and adds no
count.  It is only appended to a stream that will see no more data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickrank.sources.topic import DEFAULT_TOPIC, RECORD_SCHEMA

# Event time of the closing record: after every event time that a stream can
# place, and early enough that window arithmetic cannot overflow.
END_OF_INPUT_S = 5_720_000_000_000_000
# Partition and offset of the closing record; no real record has them.
CLOSING_PARTITION = -1


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` on everything available now, wait for it to finish, raise on failure."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def closing_line(ts_s: int = END_OF_INPUT_S) -> str:
    """A valid log line with an empty behaviour: moves event time, is no view."""
    return f"0,0,0,,{ts_s}"


def write_closing_record(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> None:
    """Append the closing record, as a one-record Parquet file, to a records folder."""
    row = spark.range(1).select(
        F.lit(topic).alias("topic"),
        F.lit(CLOSING_PARTITION).cast("int").alias("partition"),
        F.lit(-1).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).cast("int").alias("timestampType"),
        F.lit(None).cast("binary").alias("key"),
        F.lit(closing_line()).cast("binary").alias("value"),
    )
    spark.createDataFrame(row.collect(), RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def is_real(records: DataFrame) -> DataFrame:
    """Tag records that are not the closing record."""
    return records.withColumn("is_real", F.coalesce(F.col("partition") != F.lit(CLOSING_PARTITION), F.lit(True)))
