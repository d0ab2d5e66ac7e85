"""Statistics of the topic and the log files that guide replays and watermark delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.windows import floor_div, tumbling_start_s
from clickrank.operators import ingest as ing
from clickrank.operators.order_stats import DEFAULT_BLOCK, with_prior_max
from clickrank.plans.ingest import topic_source
from clickrank.sources.tables import BEHAVIOR_LINES, read_table

# Reference result of topic_offset_ranges in DuckDB SQL.
TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS record_count, count(*) FILTER (WHERE value IS NULL) AS null_value_count,
       max("offset") - min("offset") + 1 - count(*) AS missing_count
FROM topic_records GROUP BY 1, 2
"""


def run_topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, records, null values and offsets with no record."""
    rec = topic_source(data_dir).read(spark)
    agg = rec.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("value").isNull()).alias("null_value_count"),
    )
    return agg.withColumn(
        "missing_count", F.col("last_offset") - F.col("first_offset") + 1 - F.col("record_count")
    )


def disorder_summary(
    rows: DataFrame, group_cols: list[str], order_col: str, block: int = DEFAULT_BLOCK,
    with_lag: bool = True,
) -> DataFrame:
    """Per group: rows, event-time range, rows behind an earlier row, and the largest lag."""
    tagged = with_prior_max(rows, group_cols, order_col, "ts_s", block)
    late = F.col("ts_s") < F.col("prior_max")
    aggs = [
        F.count(F.lit(1)).alias("record_count"),
        F.min("ts_s").alias("min_ts_s"),
        F.max("ts_s").alias("max_ts_s"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("out_of_order_count"),
    ]
    if with_lag:
        aggs.append(
            F.coalesce(F.max(F.when(late, F.col("prior_max") - F.col("ts_s"))), F.lit(0)).cast("long").alias("max_lag_s")
        )
    return tagged.groupBy(*group_cols).agg(*aggs)


def run_partition_disorder(spark: SparkSession, data_dir: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per topic partition, how far event times run behind earlier records in offset order."""
    events = ing.parse_records(topic_source(data_dir).read(spark))
    return disorder_summary(events, ["topic", "partition"], "offset", block)


def run_log_file_time_ranges(spark: SparkSession, data_dir: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per log file: valid lines, event-time range and lines behind an earlier line."""
    events = ing.parse_lines(read_table(spark, data_dir, BEHAVIOR_LINES), keep=("file_name", "line_no"))
    out = disorder_summary(events, ["file_name"], "line_no", block, with_lag=False)
    return out.withColumnRenamed("record_count", "valid_count")


# Delay above which a record counts as late in the arrival profile, in seconds.
LATE_AFTER_S = 60


def run_arrival_delay_profile(spark: SparkSession, data_dir: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per send hour: records, records whose event time lags the send time by more than the threshold, largest lag."""
    rec = topic_source(data_dir).read(spark)
    events = ing.parse_records(rec, keep=("timestamp",))
    send_s = floor_div(F.unix_micros("timestamp"), 1_000_000)
    delay = send_s - F.col("ts_s")
    return events.groupBy(tumbling_start_s(send_s, 3600).alias("hour_start_s")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(delay > F.lit(late_after_s)).alias("late_count"),
        F.max(delay).alias("max_delay_s"),
    )
