"""Ingest jobs: log lines and topic records into typed events, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.lines import EVENT_COLUMNS, LINE_PATTERN, event_line
from clickrank.functions.windows import floor_div
from clickrank.operators import ingest as ing
from clickrank.plans.hot_items import hot_items
from clickrank.sources.log_files import write_lines
from clickrank.sources.tables import (
    BEHAVIOR_LINES,
    BEHAVIOR_LOG,
    EVENTS,
    TOPIC_RECORDS,
    new_run_dir,
    read_table,
    table_path,
    write_and_read,
)
from clickrank.sources.topic import TopicSink, TopicSource, stored_topic

LINE_EVENT_COLUMNS = ["line_id", *EVENT_COLUMNS]

# The line rule in DuckDB SQL: valid lines of behavior_lines with their fields.
PARSED_LINES_CTE = f"""
parsed AS (
  SELECT line_id, file_name, line_no, value,
         TRY_CAST(string_split(value, ',')[1] AS BIGINT) AS user_id,
         TRY_CAST(string_split(value, ',')[2] AS BIGINT) AS item_id,
         TRY_CAST(string_split(value, ',')[3] AS INTEGER) AS category_id,
         string_split(value, ',')[4] AS behavior,
         TRY_CAST(string_split(value, ',')[5] AS BIGINT) AS ts_s,
         regexp_matches(value, '{LINE_PATTERN}') AS shape_ok
  FROM behavior_lines
), tagged AS (
  SELECT *, coalesce(shape_ok AND user_id IS NOT NULL AND item_id IS NOT NULL
                     AND category_id IS NOT NULL AND ts_s IS NOT NULL, false) AS is_valid
  FROM parsed
)"""

# Reference result of log_ingest in DuckDB SQL.
LOG_INGEST_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, user_id, item_id, category_id, behavior, ts_s FROM tagged WHERE is_valid
"""

# Reference result of malformed_lines in DuckDB SQL.
MALFORMED_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, file_name, line_no, value FROM tagged WHERE NOT is_valid
"""

# Reference result of log_validation in DuckDB SQL.
LOG_VALIDATION_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE is_valid) AS valid_count,
       count(*) FILTER (WHERE NOT is_valid) AS malformed_count,
       CAST(min(line_no) FILTER (WHERE NOT is_valid) AS INTEGER) AS first_malformed_line_no
FROM tagged GROUP BY file_name
"""


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse lines once; write events to ``out_dir/events`` and rejects to ``out_dir/quarantine``.

    The tagged lines are written once and both outputs are read from that
    write, so the input is scanned and parsed a single time.
    """
    tagged = ing.tag_lines(lines).withColumn("valid", F.col("is_valid").cast("int")).drop("is_valid")
    # Only rejects need their text again.
    tagged = tagged.withColumn("value", F.when(F.col("valid") == 0, F.col("value")))
    tagged.write.mode("overwrite").partitionBy("valid").parquet(f"{out_dir}/tagged")
    # The schema is given so that an input without rows still reads back.
    t = spark.read.schema(tagged.schema).parquet(f"{out_dir}/tagged")
    t.where(F.col("valid") == 0).select("line_id", "file_name", "line_no", "value").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    return t.where(F.col("valid") == 1).select(*LINE_EVENT_COLUMNS)


def run_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of every valid log line; malformed lines go to a quarantine table."""
    lines = read_table(spark, data_dir, BEHAVIOR_LINES)
    return ingest_lines(spark, lines, new_run_dir(spark, "log_ingest"))


def run_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line the line rule rejects, exactly as stored, written as a quarantine table."""
    bad = ing.malformed_lines(read_table(spark, data_dir, BEHAVIOR_LINES))
    return write_and_read(bad, new_run_dir(spark, "malformed_lines"))


def strict_events(lines: DataFrame) -> DataFrame:
    """Events of the lines, failing the task that meets the first malformed line."""
    tagged = ing.tag_lines(lines)
    message = F.format_string(
        "malformed line %s of %s (line_id %s)", F.col("line_no"), F.col("file_name"), F.col("line_id")
    )
    checked = tagged.withColumn(
        "_ok", F.when(F.col("is_valid"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    )
    return checked.where("_ok").select(*LINE_EVENT_COLUMNS)


def run_log_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing ingest: any malformed line fails the run and nothing is committed.

    The check runs inside the write, so a single pass both validates and
    writes; a failed job is aborted by the commit protocol and leaves no
    committed output.
    """
    lines = read_table(spark, data_dir, BEHAVIOR_LINES)
    return write_and_read(strict_events(lines), new_run_dir(spark, "log_ingest_strict"))


def run_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, valid and malformed lines, and the first malformed line number."""
    tagged = ing.tag_lines(read_table(spark, data_dir, BEHAVIOR_LINES))
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("malformed_count"),
        F.min(F.when(~F.col("is_valid"), F.col("line_no"))).cast("int").alias("first_malformed_line_no"),
    )


def topic_source(data_dir: str) -> TopicSource:
    """The stored copy of the ``hotitems`` topic in a data folder."""
    return stored_topic(table_path(data_dir, TOPIC_RECORDS))


def ingest_records(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Decode and parse records once; rejects go to ``out_dir/quarantine``.

    The tagged records are written once and both outputs are read from that
    write. Returns the events (topic, partition, offset and the five event
    columns); the quarantine keeps topic, partition, offset and the raw
    value bytes.
    """
    tagged = ing.tag_records(records).withColumn("valid", F.col("is_valid").cast("int"))
    keep = [*ing.TOPIC_KEY, "value", *EVENT_COLUMNS, "valid"]
    out = tagged.select(*keep)
    out.write.mode("overwrite").partitionBy("valid").parquet(f"{out_dir}/tagged")
    # The schema is given so that an input without rows still reads back.
    t = spark.read.schema(out.schema).parquet(f"{out_dir}/tagged")
    t.where(F.col("valid") == 0).select(*ing.TOPIC_KEY, "value").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    return t.where(F.col("valid") == 1).select(*ing.TOPIC_KEY, *EVENT_COLUMNS)


def run_topic_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of every valid topic record; malformed records go to a quarantine table."""
    records = topic_source(data_dir).read(spark)
    return ingest_records(spark, records, new_run_dir(spark, "topic_payload_ingest"))


def run_malformed_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record the line rule rejects, with its raw bytes."""
    return ing.malformed_records(topic_source(data_dir).read(spark))


# Event dates a DATE column can hold: years 1 to 9999, in epoch seconds.
MIN_DATE_S = -62135596800
END_DATE_S = 253402300800


def run_behavior_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid events partitioned by UTC event date; quarantine the rest.

    Rows are sorted by date within each task before the write, so every task
    writes its dates one after another with one open file at a time, and
    there is no shuffle.
    """
    run = new_run_dir(spark, "behavior_log_store")
    tagged = ing.tag_lines(read_table(spark, data_dir, BEHAVIOR_LINES))
    in_range = (F.col("ts_s") >= F.lit(MIN_DATE_S)) & (F.col("ts_s") < F.lit(END_DATE_S))
    store = F.col("is_valid") & F.coalesce(in_range, F.lit(False))
    tagged = tagged.withColumn("_store", store.cast("int"))
    tagged = tagged.withColumn(
        "event_date", F.when(F.col("_store") == 1, F.date_from_unix_date(floor_div(F.col("ts_s"), 86400).cast("int")))
    )
    tagged = tagged.withColumn("value", F.when(F.col("_store") == 0, F.col("value")))
    tagged.write.mode("overwrite").partitionBy("_store").parquet(f"{run}/tagged")
    t = spark.read.schema(tagged.schema).parquet(f"{run}/tagged")
    t.where(F.col("_store") == 0).select("line_id", "file_name", "line_no", "value").write.mode(
        "overwrite"
    ).parquet(f"{run}/quarantine")
    stored = t.where(F.col("_store") == 1).select(*LINE_EVENT_COLUMNS, "event_date")
    stored.sortWithinPartitions("event_date").write.mode("overwrite").partitionBy("event_date").parquet(
        f"{run}/events"
    )
    return spark.read.schema(stored.schema).parquet(f"{run}/events").select(*LINE_EVENT_COLUMNS, "event_date")


def run_behavior_log_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the behaviour log as log lines; rows that cannot round-trip are set aside."""
    run = new_run_dir(spark, "behavior_log_to_lines")
    log = read_table(spark, data_dir, BEHAVIOR_LOG)
    exportable = (
        F.col("behavior").isNotNull()
        & F.col("category_id").isNotNull()
        & ~F.col("behavior").rlike("[,\r\n]")
    )
    tagged = log.withColumn("_ok", F.coalesce(exportable, F.lit(False)))
    tagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(f"{run}/set_aside")
    lines = tagged.where("_ok").select(
        event_line(F.col("user_id"), F.col("item_id"), F.col("category_id"), F.col("behavior"), F.col("ts_s")).alias("value")
    )
    write_lines(lines, f"{run}/lines")
    return spark.read.option("lineSep", "\n").text(f"{run}/lines")


def run_hot_items_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items from raw log lines: malformed lines quarantined, ranks written as a table."""
    run = new_run_dir(spark, "hot_items_from_log")
    events = ingest_lines(spark, read_table(spark, data_dir, BEHAVIOR_LINES), run)
    return write_and_read(hot_items(events), f"{run}/hot_items")


def run_hot_items_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items over the topic's whole retained history, read as a bounded batch.

    Malformed records are set aside in a quarantine table of the run.
    """
    run = new_run_dir(spark, "hot_items_topic_replay")
    return hot_items(ingest_records(spark, topic_source(data_dir).read(spark), run))


# Default send-time range of the topic reprocessing job: three days of the log.
TOPIC_RANGE_FROM = "2024-03-06 00:00:00"
TOPIC_RANGE_TO = "2024-03-09 00:00:00"


def run_hot_items_topic_time_range(
    spark: SparkSession, data_dir: str, from_ts: str = TOPIC_RANGE_FROM, to_ts: str = TOPIC_RANGE_TO
) -> DataFrame:
    """Hot items of the records sent in ``[from_ts, to_ts)``; windows follow event time."""
    records = topic_source(data_dir).read_sent_between(spark, from_ts, to_ts)
    run = new_run_dir(spark, "hot_items_topic_time_range")
    return hot_items(ingest_records(spark, records, run))


def events_as_behavior(events: DataFrame) -> DataFrame:
    """Map the shared events table onto the behaviour schema.

    item_id is the integer field ``k`` of the JSON ``props``, category_id is
    item_id modulo 10, ``view`` becomes ``pv``, and ``ts`` (wall-clock UTC)
    becomes whole epoch seconds, rounded down.  Rows without an integer ``k``
    are left out.
    """
    k = F.get_json_object("props", "$.k").try_cast("long")
    utc = F.from_utc_timestamp(F.col("ts").cast("timestamp"), F.current_timezone())
    return events.select(
        "user_id",
        k.alias("item_id"),
        (k % 10).cast("int").alias("category_id"),
        F.when(F.col("event_type") == "view", F.lit("pv")).otherwise(F.col("event_type")).alias("behavior"),
        floor_div(F.unix_micros(utc), 1_000_000).alias("ts_s"),
    ).where(F.col("item_id").isNotNull())


# Reference result of hot_items_events in DuckDB SQL (the events table).
HOT_ITEMS_EVENTS_SQL = """
WITH behavior AS (
  SELECT TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS item_id,
         CASE event_type WHEN 'view' THEN 'pv' ELSE event_type END AS behavior,
         CAST(floor(epoch_us(ts) / 1000000.0) AS BIGINT) AS ts_s
  FROM events
), counts AS (
  SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300000 AS window_end_ms, item_id,
         count(*) AS view_count
  FROM behavior, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT window_end_ms,
         CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS item_rank,
         item_id, view_count
  FROM counts
)
SELECT * FROM ranked WHERE item_rank <= 5
"""


def run_hot_items_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items over the shared events table through the fixed adapter."""
    return hot_items(events_as_behavior(read_table(spark, data_dir, EVENTS)))


def run_log_to_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw line, unchanged, as one keyless record; return what was written.

    Lines are sorted by file and line number within each task, so the lines
    of one file that land in one partition keep their order, without a
    global sort.  Without a configured broker the records land in a Parquet
    folder with the topic's record columns.
    """
    run = new_run_dir(spark, "log_to_topic_publish")
    sink = TopicSink(path=f"{run}/topic")
    lines = read_table(spark, data_dir, BEHAVIOR_LINES).sortWithinPartitions("file_name", "line_no")
    sink.write(lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")))
    return sink.read_back(spark)
