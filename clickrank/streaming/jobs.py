"""Streaming jobs over the ``hotitems`` topic and over folders of log files.

Each ``run_*`` job reads its input as a stream, writes to a sink with a
checkpoint under a fresh folder of the shared ``spark.checkpoint.dir``, runs
to the end of the available input, and returns the sink read back as a
table.  Windows are kept as counts per pane (see
:mod:`clickrank.streaming.open_windows`); jobs whose windows must all close
close them once the real input is done.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickrank.functions.lines import EVENT_COLUMNS
from clickrank.functions.windows import floor_div
from clickrank.operators import ingest as ing
from clickrank.plans.hot_items import rank_items
from clickrank.plans.ingest import topic_source
from clickrank.sources.log_files import read_log_lines
from clickrank.plans.report import reports
from clickrank.plans.results import window_day
from clickrank.sources.tables import new_run_dir, write_and_read
from clickrank.sources.topic import TopicSink, TopicSource
from clickrank.streaming import hot_items as S
from clickrank.streaming.sessions import OpenSessions
from clickrank.streaming.open_windows import OpenWindows, closed_pairs
from clickrank.streaming.runner import is_real, run_available, write_closing_record

# The closing record has no place in outputs that list records.
def _real(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_real"))


class TopicStreamRun:
    """Folders of one run of a streaming job over topic records."""

    def __init__(self, spark: SparkSession, name: str, source: TopicSource, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.dir = new_run_dir(spark, name)
        self.source = source
        self.max_files = max_files_per_trigger
        self.sink = f"{self.dir}/sink"
        self.checkpoint = f"{self.dir}/checkpoint"
        self.closing = f"{self.dir}/closing"

    def records(self) -> DataFrame:
        return self.source.read_stream(self.spark, self.max_files, closing_dir=self.closing)

    def events(self, delay_s: int = 0) -> DataFrame:
        return S.stream_events(self.records(), delay_s)

    def parquet_writer(self, df: DataFrame, mode: str = "append", partition_by: list[str] | None = None):
        w = (
            df.writeStream.format("parquet")
            .option("path", self.sink)
            .option("checkpointLocation", self.checkpoint)
            .outputMode(mode)
        )
        return w.partitionBy(*partition_by) if partition_by else w

    def quarantine_writer(self):
        """A query that appends records a stream cannot use, with their raw bytes, to ``dir/quarantine``.

        These are malformed, or their event time lies beyond what timestamps can hold.
        """
        tagged = ing.tag_records(self.source.read_stream(self.spark))
        bad = tagged.where(~F.col("is_valid") | ~S.placeable(F.col("ts_s"))).select(*ing.TOPIC_KEY, "value")
        return (
            bad.writeStream.format("parquet")
            .option("path", f"{self.dir}/quarantine")
            .option("checkpointLocation", f"{self.dir}/checkpoint-quarantine")
        )

    def windows(self, result: Callable[[DataFrame], DataFrame], **settings) -> OpenWindows:
        """Open windows whose ``result``, made from their counts, is added to the sink as they close."""

        def append(counts: DataFrame, until: int) -> None:
            result(counts).write.mode("overwrite").parquet(f"{self.sink}/until={until}")

        return OpenWindows(self.spark, f"{self.dir}/windows", append, **settings)

    def window_writer(self, windows: OpenWindows | OpenSessions, usable: Callable[[DataFrame, int], DataFrame] | None = None):
        """A query that counts the records' events in ``windows``; ``usable`` picks those of a batch."""
        usable = usable or (lambda records, batch_id: S.usable_events(records))
        records = self.source.read_stream(self.spark, self.max_files)
        return records.writeStream.foreachBatch(lambda batch, batch_id: windows.add(usable(batch, batch_id), batch_id)).option(
            "checkpointLocation", self.checkpoint
        )

    def run_windows(self, windows: OpenWindows, close: bool = True,
                    usable: Callable[[DataFrame, int], DataFrame] | None = None) -> None:
        """Run to the end of the input; with ``close``, then close every window. Rejects are set aside first."""
        run_available(self.quarantine_writer())
        run_available(self.window_writer(windows, usable))
        windows.finish(end=close)

    def run(self, writer, close: bool = True, quarantine: bool = True):
        """Run to the end of the input; with ``close``, then close every window.

        With ``quarantine``, a companion query first sets the malformed
        records of the same input aside, each once.
        """
        if quarantine:
            run_available(self.quarantine_writer())
        q = run_available(writer)
        if close:
            write_closing_record(self.spark, self.closing)
            q = run_available(writer)
        return q

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.sink).drop("until")


def hot_items_stream_job(spark: SparkSession, source: TopicSource, close: bool = True,
                         delay_s: int = 0, name: str = "hot_items_stream",
                         max_files_per_trigger: int | None = None) -> TopicStreamRun:
    """Run streaming hot items over ``source``; returns the run (sink, checkpoint)."""
    r = TopicStreamRun(spark, name, source, max_files_per_trigger)
    r.run_windows(r.windows(rank_items, delay_s=delay_s), close=close)
    return r


def run_hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main streaming job: top 5 per sliding hour, each window emitted once when it closes."""
    return hot_items_stream_job(spark, topic_source(data_dir)).result()


def run_hot_items_stream_closed(spark: SparkSession, data_dir: str, delay_s: int = 0) -> DataFrame:
    """Streaming hot items with no end-of-input closing: only windows event time has closed."""
    r = hot_items_stream_job(
        spark, topic_source(data_dir), close=False, delay_s=delay_s, name="hot_items_stream_closed"
    )
    return r.result()


def run_hot_items_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed report of each window, written once when the stream closes the window."""
    r = TopicStreamRun(spark, "hot_items_report_stream", topic_source(data_dir))
    r.run_windows(r.windows(lambda counts: reports(rank_items(counts))))
    return r.result()


def run_item_view_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item view counts of each sliding hour, appended once per closed window."""
    r = TopicStreamRun(spark, "item_view_counts_stream", topic_source(data_dir))
    r.run_windows(r.windows(lambda counts: counts))
    return r.result()


def run_window_unique_visitors_stream(spark: SparkSession, data_dir: str, delay_s: int = 0) -> DataFrame:
    """Distinct page-viewing users per sliding hour, emitted once per closed window."""
    r = TopicStreamRun(spark, "window_unique_visitors_stream", topic_source(data_dir))
    r.run_windows(r.windows(lambda counts: counts, delay_s=delay_s, key="user_id", totals=OpenWindows.distinct_keys))
    return r.result()


# Hot items over a streaming view, in Spark SQL: views counted per sliding
# window (non-views group under a null item so that they still move event
# time), top lists of item buckets, then the window's top :n.  Event time runs on a scale of one millisecond per second.
HOT_ITEMS_STREAM_SQL = """
WITH counts AS (
  SELECT window(event_time, '3600 milliseconds', '300 milliseconds') AS w,
         CASE WHEN behavior = :behavior AND is_real THEN item_id END AS item_id,
         count_if(behavior = :behavior AND is_real) AS view_count
  FROM IDENTIFIER(:events)
  GROUP BY 1, 2
), buckets AS (
  SELECT w, slice(sort_array(collect_list(named_struct('neg_count', -view_count, 'item_id', item_id))), 1, :n) AS top
  FROM counts WHERE view_count > 0
  GROUP BY w, pmod(xxhash64(item_id), 512)
), tops AS (
  SELECT w, slice(sort_array(flatten(collect_list(top))), 1, :n) AS top FROM buckets GROUP BY w
)
SELECT (unix_millis(w.end) - :shift) * 1000 AS window_end_ms, CAST(pos + 1 AS INT) AS item_rank,
       e.item_id AS item_id, CAST(-e.neg_count AS BIGINT) AS view_count
FROM tops LATERAL VIEW posexplode(top) p AS pos, e
"""


def run_hot_items_sql_stream(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The declarative hot-items query over the topic as a streaming view."""
    r = TopicStreamRun(spark, "hot_items_sql_stream", topic_source(data_dir))
    view = f"topic_events_{r.dir.rsplit('-', 1)[-1]}"
    r.events().createOrReplaceTempView(view)
    out = spark.sql(
        HOT_ITEMS_STREAM_SQL,
        args={"events": view, "behavior": "pv", "n": n, "shift": S.TIME_SHIFT_S},
    )
    r.run(r.parquet_writer(out))
    return r.result()


def run_hot_items_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hot items where records with byte-equal values count once.

    Values are remembered as long as a window of their event time is open; a
    retry that arrives later still finds no window to be counted in.
    """
    r = TopicStreamRun(spark, "hot_items_dedup_stream", topic_source(data_dir))
    windows = r.windows(rank_items)
    r.run_windows(windows, usable=lambda records, batch_id: unseen_events(windows, records, batch_id))
    return r.result()


SEEN_SCHEMA = "value binary, item_id bigint, user_id bigint, behavior string, ts_s bigint, batch bigint"


def unseen_events(windows: OpenWindows, records: DataFrame, batch_id: int) -> DataFrame:
    """Usable events of a micro-batch whose values are new, each once.

    The values of open windows are kept as a table, written anew by each batch
    in one of two folders that take turns.
    """
    spark, folder = records.sparkSession, f"{windows.folder}/seen"
    events = S.usable_events(records).select("value", "item_id", "user_id", "behavior", "ts_s", F.lit(batch_id).cast("long").alias("batch"))
    if batch_id:
        before = spark.read.schema(SEEN_SCHEMA).parquet(f"{folder}/{(batch_id - 1) % 2}")
        events = events.unionByName(windows.still_open(before, batch_id - 1))
    # Copies are equal in all that their value holds.
    seen = events.groupBy("value").agg(
        *[F.first(c).alias(c) for c in ("item_id", "user_id", "behavior", "ts_s")], F.min("batch").alias("batch")
    )
    seen.write.mode("overwrite").parquet(f"{folder}/{batch_id % 2}")
    return spark.read.schema(SEEN_SCHEMA).parquet(f"{folder}/{batch_id % 2}").where(F.col("batch") == batch_id)


def run_topic_retry_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct valid record value: producer retries pass once."""
    r = TopicStreamRun(spark, "topic_retry_dedup_stream", topic_source(data_dir))
    valid = ing.tag_records(is_real(r.records())).where("is_valid")
    unique = valid.dropDuplicates(["value"])
    out = _real(unique).select(*EVENT_COLUMNS, "partition", "offset")
    r.run(r.parquet_writer(out), close=False)
    return r.result()


def run_topic_to_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records into the event table and a quarantine, exactly once per micro-batch.

    Each micro-batch overwrites its own ``batch_id`` folder in both tables,
    so a batch replayed after a failure replaces its earlier attempt and no
    row is lost or written twice.
    """
    r = TopicStreamRun(spark, "topic_to_table_stream", topic_source(data_dir))
    events_dir, quarantine_dir = f"{r.dir}/events", f"{r.dir}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = ing.tag_records(batch).withColumn("valid", F.col("is_valid").cast("int"))
        tagged.where("valid = 1").select(*ing.TOPIC_KEY, *EVENT_COLUMNS).write.mode("overwrite").parquet(
            f"{events_dir}/batch_id={batch_id}"
        )
        tagged.where("valid = 0").select(*ing.TOPIC_KEY, "value").write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch_id={batch_id}"
        )

    writer = r.source.read_stream(spark).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", r.checkpoint
    )
    run_available(writer)
    return spark.read.parquet(events_dir).drop("batch_id")


def run_topic_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every record unchanged, partitioned by UTC send hour, exactly once."""
    r = TopicStreamRun(spark, "topic_raw_archive", topic_source(data_dir))
    send_s = floor_div(F.unix_micros("timestamp"), 1_000_000)
    rec = r.source.read_stream(spark).withColumn(
        "send_hour", F.timestamp_seconds(floor_div(send_s, 3600) * F.lit(3600))
    )
    run_available(r.parquet_writer(rec, partition_by=["send_hour"]))
    return spark.read.parquet(r.sink).select(
        "topic", "partition", "offset", "timestamp", "key", "value", F.col("send_hour").cast("timestamp")
    )


COUNTS_SCHEMA = "window_end_ms bigint, item_id bigint, view_count bigint, window_day bigint"


def upsert_counts(spark: SparkSession, table: str, changes: DataFrame, staging: str) -> None:
    """Put changed (window, item) counts into a table partitioned by window day.

    Only the days that changed are read and written.  Repeating an upsert
    gives the same table.
    """
    columns = ["window_end_ms", "item_id", "view_count", "window_day"]
    changes = changes.withColumn("window_day", window_day()).select(*columns)
    days = changes.select("window_day").distinct()
    kept = spark.read.schema(COUNTS_SCHEMA).parquet(table).join(days, "window_day", "left_semi")
    kept = kept.join(changes, ["window_day", "window_end_ms", "item_id"], "left_anti").select(*columns)
    # The table cannot be read while its days are replaced, so what stays of them is set down first.
    kept.write.mode("overwrite").parquet(staging)
    merged = spark.read.schema(COUNTS_SCHEMA).parquet(staging).unionByName(changes)
    merged = merged.repartition("window_day", F.pmod(F.xxhash64("item_id"), F.lit(8)))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_day").parquet(table)


def run_item_view_counts_live(spark: SparkSession, data_dir: str, delay_s: int = 0,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-item view counts of open windows, upserted into the target table every micro-batch.

    Each micro-batch upserts the (window, item) counts it changed.  Malformed records are set aside, each once.
    """
    return item_view_counts_live_job(spark, topic_source(data_dir), delay_s, max_files_per_trigger).result()


def item_view_counts_live_job(spark: SparkSession, source: TopicSource, delay_s: int = 0,
                              max_files_per_trigger: int | None = None) -> TopicStreamRun:
    r = TopicStreamRun(spark, "item_view_counts_live", source, max_files_per_trigger)
    windows = r.windows(lambda counts: counts, delay_s=delay_s)
    windows.emit = lambda counts, until: None  # the table already has them
    spark.createDataFrame([], COUNTS_SCHEMA).write.partitionBy("window_day").parquet(r.sink)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        windows.add(S.usable_events(batch), batch_id)
        changes = write_and_read(windows.changed_counts(batch_id), f"{r.dir}/changes/batch_id={batch_id}")
        upsert_counts(batch.sparkSession, r.sink, changes, f"{r.dir}/staging/batch_id={batch_id}")

    records = source.read_stream(spark, max_files_per_trigger)
    r.run(records.writeStream.foreachBatch(upsert).option("checkpointLocation", r.checkpoint), close=False)
    r.result = lambda: spark.read.schema(COUNTS_SCHEMA).parquet(r.sink).drop("window_day")
    return r


def run_user_sessions_stream(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """User sessions from the topic, each emitted once when event time passes its end plus the gap."""
    return user_sessions_stream_job(spark, topic_source(data_dir), gap_s).result()


def user_sessions_stream_job(spark: SparkSession, source: TopicSource, gap_s: int = 1800, delay_s: int = 0,
                             max_files_per_trigger: int | None = None) -> TopicStreamRun:
    r = TopicStreamRun(spark, "user_sessions_stream", source, max_files_per_trigger)
    sessions = OpenSessions(spark, f"{r.dir}/open", r.sink, gap_s, delay_s)
    r.run(r.window_writer(sessions), close=False)
    sessions.finish()
    r.result = lambda: spark.read.option("recursiveFileLookup", "true").parquet(r.sink)
    return r


def run_hot_items_stream_publish(spark: SparkSession, data_dir: str, topic: str = "hotitems-reports") -> DataFrame:
    """Publish each closed window's report as one record keyed by the window end."""
    r = TopicStreamRun(spark, "hot_items_stream_publish", topic_source(data_dir))
    sink = TopicSink(topic=topic, path=r.sink)

    def publish(counts: DataFrame, until: int) -> None:
        records = reports(rank_items(counts)).select(
            F.col("window_end_ms").cast("string").cast("binary").alias("key"),
            F.col("report").cast("binary").alias("value"),
        )
        sink.write_batch(records, until)

    r.run_windows(OpenWindows(spark, f"{r.dir}/windows", publish))
    return sink.read_back(spark).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    ).distinct()


LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def new_log_files(spark: SparkSession, folder: str, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Give the lines of log files newly arrived in ``folder`` (subfolders included) to ``handle``, with the batch's number.

    The stream only lists files; their lines are then read as a table, so a
    large file is spread over many tasks.  A batch stopped part way is handed
    over again with the same files and number.  Spark would start a task for
    each file to look it up, several times over; here a few tasks share the files.
    """
    files = spark.readStream.format("binaryFile").schema(FILES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)

    def read_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.select("path").collect()]
        if paths:
            handle(read_log_lines(batch.sparkSession, paths), batch_id)

    before = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        return run_available(files.load(folder).select("path").writeStream.foreachBatch(read_batch).option("checkpointLocation", checkpoint))
    finally:
        spark.conf.set(LOOKUP_TASKS, before)


def hot_items_file_stream_job(spark: SparkSession, log_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming hot items over log files arriving in ``log_folder``; malformed lines quarantined.

    The lines of each batch of files are parsed and landed once, in a folder of
    their own so that a repeated batch replaces its earlier attempt; the usable
    ones are then counted in their windows.
    """
    run = new_run_dir(spark, "hot_items_file_stream")

    def append(counts: DataFrame, until: int) -> None:
        rank_items(counts).write.mode("overwrite").parquet(f"{run}/sink/until={until}")

    windows = OpenWindows(spark, f"{run}/windows", append)

    def land(lines: DataFrame, batch_id: int) -> None:
        tagged = ing.tag_lines(lines).withColumn("usable", F.col("is_valid") & S.placeable(F.col("ts_s")))
        tagged = tagged.withColumn("value", F.when(~F.col("usable"), F.col("value"))).drop("is_valid")
        tagged.write.mode("overwrite").partitionBy("usable").parquet(f"{run}/lines/batch_id={batch_id}")
        landed = spark.read.schema(tagged.schema).parquet(f"{run}/lines/batch_id={batch_id}")
        landed.where("not usable").select("file_name", "line_no", "value").write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={batch_id}")
        windows.add(landed.where("usable"), batch_id)

    new_log_files(spark, log_folder, land, f"{run}/checkpoint", max_files_per_trigger)
    windows.finish(end=True)
    return spark.read.parquet(f"{run}/sink").drop("until")


def publish_log_files_stream(spark: SparkSession, log_folder: str, sink: TopicSink, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish every line of newly arriving log files as one keyless record, each file's lines in order.

    The checkpoint records which files were published; a restart resumes with
    the micro-batch that was in progress.
    """

    def publish(lines: DataFrame, batch_id: int) -> None:
        ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
        sink.write_batch(ordered.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")), batch_id)

    return new_log_files(spark, log_folder, publish, checkpoint, max_files_per_trigger)


LINES_SCHEMA = "line_id bigint, file_name string, line_no int, value string"
EVENTS_SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string, ts_s bigint"


def incremental_log_load(spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    """Load newly landed files of log lines into the event table; run it after each arrival.

    The file source records in ``checkpoint`` which files were loaded, so
    every run loads only files it has not loaded before, and a run stopped
    part way resumes after its last committed micro-batch.  Each micro-batch
    overwrites its own ``batch_id`` folder of the event table and of the
    quarantine, so a replayed batch never duplicates rows.
    """
    r = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = r.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = ing.tag_lines(batch).withColumn("valid", F.col("is_valid").cast("int"))
        tagged.where("valid = 1").select("line_id", *EVENT_COLUMNS).write.mode("overwrite").parquet(
            f"{table_dir}/events/batch_id={batch_id}"
        )
        tagged.where("valid = 0").select("line_id", "file_name", "line_no", "value").write.mode(
            "overwrite"
        ).parquet(f"{table_dir}/quarantine/batch_id={batch_id}")

    return lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def read_loaded_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/events").drop("batch_id")


def window_counts_of_event_files(spark: SparkSession, folder: str, run_dir: str, delay_s: int = 0,
                                 arrive: Callable[[], None] | None = None):
    """Per-window item view counts over behaviour-event files replayed one file per micro-batch.

    ``arrive`` adds the files that come later to ``folder``, while those already there are read.
    Returns the appended counts and the number of late (view, window) pairs:
    views of windows that had closed before the view arrived.
    """
    files = spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)

    def append(counts: DataFrame, until: int) -> None:
        counts.write.mode("overwrite").parquet(f"{run_dir}/sink/until={until}")

    windows = OpenWindows(spark, f"{run_dir}/windows", append, delay_s)

    def add(events: DataFrame, batch_id: int) -> None:
        windows.add(events.where(S.placeable(F.col("ts_s"))), batch_id)

    writer = files.writeStream.foreachBatch(add).option("checkpointLocation", f"{run_dir}/checkpoint")
    if arrive:
        with ThreadPoolExecutor(1) as pool:
            arriving = pool.submit(arrive)
            run_available(writer)
            arriving.result()
    run_available(writer)
    windows.finish()
    counts = spark.read.parquet(f"{run_dir}/sink").drop("until")
    # All views of the windows that closed, less those that the stream counted.
    stored = spark.read.schema(EVENTS_SCHEMA).parquet(folder).where(S.placeable(F.col("ts_s")))
    closed_s = (stored.agg(F.max("ts_s")).first()[0] or 0) - delay_s
    dropped = closed_pairs(stored, closed_s) - counts.agg(F.coalesce(F.sum("view_count"), F.lit(0))).first()[0]
    spark.createDataFrame([(dropped,)], "dropped_views long").write.mode("overwrite").parquet(f"{run_dir}/dropped")
    return counts, dropped


def late_views_report(expected: DataFrame, streamed: DataFrame) -> DataFrame:
    """(window, item) pairs whose streamed count fell short of the full count: views dropped as late."""
    e = expected.select("window_end_ms", "item_id", F.col("view_count").alias("expected_count"))
    s = streamed.select("window_end_ms", "item_id", F.col("view_count").alias("counted"))
    j = e.join(s, ["window_end_ms", "item_id"], "left").fillna(0, ["counted"])
    return j.withColumn("dropped_views", F.col("expected_count") - F.col("counted")).where(
        F.col("dropped_views") > 0
    )
