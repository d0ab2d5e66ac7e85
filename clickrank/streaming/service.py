"""The hot-items service: started once, it ranks each window as it closes until it is stopped.

One streaming query reads the topic and yields both the ranks of closed windows
and the records it cannot use, so the two always cover the same records.  Every
micro-batch writes its own ``batch_id`` folder of both tables.  A batch that is
run again after a crash replaces its first attempt, so a restarted service
neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickrank.operators import ingest as ing
from clickrank.plans.ingest import topic_source
from clickrank.plans.report import reports
from clickrank.sources.tables import new_run_dir
from clickrank.sources.topic import TopicSource
from clickrank.streaming import hot_items as S

RANKS, REJECTS = "ranks", "rejects"
SCHEMAS = {
    RANKS: "window_end_ms bigint, item_rank int, item_id bigint, view_count bigint",
    REJECTS: "topic string, partition int, offset bigint, value binary",
}


def _columns(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


def start_hot_items(
    spark: SparkSession, source: TopicSource, folder: str, every: str = "1 minute", delay_s: int = 0, n: int = 5,
    show: Callable[[str], None] = print,
) -> StreamingQuery:
    """Start the service and leave it running; returns its query, to watch and to ``stop()``.

    Once event time passes a window's end by ``delay_s``, the window's top
    ``n`` items go to the table of ranks in ``folder`` and its report to
    ``show``.  Malformed records, and those whose event time a stream cannot
    place, go to the table of rejects with their raw bytes.  Started again with
    the same folder, the service goes on where it stopped; only the reports of
    the batch it was stopped in may be shown twice.
    """
    for table, schema in SCHEMAS.items():
        empty = spark.createDataFrame([], f"{schema}, batch_id bigint")
        empty.write.mode("append").partitionBy("batch_id").parquet(f"{folder}/{table}")
    records = source.read_stream(spark)
    ranks = S.hot_items_stream(S.stream_events(records, delay_s), n=n)
    tagged = ing.tag_records(records)
    rejects = tagged.where(~F.col("is_valid") | ~S.placeable(F.col("ts_s"))).select(*_columns(REJECTS))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        closed = F.col("window_end_ms").isNotNull()
        for table, own in ((RANKS, batch.where(closed)), (REJECTS, batch.where(~closed))):
            rows = own.select(*_columns(table))
            if not rows.isEmpty():  # an idle service leaves no files
                rows.write.mode("overwrite").parquet(f"{folder}/{table}/batch_id={batch_id}")
        for row in reports(batch.where(closed)).orderBy("window_end_ms").toLocalIterator():
            show(row.report)
        batch.unpersist()

    both = ranks.unionByName(rejects, allowMissingColumns=True)
    return (
        both.writeStream.queryName(f"hot items in {folder}").foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(processingTime=every).start()
    )


def read_service_table(spark: SparkSession, folder: str, table: str = RANKS) -> DataFrame:
    """What the service in ``folder`` has written so far to its ranks or its rejects."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}").select(*_columns(table))


def run_hot_items_service(spark: SparkSession, data_dir: str, delay_s: int = 0) -> DataFrame:
    """Start the service on the stored topic, stop it once it has read every record, and return its ranks."""
    folder = new_run_dir(spark, "hot_items_service")
    query = start_hot_items(spark, topic_source(data_dir), folder, every="0 seconds", delay_s=delay_s)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_service_table(spark, folder)
