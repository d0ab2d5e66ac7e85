"""The running hot-items service: windows as they close, rejects, stop and restart. All records are made up."""

import time

from pyspark.sql import functions as F

from clickrank.operators import ingest as ing
from clickrank.plans.hot_items import hot_items
from clickrank.plans.ingest import topic_source
from clickrank.sources.tables import new_run_dir
from clickrank.sources.topic import RECORD_SCHEMA, TopicSource
from clickrank.streaming.service import REJECTS, read_service_table, run_hot_items_service, start_hot_items

T = 1709251200


def land(spark, folder, values, first_offset):
    rows = [("hotitems", 0, first_offset + i, None, 0, None, None if v is None else bytearray(v)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_windows_are_ranked_as_they_close_also_after_a_restart(spark):
    topic, folder, shown = new_run_dir(spark, "topic"), new_run_dir(spark, "service"), []
    batches = [
        [f"1,5,1,pv,{T}".encode(), b"broken", f"1,6,1,pv,{2**62}".encode()],
        [f"1,5,1,buy,{T + 601}".encode(), None, b"1,2"],
        [f"2,7,1,pv,{T + 700}".encode(), b"\xff,1,1,pv,1", f"2,7,1,fav,{T + 9000}".encode()],
    ]

    def running():
        return start_hot_items(spark, TopicSource(path=topic), folder, every="0 seconds", show=shown.append)

    land(spark, topic, batches[0], 0)
    query = running()
    query.processAllAvailable()
    assert query.isActive and rows(read_service_table(spark, folder)) == []
    land(spark, topic, batches[1], 10)
    query.processAllAvailable()
    query.stop()
    first = [((T + s) * 1000, 1, 5, 1) for s in (300, 600)]
    assert rows(read_service_table(spark, folder)) == first
    land(spark, topic, batches[2], 20)
    query = running()
    query.processAllAvailable()
    query.stop()
    events = ing.parse_records(TopicSource(path=topic).read(spark)).where(F.col("ts_s") < T + 86400)
    assert rows(read_service_table(spark, folder)) == rows(hot_items(events))
    assert sorted(r.offset for r in read_service_table(spark, folder, REJECTS).collect()) == [1, 2, 11, 12, 21]
    assert len(shown) == 14 and "ItemId:  5  Count:  1" in shown[0]


def test_stopping_at_any_time_loses_and_repeats_nothing(spark, sf001):
    """Stops without waiting for a batch to end, over and over, while records arrive."""
    topic, folder = new_run_dir(spark, "topic"), new_run_dir(spark, "service")
    records = topic_source(sf001).read(spark).orderBy("timestamp").limit(2000).cache()
    cuts = [r[0] for r in records.select(F.explode(F.percentile("offset", F.array(F.lit(0.3), F.lit(0.6), F.lit(1.0))))).collect()]
    low = -1
    for high in cuts:
        records.where((F.col("offset") > low) & (F.col("offset") <= high)).coalesce(1).write.mode("append").parquet(topic)
        low = high
        query = start_hot_items(spark, TopicSource(path=topic), folder, every="0 seconds", delay_s=10**13, show=lambda _: None)
        time.sleep(1.5)
        query.stop()
    query = start_hot_items(spark, TopicSource(path=topic), folder, every="0 seconds", delay_s=10**13, show=lambda _: None)
    query.processAllAvailable()
    land(spark, topic, [f"0,0,0,,{5 * 10**15}".encode()], 10**9)  # closes all windows
    query.processAllAvailable()
    query.stop()
    assert rows(read_service_table(spark, folder)) == rows(hot_items(ing.parse_records(records)))
    assert rows(read_service_table(spark, folder, REJECTS)) == rows(ing.malformed_records(records))


def test_service_over_the_stored_topic(spark, sf001):
    events = ing.parse_records(topic_source(sf001).read(spark))
    end = events.agg(F.max("ts_s")).first()[0] * 1000
    got = run_hot_items_service(spark, sf001)
    assert rows(got.where(F.col("window_end_ms") < end)) == rows(hot_items(events).where(F.col("window_end_ms") < end))
    assert got.where(F.col("window_end_ms") > end).isEmpty()
