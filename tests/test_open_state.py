"""What streams keep between micro-batches: small tables, and batches that may be run again."""
from clickrank.plans.hot_items import item_view_counts
from clickrank.sources.tables import new_run_dir
from clickrank.streaming.jobs import upsert_counts
from clickrank.streaming.open_windows import OpenWindows

from .conftest import EVENT_DDL

T = 1704067200
BATCHES = [[(1, 5, 1, "pv", T), (1, 5, 1, "pv", T + 1), (2, 6, 1, "buy", T + 900)], [(1, 5, 1, "pv", T + 1000), (2, 7, 1, "pv", T + 9000)]]


def rows(df):
    return sorted(map(tuple, df.collect()))


def fed(spark, state):
    """Feeds the batches, the last one twice, as after a crash; returns all events."""
    for number in (0, 1, 1):
        state.add(spark.createDataFrame(BATCHES[number], EVENT_DDL), number)
    return spark.createDataFrame(sum(BATCHES, []), EVENT_DDL)


def test_windows_keep_one_count_per_pane_and_item(spark):
    run = new_run_dir(spark, "open_windows")
    windows = OpenWindows(spark, run, lambda counts, until: counts.write.mode("overwrite").parquet(f"{run}/sink/until={until}"))
    events = fed(spark, windows)
    assert spark.read.parquet(f"{run}/panes/0").where("n > 0").select("key", "n").collect() == [(5, 2)]
    windows.finish(end=True)
    assert rows(spark.read.parquet(f"{run}/sink").drop("until")) == rows(item_view_counts(events))


def test_an_upsert_sets_down_only_the_counts_that_stay(spark):
    run = new_run_dir(spark, "upsert")
    columns = "window_end_ms long, item_id long, view_count long"
    day = 86_400_000
    spark.createDataFrame([(1, 5, 1, 0), (1, 6, 2, 0), (day, 5, 3, 1)], f"{columns}, window_day long").write.partitionBy("window_day").parquet(f"{run}/table")
    changes = spark.createDataFrame([(1, 5, 9), (2, 7, 1)], columns)
    upsert_counts(spark, f"{run}/table", changes, f"{run}/staging")
    assert rows(spark.read.parquet(f"{run}/staging")) == [(1, 6, 2, 0)]
    assert rows(spark.read.parquet(f"{run}/table")) == [(1, 5, 9, 0), (1, 6, 2, 0), (2, 7, 1, 0), (day, 5, 3, 1)]
