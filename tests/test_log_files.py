"""Lines of log files read in byte ranges keep their exact text and number. All file contents are made up."""

import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from clickrank.sources.log_files import read_log_lines
from clickrank.sources.tables import new_run_dir
from clickrank.sources.topic import TopicSink
from clickrank.streaming.jobs import new_log_files, publish_log_files_stream

FILES = {
    "marked": b"\xef\xbb\xbf1,2\r\nx\n\n\tz",
    "marked, one empty line": b"\xef\xbb\xbf\n",
    "empty": b"",
    "line feeds": b"\n\n",
    "mark inside": b"q\n\xef\xbb\xbfr\n\xff\xfe\n",
    "long": b"".join(b"%d,%s\n" % (i, b"y" * (i % 40)) for i in range(1500)),
    "long and marked": b"\xef\xbb\xbf" + b"".join(b"%d\r\n" % i for i in range(900)),
}


@pytest.fixture
def small_ranges(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "900", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def lines_of(data):
    return (data[:-1] if data.endswith(b"\n") else data).split(b"\n") if data else []


def test_lines_keep_text_and_number(spark, tmp_path, small_ranges):
    for name, data in FILES.items():
        (tmp_path / name).write_bytes(data)
    lines = read_log_lines(spark, str(tmp_path))
    got = {name: [] for name in FILES}
    tasks = set()
    for r in lines.select("file_name", "line_no", F.col("value").cast("binary").alias("value"), F.spark_partition_id().alias("task")).collect():
        name = unquote(os.path.basename(r.file_name))
        got[name].append((r.line_no, bytes(r.value)))
        tasks |= {r.task} if name == "long" else set()
    assert {name: sorted(own) for name, own in got.items()} == {name: list(enumerate(lines_of(data), 1)) for name, data in FILES.items()}
    assert len(tasks) > 10  # one file, many tasks


def test_published_lines_keep_their_order_and_are_published_once(spark, tmp_path, small_ranges):
    run = new_run_dir(spark, "publish")
    sink = TopicSink(path=f"{run}/topic")
    for part in (("long", "marked"), ("long and marked", "empty"), ()):
        for name in part:
            (tmp_path / name).write_bytes(FILES[name])
        publish_log_files_stream(spark, str(tmp_path), sink, f"{run}/checkpoint", max_files_per_trigger=1)
    published = [bytes(r.value) for r in sink.read_back(spark).collect()]
    own = [lines_of(FILES[name]) for name in ("long", "marked", "long and marked")]
    assert sorted(published) == sorted(v for lines in own for v in lines)
    assert [v for v in published if v in set(own[0])] == own[0]


def test_many_small_files_take_few_tasks_and_jobs(spark, tmp_path):
    for i in range(70):
        folder = tmp_path / "logs" / f"hour={i}"
        folder.mkdir(parents=True)
        (folder / "behavior.log").write_text(f"1,{i},3,pv,1709600000\n")  # made-up views
    seen = []
    q = new_log_files(spark, str(tmp_path / "logs"), lambda lines, batch_id: seen.extend(r.value for r in lines.collect()), str(tmp_path / "checkpoint"))
    assert sorted(seen) == sorted(f"1,{i},3,pv,1709600000" for i in range(70))
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(j) for j in status.getJobIdsForGroup(str(q.runId))]
    stages = [status.getStageInfo(s) for j in jobs for s in j.stageIds]
    assert jobs and max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
