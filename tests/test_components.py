"""Connected components: the smallest node of every group, with tasks in proportion to the links."""

import random

from clickrank.operators.components import components


def smallest_reachable(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_paths_hubs_and_repeated_links(spark):
    rng = random.Random(3)
    path = [(i, i + 1) for i in range(40)]
    hub = [(1000, 100 + i) for i in range(50)] + [(200, 300 + i) for i in range(50)]
    mixed = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)]
    links = [(a, b) for a, b in path + hub + mixed + path[:5] if a != b]
    rng.shuffle(links)
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reachable(links)


def test_few_links_need_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    for k, v in settings.items():
        spark.conf.set(k, v)
    spark.sparkContext.setJobGroup("few-links", "components of few links")
    try:
        components(links)
        tracker = spark.sparkContext.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup("few-links") for s in tracker.getJobInfo(job).stageIds}
        tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert 0 < tasks < 1000
