"""Connected components: right for chains and stars, and few tasks for a small graph."""

from billrun.llm import components
from billrun.llm.components import connected_components
from billrun.session import stash

CHAIN = [(i, i + 1) for i in range(0, 40)]
STAR = [(100, i) for i in range(101, 140)] + [(139, 100), (120, 120)]


def test_a_small_graph_takes_few_tasks(spark):
    edges = stash(spark.createDataFrame(CHAIN + STAR, "a long, b long"), "test-edges")
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(name) for name in names]
    context = spark.sparkContext
    context.setJobGroup("components", "components of a small graph")
    try:
        for name, value in zip(names, ("40", "false")):
            spark.conf.set(name, value)
        found = {row.node: row.component for row in connected_components(edges).collect()}
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
        context.setLocalProperty("spark.jobGroup.id", None)
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("components") for stage in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    assert tasks < 2500


def test_large_graphs_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 10)
    found = components.connected_components(spark.createDataFrame(CHAIN + STAR, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(1, 41)] + [(i, 100) for i in range(101, 140)]


def test_a_long_chain_is_joined_by_one_task(spark):
    # Contractions alone took a shuffle of all edges for each doubling of the distance.
    chain = spark.range(3000).selectExpr("id * 7919 % 3001 AS a", "(id + 1) * 7919 % 3001 AS b").repartition(7)
    context = spark.sparkContext
    context.setJobGroup("chain", "components of a long chain")
    try:
        found = components.connected_components(chain).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.node for row in found) == list(range(1, 3001)) and {row.component for row in found} == {0}
    assert len(context.statusTracker().getJobIdsForGroup("chain")) <= 6
