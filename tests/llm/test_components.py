"""Connected components, joined up within tasks and between them."""

from __future__ import annotations

import random

import pytest

from tablelab.llm.components import components


def least_nodes(edges: list[tuple[int, int]]) -> dict[int, int]:
    least = {node: node for edge in edges for node in edge}
    for a, b in edges:
        new, old = sorted((least[a], least[b]))
        least = {node: new if at == old else at for node, at in least.items()}
    return {node: at for node, at in least.items() if node != at}


@pytest.mark.parametrize("at_once", [25, 1 << 20])
def test_all_nodes_find_the_least_one(spark, at_once):
    rng = random.Random(at_once)
    edges = [(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(70)] + [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 4), (4, 5)]
    rng.shuffle(edges)
    rows = components(spark.createDataFrame(edges, "a long, b long").repartition(6), at_once=at_once).collect()
    assert {r.node: r.component for r in rows} == least_nodes(edges)
    assert len({r.node for r in rows}) == len(rows)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_edges_that_fit_a_task_need_no_rounds(spark):
    path = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    spark.sparkContext.setJobGroup("one path", "")
    try:
        assert components(path).where("component = 0").count() == 3000
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one path")) <= 8
