import random

import pytest

from lendwise.llm import graph


def smallest_reachable(edges):
    root = {n: n for edge in edges for n in edge}
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = {k: low if v == high else v for k, v in root.items()}
    return root


@pytest.mark.parametrize("edges", [
    [], [(1, 1)], [(k, k + 1) for k in range(40)], [(k, 99) for k in range(20)],
    [tuple(random.Random(k).choices(range(-30, 60), k=2)) for k in range(50)]])
def test_components_equal_those_of_a_plain_version(spark, edges):
    got = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    linked = smallest_reachable([e for e in edges if e[0] != e[1]])
    assert len(got) == len(linked) and {r.node: r.component for r in got} == linked


def test_stars_are_stored_once(spark, monkeypatch):
    """Every round keeps hundreds of tasks in the memory of the driver."""
    rounds = []
    monkeypatch.setattr(graph, "stored", lambda df, stored=graph.stored: rounds.append(1) or stored(df))
    edges = [(7, 1), (1, 8), (9, 2)]
    assert {r.node: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()} == smallest_reachable(edges)
    assert len(rounds) == 1
