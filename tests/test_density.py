"""Triangles and cores of small graphs against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from rategraph.operators import density
from rategraph.operators.density import core_numbers, triangle_counts
from rategraph.operators.graph import stored


def neighbours(edges):
    found = {v: set() for edge in edges for v in edge}
    for a, b in edges:
        if a != b:
            found[a].add(b)
            found[b].add(a)
    return found


@pytest.fixture(scope="module")
def graph():
    """Made-up edges: a hub, a clique, a long path, random edges, self-loops, and repeats in both directions."""
    rng = random.Random(8)
    edges = [(0, v) for v in range(1, 60)] + list(combinations(range(100, 107), 2)) + [(v, v + 1) for v in range(200, 260)]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(150)] + [(300, 300), (106, 200), (5, 5)]
    return edges + [(b, a) for a, b in edges[::7]] + edges[::5]


def test_triangles_equal_all_pairs_of_neighbours(spark, graph):
    near = neighbours(graph)
    expected = {v: (len(own), sum(b in near[a] for a, b in combinations(own, 2))) for v, own in near.items()}
    edges = spark.createDataFrame(graph, "src long, dst long")
    for limit in ({}, {"rows_per_salt": 50}):
        got = {row["vertex"]: (row["n_neighbors"], row["n_triangles"]) for row in triangle_counts(edges, **limit).collect()}
        assert got == expected
    assert triangle_counts(edges.limit(0)).collect() == []


def test_core_numbers_equal_sequential_peeling(spark, graph):
    graph = graph + [(v, v + 1) for v in range(400, 440)] + [(440, 500), (500, 501), (501, 502), (502, 500), (502, 103)]
    near = neighbours(graph)
    expected, k = {}, 0
    while near:
        vertex = min(near, key=lambda v: len(near[v]))
        expected[vertex] = k = max(k, len(near[vertex]))
        for other in near.pop(vertex):
            near[other].remove(vertex)
    edges = spark.createDataFrame(graph, "src long, dst long")
    assert {row["vertex"]: row["core"] for row in core_numbers(edges, rows_per_salt=100).collect()} == expected
    assert core_numbers(edges.limit(0)).collect() == []


def test_core_rounds_leave_out_what_has_settled(spark, monkeypatch):
    read = []

    def counting(df):
        if "value" in df.columns:
            read.append(df.count())
        return stored(df)

    monkeypatch.setattr(density, "stored", counting)
    # a clique hangs on a ring whose vertices all settle in the first round
    edges = [(v, (v + 1) % 200) for v in range(200)] + list(combinations(range(1000, 1006), 2)) + [(0, 1000), (100, 1001)]
    found = {row["vertex"]: row["core"] for row in core_numbers(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {v: 5 if v >= 1000 else 2 for v in {end for edge in edges for end in edge}}
    assert read[0] == 2 * len(edges) and read[-1] < 100
