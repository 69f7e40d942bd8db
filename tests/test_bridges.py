"""Bridges of small graphs against the removal of every edge in turn."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from test_graph import union_find

from rategraph.operators import bridges as B
from rategraph.operators.bridges import graph_bridges


def split_by_removal(edges):
    simple = {(min(e), max(e)) for e in edges if e[0] != e[1]}
    loops = [(v, v) for e in edges for v in e]
    before, found = union_find([*simple, *loops]), set()
    for a, b in simple:
        after = union_find([*(simple - {(a, b)}), *loops])
        if after[a] != after[b]:
            cut = max(after[a], after[b])  # the other part keeps the component's smallest vertex
            found.add((a, b, before[a], cut, sum(label == cut for label in after.values())))
    return found


def test_bridges_equal_the_removal_of_each_edge(spark):
    rng = random.Random(4)
    # made-up edges: a path, a hub, a ring with tails, sparse random edges, self-loops, and repeats in both directions
    graph = [(v, v + 1) for v in range(500, 570)] + [(90, v) for v in range(60, 110)] + [(v, (v + 1) % 12) for v in range(12)]
    graph += [(3, 700), (700, 701), (701, 60), (5, 5), (999, 999)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(95)]
    graph += [(b, a) for a, b in graph[::5]] + graph[::9]
    edges = spark.createDataFrame(graph, "src long, dst long")
    expected = split_by_removal(graph)
    for limit in ({}, {"rows_per_salt": 60}):
        rows = [tuple(row) for row in graph_bridges(edges, **limit).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected


def test_no_edges_and_only_self_loops_have_no_bridges(spark):
    edges = spark.createDataFrame([(7, 7)], "src long, dst long")
    assert graph_bridges(edges).collect() == graph_bridges(edges.limit(0)).collect() == []


def test_only_stops_are_followed_to_the_end_of_a_long_walk(spark, monkeypatch):
    written, stored = [], B.stored
    monkeypatch.setattr(B, "stored", lambda *args: written.append(stored(*args)) or written[-1])
    n = 20_000
    walk = spark.range(n).selectExpr("id AS arc", f"if(id = {n - 1}, -1, id + 1) AS next", "id * 7 AS mark")
    places = {row["arc"]: (row["left"], row["mark"]) for row in B._places(walk).collect()}
    expected, marks = {}, 0
    for arc in reversed(range(n)):
        marks ^= arc * 7
        expected[arc] = (n - arc, marks)
    assert places == expected
    assert sum(table.count() for table in written) < 8 * n  # following every arc to the end takes 15 n


def test_following_reads_no_arc_of_an_earlier_round_again(spark):
    n = 5_000
    arcs = spark.range(n).selectExpr("id AS arc", f"if(id = {n - 1}, -1, id + 1) AS next", "id AS mark", "1L AS left")
    followed = B._followed(arcs, F.expr("next < 0 OR next % 100 = 0"))
    rows = followed.collect()
    assert len(rows) == n and all(row["next"] == (-1 if row["arc"] >= n - 100 else (row["arc"] // 100 + 1) * 100) for row in rows)
    read = spark.read.parquet(*{os.path.dirname(file) for file in followed.inputFiles() if "there=true" in file})
    assert read.count() == n  # each arc is stored once among those that have arrived
