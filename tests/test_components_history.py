"""Which edges first joined two components, and which labels each batch retires, against a union-find."""

from __future__ import annotations

import random
from collections import Counter

from test_graph import union_find

from rategraph.operators import graph as G
from rategraph.plans import graph as graph_jobs
from rategraph.sources.tables import EDGE_LINES


def test_links_are_the_first_edges_that_join(spark):
    rng = random.Random(3)
    # a path whose lines arrive in order, a hub, self-loops, repeats and reversed edges
    pairs = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(30)] + [(7, 7), (3, 2), (101, 100)]
    pairs += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(60)]
    rows = [(i, i // 50, a, b) for i, (a, b) in enumerate(pairs)]
    expected, label = [], union_find(pairs)
    for i, batch, a, b in rows:
        before = union_find([*pairs[:i], (a, a), (b, b)])
        if before[a] != before[b]:
            expected.append((i, batch, a, b, label[a]))
    shuffled = rng.sample(rows, len(rows))
    edges = spark.createDataFrame(shuffled, "line_id bigint, batch int, src bigint, dst bigint")
    assert sorted(map(tuple, G.spanning_links(edges, rows_per_salt=20).collect())) == expected


def test_links_of_no_edges_and_of_self_loops(spark):
    schema = "line_id bigint, batch int, src bigint, dst bigint"
    for rows in ([], [(1, 0, 5, 5)]):
        assert G.spanning_links(spark.createDataFrame(rows, schema)).collect() == []


def test_changes_name_each_retired_label(spark, scratch):
    batches = [[(10, 20), (30, 40), (50, 60)], [(20, 30), (50, 5)], [(70, 80)], [(60, 40), (1, 70), (9, 9)]]
    lines = [(b * 10 + i, b, f"{s} {t}") for b, pairs in enumerate(batches) for i, (s, t) in enumerate(pairs)]
    spark.createDataFrame(lines, EDGE_LINES).write.parquet(f"{scratch}/edge_lines.parquet")
    expected, seen = [], list(batches[0])
    for b, pairs in enumerate(batches[1:], 1):
        old, new = union_find(seen), union_find(seen + pairs)
        moved = Counter((old[v], new[v]) for v in old if old[v] != new[v])
        expected += [(b, *labels, n) for labels, n in moved.items()]
        seen += pairs
    assert sorted(map(tuple, graph_jobs.component_changes(spark, scratch).collect())) == sorted(expected)


def test_a_vertex_that_knows_its_group_is_not_followed_further(spark, monkeypatch):
    written, stored = [], G.stored
    monkeypatch.setattr(G, "stored", lambda *args, **kwargs: written.append(stored(*args, **kwargs)) or written[-1])
    # a path whose edges are taken from one end, and a hub whose vertices all know their group at once
    pairs = [(i, i + 1) for i in range(64)] + [(1000, 1001 + i) for i in range(2000)]
    edges = spark.createDataFrame([(i, 0, a, b) for i, (a, b) in enumerate(pairs)], "line_id bigint, batch int, src bigint, dst bigint")
    assert G.spanning_links(edges).count() == len(pairs)
    moved = [table.filter("moved").count() + table.filter("not moved").count() for table in written if "moved" in table.columns]
    assert len(moved) > 4 and max(moved[1:]) <= 65
