"""Edge parsing and component operators against a plain union-find."""

from __future__ import annotations

import os
import random

from support import data_root, duckdb_frame

from rategraph.operators import graph as G
from rategraph.operators.labelings import check_component_roots, compare_labelings
from rategraph.plans import graph as graph_jobs
from rategraph.sources.edges import edges_quarantine, load_edges
from rategraph.sources.tables import EDGE_LINES


def union_find(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edges:
        parent.setdefault(s, s)
        parent.setdefault(t, t)
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


def edge_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def labels(df):
    return {r["vertex"]: r["component"] for r in df.collect()}


def test_strict_and_lenient_parse(spark):
    # made-up edge lines for the test, several deliberately malformed
    raw = ["1 2", "", "  # 5 7", "3\t4 0.5\r", "-1,2", "n5 -> n6", "7", "99999999999999999999 1", "8  9  "]
    lines = spark.createDataFrame([(i, 0, s) for i, s in enumerate(raw)], EDGE_LINES)
    strict = sorted((r["src"], r["dst"]) for r in load_edges(lines).collect())
    assert strict == [(1, 2), (3, 4), (8, 9)]
    assert sorted(r["line"] for r in edges_quarantine(lines).collect()) == sorted(
        ["-1,2", "n5 -> n6", "7", "99999999999999999999 1"]
    )
    lenient = sorted((r["src"], r["dst"]) for r in load_edges(lines, lenient=True).collect())
    assert lenient == [(1, 2), (1, 2), (3, 4), (5, 6), (8, 9)]


def test_small_graphs(spark):
    assert labels(G.connected_components(edge_df(spark, [(10, 20), (3, 5), (5, 4), (4, 3)]))) == {10: 10, 20: 10, 3: 3, 4: 3, 5: 3}
    assert labels(G.connected_components(edge_df(spark, [(7, 7)]))) == {7: 7}
    adjacency = {r["vertex"]: r["neighbors"] for r in G.graph_adjacency(edge_df(spark, [(7, 7), (1, 2), (2, 1)])).collect()}
    assert adjacency == {7: [7, 7], 1: [2, 2], 2: [1, 1]}


def test_long_path_converges(spark):
    path = [(i, i + 1) for i in range(999)]
    random.Random(3).shuffle(path)
    got = labels(G.connected_components(edge_df(spark, path)))
    assert len(got) == 1000 and set(got.values()) == {0}


def test_settled_vertices_leave_the_rounds(spark, monkeypatch):
    read, mark = [], G._mark_leaves
    monkeypatch.setattr(G, "_mark_leaves", lambda e: read.append(e.count()) or mark(e))
    stars = [(100 * i, 100 * i + j) for i in range(20) for j in range(1, 30)]
    path = [(5000 + i, 5001 + i) for i in range(40)]
    assert labels(G.connected_components(edge_df(spark, stars + path))) == union_find(stars + path)
    assert len(read) > 1 and max(read[1:]) <= len(path)


def test_random_graphs_match_union_find_with_and_without_salts(spark):
    rng = random.Random(11)
    for _ in range(3):
        pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)] + [(5, v) for v in range(30, 45)]
        expected = union_find(pairs)
        assert labels(G.connected_components(edge_df(spark, pairs))) == expected
        assert labels(G.connected_components(edge_df(spark, pairs), rows_per_salt=8)) == expected


def test_merge_in_steps_equals_one_run(spark):
    base = G.connected_components(edge_df(spark, [(10, 20), (3, 5), (5, 4), (4, 3)]))
    merged = labels(G.merge_components(base, edge_df(spark, [(20, 4), (1, 10)])))
    assert merged == {v: 1 for v in [1, 3, 4, 5, 10, 20]}
    rng = random.Random(5)
    pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(90)]
    first, second, third = pairs[:40], pairs[40:70], pairs[70:]
    step = G.connected_components(edge_df(spark, first))
    step = G.merge_components(step, edge_df(spark, second), rows_per_salt=4)
    step = G.merge_components(step, edge_df(spark, third))
    assert labels(step) == union_find(pairs)


def test_component_lookup_unknown_is_null(spark):
    base = G.connected_components(edge_df(spark, [(1, 2)]))
    probes = spark.createDataFrame([(2,), (9,), (2,)], "vertex bigint")
    assert labels(G.component_lookup(base, probes)) == {2: 1, 9: None}


def test_labeling_checks(spark):
    rows = [("a", 1, 1), ("a", 2, 1), ("b", 1, 2), ("b", 2, 2), ("c", 1, 1), ("c", 2, 2), ("d", 1, 1), ("d", 1, 2), ("e", 1, 2), ("e", 2, 1)]
    lab = spark.createDataFrame(rows, "run string, vertex bigint, component bigint")
    cmp = {(r["run_a"], r["run_b"]): r for r in compare_labelings(lab).collect()}
    assert cmp[("a", "b")]["equivalent"]
    assert cmp[("a", "c")]["n_split"] == 1 and not cmp[("a", "c")]["equivalent"]
    assert not cmp[("a", "d")]["equivalent"]
    roots = {(r["run"], r["component"]): r["root_ok"] for r in check_component_roots(lab).collect()}
    assert roots[("e", 1)] is False and roots[("e", 2)] is False and roots[("a", 1)] is True


def test_stored_graph_components_match_union_find(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    edges = duckdb_frame(data_dir, graph_jobs.VALID_EDGES_SQL)
    everything = union_find(zip(edges.src, edges.dst))
    assert labels(graph_jobs.connected_components(spark, data_dir)) == everything
    assert labels(graph_jobs.merge_components(spark, data_dir)) == everything
    batch0 = edges[edges.batch == 0]
    base = union_find(zip(batch0.src, batch0.dst))
    later = edges[edges.batch > 0]
    probes = set(later.src) | set(later.dst)
    assert labels(graph_jobs.component_lookup(spark, data_dir)) == {p: base.get(p) for p in probes}


def test_strict_lookup_raises_and_labeling_text_round_trip(spark, scratch):
    import pytest

    from rategraph.sources.labelings import read_labeling
    from rategraph.sources.text import write_lines

    base = G.connected_components(edge_df(spark, [(1, 2), (3, 3)]))
    with pytest.raises(Exception):
        G.component_lookup(base, spark.createDataFrame([(9,)], "vertex bigint"), strict=True).collect()
    path = os.path.join(scratch, "labels")
    write_lines(G.labeling_text(base), path)
    back = read_labeling(spark, path, run="r1")
    assert sorted((r["run"], r["vertex"], r["component"]) for r in back.collect()) == [("r1", 1, 1), ("r1", 2, 1), ("r1", 3, 3)]


def test_text_files_read_as_edges_and_ratings(spark, scratch):
    from rategraph.sources.edges import read_edges
    from rategraph.sources.ratings import read_ratings

    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as handle:
        handle.write("1 2\n\n# comment\n3\t4\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as handle:
        handle.write("5 6 1.0\n-7,8\n")
    assert sorted((r["src"], r["dst"]) for r in read_edges(spark, folder).collect()) == [(1, 2), (3, 4), (5, 6)]
    assert len(read_edges(spark, folder, lenient=True).collect()) == 4
    ratings_dir = os.path.join(scratch, "ratings")
    os.makedirs(ratings_dir)
    with open(os.path.join(ratings_dir, "r.csv"), "w", encoding="utf-8") as handle:
        handle.write("A,1,,3\nB,x,1,2\n")
    got = [(r["item"], r["ratings"]) for r in read_ratings(spark, ratings_dir).collect()]
    assert got == [("A", [1, None, 3])]


def test_withdrawn_loads_equal_a_run_on_the_others(spark):
    import random

    from rategraph.operators.graph import connected_components, withdrawn_components

    rng = random.Random(3)
    edges = [(rng.choice([0, 0, 0, 1, 2, 3]), rng.randrange(60), rng.randrange(60)) for _ in range(55)] + [(2, 100, 100), (2, 101, 102), (1, 102, 101)]
    label = lambda kept: {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(kept, "src long, dst long")).collect()}
    old, expected = label([e[1:] for e in edges]), set()
    for batch in range(4):
        new = label([e[1:] for e in edges if e[0] != batch])
        expected |= {(batch, v, c, new.get(v)) for v, c in old.items() if new.get(v) != c}
    found = withdrawn_components(spark.createDataFrame(edges, "batch int, src long, dst long"), rows_per_salt=20).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_withdrawals_look_up_edges_in_the_whole_labeling_once(spark, monkeypatch):
    sizes, join = [], G.lookup_join

    def counted(facts, lookup, on, **options):
        if on in ("src", "dst"):
            sizes.append(lookup.count())
        return join(facts, lookup, on=on, **options)

    monkeypatch.setattr(G, "lookup_join", counted)
    edges = [(0, 0, v) for v in range(1, 200)] + [(1, 3, 500), (1, 600, 601), (2, 601, 7), (2, 7, 601)]
    found = G.withdrawn_components(spark.createDataFrame(edges, "batch int, src long, dst long")).collect()
    assert {tuple(row) for row in found if row["batch"] != 0} == {(1, 500, 0, None), (1, 600, 0, None), (2, 600, 0, 600), (2, 601, 0, 600)}
    assert sum(size >= 200 for size in sizes) == 2  # one for either end
