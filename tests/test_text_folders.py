"""Jobs that read text folders, the labeling files audit, and chunked or blocked paths on hand-made rows."""

from __future__ import annotations

import os

import pytest

from rategraph.operators.kv import moved_entries, version_history
from rategraph.operators.recommend import recommend_titles
from rategraph.plans.labelings import labeling_files_audit
from rategraph.sources.labelings import labelings_quarantine, load_labelings, run_lines
from rategraph.sources.tables import LABELINGS


def lines_of(spark, path):
    return sorted(row["value"] for row in spark.read.text(path).collect())


def test_labeling_audit_names_every_fault(spark, scratch):
    rows = [("007", 1, 1), ("007", 2, 1), ("007", -3, -3), ("b/c", 1, 1), ("b/c", 2, 2), ("b/c", 4, 5), ("b/c", 4, 5)]
    spark.createDataFrame(rows, LABELINGS).write.parquet(f"{scratch}/labelings.parquet")
    found = sorted((row["fault"], row["id"]) for row in labeling_files_audit(spark, scratch).filter("run_a = '007' and run_b = 'b/c'").collect())
    assert found == [("only_a", -3), ("only_b", 4), ("root_b", 5), ("split", 1)]


def test_unreadable_labeling_lines_are_set_aside(spark, scratch):
    os.makedirs(f"{scratch}/run=x")
    with open(f"{scratch}/run=x/part", "w") as out:  # made-up lines, two of them malformed
        out.write("1 1\n-2 +1\n\n3\n4 4 4\n")
    lines = run_lines(spark, scratch)
    assert sorted(map(tuple, load_labelings(lines).collect())) == [("x", -2, 1), ("x", 1, 1)]
    assert sorted(row["line"] for row in labelings_quarantine(lines).collect()) == ["3", "4 4 4"]


def test_version_history_does_not_depend_on_chunks(spark):
    ops = [(i, 0, "put" if i % 3 == 0 else "get", "hot" if i % 4 else "cold", b"%d" % i if i % 3 == 0 else None) for i in range(60)]
    ops = spark.createDataFrame(ops, "request_id bigint, pos int, op string, key string, value binary")
    state = spark.createDataFrame([("hot", b""), ("idle", b"x")], "key string, value binary")
    whole, parts = (sorted(version_history(ops, state, rows_per_chunk=n).collect(), key=lambda x: (x["key"], x["version"])) for n in (1000, 7))
    assert whole == parts
    assert sum(row["n_reads"] for row in whole) == 40  # the first position already writes "cold"
    assert [row["to_request_id"] for row in whole if row["key"] == "idle"] == [None]


def test_moved_entries_change_their_shard(spark):
    state = spark.createDataFrame([(key, b"v") for key in ("", "a", "b", "A", "c")], "key string, value binary")
    # the hashes are 0, 97, 98, 65 and 99
    assert sorted((row["key"], row["from_shard"], row["to_shard"]) for row in moved_entries(state, 2, 3).collect()) == [("A", 1, 2), ("b", 0, 2), ("c", 1, 0)]


def test_recommendations_do_not_depend_on_blocks(spark):
    rows = [(i, f"t{i:02}", [None if (i * 7 + u * 5) % 3 == 0 else (i * u) % 6 - 1 for u in range(8)]) for i in range(30)]
    matrix = spark.createDataFrame([*rows, (99, "unrated", [None] * 8)], "line_id bigint, item string, ratings array<int>")
    one, many = (sorted(recommend_titles(matrix, max_block_rows=n).collect()) for n in (1000, 4))
    assert [row[:3] for row in one] == [row[:3] for row in many]
    assert [row["score"] for row in one] == pytest.approx([row["score"] for row in many])
    assert not [row for row in one if row["item"] == "unrated"]
    with pytest.raises(ValueError):
        recommend_titles(matrix.union(spark.createDataFrame([(100, "short", [1])], matrix.schema)))


def expected_recommendations(rows):
    """The definition, pair by pair."""
    vectors, found = {}, []
    for _, item, ratings in rows:
        known = [r for r in ratings if r is not None]
        filled = [sum(known) / len(known) if r is None else r for r in ratings] if known else []
        norm = sum(x * x for x in filled) ** 0.5
        vectors[item] = [x / norm for x in filled] if norm else None
    for user in range(len(rows[0][2])):
        scores = []
        for _, item, own in rows:
            if own[user] is not None or not vectors[item]:
                continue
            near = [(sum(map(lambda x, y: x * y, vectors[item], vectors[other])), r[user]) for _, other, r in rows if vectors[other] and r[user] is not None]
            weight = sum(abs(s) for s, _ in near)
            if weight >= 1e-9:
                scores.append((-round(sum(s * r for s, r in near) / weight, 9), item))
        found += [(user + 1, rank, item, -score) for rank, (score, item) in enumerate(sorted(scores)[:10], 1)]
    return found


@pytest.mark.parametrize("table_users", [1000, 4])
@pytest.mark.parametrize("signs", ["positive", "one sign a line", "a few of both signs", "equal"])
def test_recommendations_follow_their_definition(spark, signs, table_users):
    def rating(line, user):
        if (line * 7 + user * 5 + line * user) % 3 == 0:
            return None
        value = 5 if signs == "equal" else (line * user + line) % 6
        flip = signs == "one sign a line" and line % 4 == 0 or signs == "a few of both signs" and line % 9 == 0 and user % 2
        return -value if flip else value

    rows = [(i, f"t{i:02}", [rating(i, u) for u in range(8)]) for i in range(40)] + [(99, "unrated", [None] * 8)]
    matrix = spark.createDataFrame(rows, "line_id bigint, item string, ratings array<int>")
    found = sorted(tuple(row) for row in recommend_titles(matrix, max_block_rows=16, table_users=table_users).collect())
    expected = expected_recommendations(rows)
    assert [row[:3] for row in found] == [row[:3] for row in expected]
    assert [row[3] for row in found] == pytest.approx([row[3] for row in expected])


def test_recommendations_shuffle_no_cells(spark):
    # before the last ranking, a block of lines sends on ten titles for each user, not a row for each blank cell
    rows = [(i, f"t{i:03}", [i % 5 + 1, None, None, i % 3 + 1]) for i in range(300)]
    best = recommend_titles(spark.createDataFrame(rows, "line_id bigint, item string, ratings array<int>"))
    assert best.count() == 0  # nobody who left a title blank has rated another
    rows += [(999, "rated", [1, 5, 4, 3])]
    plan = recommend_titles(spark.createDataFrame(rows, "line_id bigint, item string, ratings array<int>"))
    assert plan.count() == 20 and "Join" not in plan._jdf.queryExecution().toString()
