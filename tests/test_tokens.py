"""Word counts and multiset reconciliation on hand-built lines."""

from __future__ import annotations

from rategraph.operators.compare import diff_multisets


def counts(df):
    return {r["token"]: r["n"] for r in df.collect()}


def test_diff_counts_duplicates(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "token string, n bigint")
    right = spark.createDataFrame([("a", 1), ("b", 3), (None, 1)], "token string, n bigint")
    got = sorted((r["token"] or "", r["n"], r["side"], r["copies"]) for r in diff_multisets(left, right).collect())
    assert got == [("", 1, "right", 1), ("a", 1, "left", 1), ("b", 2, "left", 1), ("b", 3, "right", 1)]
    assert diff_multisets(left, left).count() == 0
