"""Samples for the driver, and sizes of what travels between tasks, do not grow with partitions or queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from rategraph.llm.context_mixing import most_frequent
from rategraph.llm.nearest import GROUP_BYTES, part_rows
from rategraph.llm.texts import hash_sample


def test_many_partitions_send_no_more_rows(spark):
    rows = spark.range(40_000, numPartitions=64).withColumnRenamed("id", "doc_id")
    sample = hash_sample(rows, "doc_id", 100)
    expected = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(100)
    assert sample.collect() == expected.collect()
    # what is left to be sorted, over all partitions
    plan = sample._jdf.queryExecution().optimizedPlan()
    while "Sort" not in plan.nodeName():
        plan = plan.children().head()
    filtered = plan.children().head().toString()
    assert "Filter" in filtered
    limit = int(filtered.split("< ")[1].split(")")[0])
    assert 100 <= rows.filter(F.xxhash64("doc_id") < limit).count() < 250
    assert hash_sample(rows.limit(7), "doc_id", 100).count() == 7 and hash_sample(rows.limit(0), "doc_id", 5).count() == 0


def test_groups_grow_with_the_rows_up_to_their_memory():
    small, large = (part_rows(n, 2048, 64, 8) for n in (10_000, 10_000_000))
    assert small == 2048 and large * 64 * 8 == GROUP_BYTES


def test_most_frequent_words(spark):
    words = spark.range(3000).selectExpr("cast(id as string) as word", "cast(10000 / (id + 1) as long) as n")
    expected = words.orderBy(F.desc("n"), "word").limit(150).collect()
    assert most_frequent(words, 150).collect() == expected and most_frequent(words.limit(0), 5).count() == 0
