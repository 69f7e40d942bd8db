"""The prefix trie of conversations against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rategraph.llm.prefix_trie import NodeSlots, ordered_turns, prefix_trie, with_shared_openings
from rategraph.llm.queries import shared_openings_trie

SCHEMA = "conv_id long, turn int, role string, text string, part string, depth string"


def plain_trie(rows):
    """Every node of the trie as a tuple of its columns, by walking each conversation's prefixes."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv: [x[2:] for x in sorted(found)] for conv, found in turns.items()}
    built = {}
    for conv, own in said.items():
        h = zlib.crc32(str(conv).encode()) % 6
        built[conv] = tuple(said.get(conv - conv % 100, [])[:h] + own[h:])
    members = defaultdict(list)
    for conv in sorted(built):
        for depth in range(len(built[conv]) + 1):
            members[built[conv][:depth]].append(conv)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    result = set()
    for node, found in members.items():
        ends = ",".join(str(c) for c in found if len(built[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        result.add((found[0], len(node), parent, len(found), len(children[node]), leaves[node], saved[node], digest))
    return result


@pytest.fixture(scope="module")
def rows():
    """Made-up chats over few sentences, so that many begin alike, with null parts and a long one."""
    rng = random.Random(5)
    found = []
    for conv in [*range(140), *range(205, 330)]:
        for turn in range(rng.choice([1, 2, 3, 5, 7, 9])):
            found.append((conv, turn if turn else None, rng.choice(["user", None]), rng.choice(["hi 🎉", "", None, "why?"]), "x", "y"))
    found += [(401, turn, "user", "again", "x", "y") for turn in range(300)]
    return found


def test_trie_equals_a_plain_walk(spark, rows, scratch):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/conversations.parquet")
    got = shared_openings_trie(spark, scratch).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == plain_trie(rows)


def test_small_shards_and_stretches_give_the_same_trie(spark, rows):
    opening, source = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6, F.col("conv_id") - F.col("conv_id") % 100
    turns = with_shared_openings(ordered_turns(spark.createDataFrame(rows, SCHEMA)), opening, source, 5)
    got = prefix_trie(turns, rows_per_shard=200, stretch=16).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == plain_trie(rows)


def test_no_conversations_give_no_nodes(spark, scratch):
    spark.createDataFrame([(None, 1, "user", "lost", "x", "y")], SCHEMA).write.parquet(f"{scratch}/conversations.parquet")
    assert shared_openings_trie(spark, scratch).collect() == []


def test_slots_are_distinct_and_unknown_digests_have_none():
    digests = np.unique(np.random.default_rng(1).integers(0, 50, (3000, 2)).astype(np.uint64), axis=0)
    table = NodeSlots(digests[::2])
    assert sorted(table.find(digests[::2])) == list(range(len(digests[::2])))
    assert (table.find(digests[1::2]) == -1).all()
    assert len(NodeSlots(digests[:0]).find(digests)) == len(digests)
