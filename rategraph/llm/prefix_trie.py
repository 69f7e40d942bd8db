"""The prefix trie of conversations: which conversations begin alike, and what sharing their beginnings saves.

A node stands for a distinct sequence of first turns. Its digest is the exclusive-or of two 64-bit hashes of each
turn and its position, so the digests of all prefixes are running totals, and one huge conversation can be spread
over many tasks. Nodes are the distinct digests, each owned by its member with the smallest id.

Totals over subtrees are added up in shards. A shard holds stretches of whole paths from the root. It enumerates
their distinct digests, gives each a slot by a minimal perfect hash that checks the stored digest, scatters the
counts of owned nodes into flat arrays, and adds every slot to its parent's, deepest first. Since each node is
owned once, the shards' totals add up to the trie's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rategraph.operators.skew import lookup_join, salts_for
from rategraph.session import ensure_checkpoint_dir

ROWS_PER_SHARD = 500_000
# turns of one conversation that a shard holds in a row
STRETCH = 1 << 17
# conversation ids that travel as one row on their way to a node's digest of them
IDS_PER_ROW = 1000
NODE = ["d1", "d2"]
PARENT = ["p1", "p2"]


class NodeSlots:
    """Slots 0 to n - 1 for n distinct digests (rows of two unsigned 64-bit integers)."""

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, used = digests, 0
        while len(left):
            # a digest that is alone in its place takes the next free slot; the others go to the next level
            table = np.full(2 * len(left), -1)
            place = self._place(left, len(self.levels), len(table))
            alone = np.flatnonzero(np.bincount(place, minlength=len(table)) == 1)
            table[alone] = np.arange(used, used + len(alone))
            used += len(alone)
            left = left[table[place] < 0]
            self.levels.append(table)
        self.digests = np.zeros_like(digests)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ digests[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        for level, table in enumerate(self.levels):
            open_rows = np.flatnonzero(slots < 0)
            slots[open_rows] = table[self._place(digests[open_rows], level, len(table))]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        slots = self._slots(digests)
        known = (slots >= 0) & (self.digests[slots] == digests).all(axis=1) if len(self.digests) else np.zeros(len(digests), bool)
        return np.where(known, slots, -1)


def subtree_totals(nodes: np.ndarray, parents: np.ndarray, depths: np.ndarray, counts: np.ndarray, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes, and the sums of ``counts`` (a column per measure) over each one's subtree.

    ``nodes`` and ``parents`` are digests. Repeated rows of a node add up. Every depth that ``stretch`` divides starts
    paths of its own, which the root's does as well.
    """
    order = np.lexsort(nodes.T)
    sorted_nodes = nodes[order]
    first = np.ones(len(order), bool)
    first[1:] = (sorted_nodes[1:] != sorted_nodes[:-1]).any(axis=1)
    table = NodeSlots(sorted_nodes[first])
    slots = table.find(nodes)
    totals = np.zeros((first.sum(), counts.shape[1]), np.int64)
    np.add.at(totals, slots, counts)
    parent, depth = np.full(len(totals), -1), np.zeros(len(totals), np.int64)
    parent[slots] = np.where(depths % stretch > 0, table.find(parents), -1)
    depth[slots] = depths
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        inner = level[parent[level] >= 0]
        np.add.at(totals, parent[inner], totals[inner])
    return table.digests, totals


def _running(rows: DataFrame, order: list[str], total: Callable, add: Callable[[Column, Column], Column], columns: dict[str, Column]) -> DataFrame:
    """Running totals within a conversation, over its ``part``s; no conversation is in one task whole."""
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[total(column).alias(name) for name, column in columns.items()])
    parts = parts.select("conv_id", "part", *[F.coalesce(total(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in columns])
    found = rows.select("*", *[total(column).over(inside).alias(name) for name, column in columns.items()]).join(parts, ["conv_id", "part"])
    return found.withColumns({name: add(F.col(name), F.col(f"before_{name}")) for name in columns}).drop(*[f"before_{name}" for name in columns])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, part, place, a, b, chars``: each turn's place from 1, two hashes of role and text, and its length.

    Turns without a conversation are dropped. A null turn number comes first; turns of equal number come in the
    order of their hashes.
    """
    said = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")]
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").alias("turn"), F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
        F.char_length(said[1]).cast("long").alias("chars"),
    )
    order = ["turn", "a", "b"]
    parted = rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    return _running(parted, order, F.sum, lambda x, y: x + y, {"place": F.lit(1).cast("long")}).drop("turn")


def with_shared_openings(turns: DataFrame, opening: Column, source: Column, longest: int) -> DataFrame:
    """Replace each conversation's first turns by those of another: ``conv_id, part, depth, size, a, b, chars``.

    ``opening`` turns (at most ``longest``) of conversation ``source`` come first, or all if it has fewer, then the
    conversation's own turns after its first ``opening``. Both are expressions on ``conv_id``. ``size`` is the
    number of turns. A conversation without any gets one row of depth 0, as all do, which stands for the root.
    """
    first = F.when(F.col("place") <= longest, F.struct("place", "a", "b", "chars"))
    own = turns.groupBy("conv_id").agg(F.max("place").alias("n_own"), F.sort_array(F.collect_list(first)).alias("first")).checkpoint()
    heads = own.select(F.col("conv_id").alias("source"), F.col("first").alias("head"))
    whole = own.select("conv_id", "n_own", opening.cast("long").alias("skip"), source.cast("long").alias("source")).join(heads, "source", "left")
    whole = whole.withColumn("head", F.slice(F.coalesce("head", F.array().cast(heads.schema["head"].dataType)), 1, F.col("skip").cast("int")))
    whole = whole.select("conv_id", "skip", "head", F.size("head").cast("long").alias("n_head"), F.greatest(F.col("n_own") - F.col("skip"), F.lit(0)).alias("n_rest"))
    size = (F.col("n_head") + F.col("n_rest")).alias("size")
    rest = lookup_join(turns, whole.drop("head"), on="conv_id", salt_cols=["place"], n_salts=salts_for(turns.count()), how="inner").filter("place > skip")
    rest = rest.select("conv_id", "part", (F.col("n_head") + F.col("place") - F.col("skip")).alias("depth"), size, "a", "b", "chars")
    nothing = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("chars"))
    heads = whole.select("conv_id", F.lit(-1).alias("part"), size, F.posexplode(F.concat(F.array(nothing), "head")).alias("depth", "turn"))
    return rest.unionByName(heads.select("conv_id", "part", F.col("depth").cast("long"), "size", "turn.a", "turn.b", "turn.chars"))


def _ids_digest(ends: DataFrame) -> DataFrame:
    """``d1, d2, ends_sha256``: the SHA-256 of each node's conversation ids, ascending and joined by commas.

    The ids are joined in rows of many where they lie, so that the task which hashes a node reads few rows, and
    holds one of them at a time.
    """

    def runs(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple]:
        key, found = None, []
        for batch in batches:
            for *node, value in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if found and (node != key or len(found) == limit):
                    yield *key, found
                    found = []
                key = node
                found.append(value)
        if found:
            yield *key, found

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for d1, d2, ids in runs(batches, IDS_PER_ROW):
            yield pa.RecordBatch.from_pydict({"d1": [d1], "d2": [d2], "least": [ids[0]], "ids": [",".join(map(str, ids))]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if node != key:
                    if state:
                        done.append((*key, state.hexdigest()))
                    key, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema=schema)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*key, state.hexdigest()), strict=True))], schema=schema)

    names = [*NODE, "ends_sha256"]
    schema = pa.schema([("d1", pa.int64()), ("d2", pa.int64()), ("ends_sha256", pa.string())])
    ordered = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    joined = ordered.mapInArrow(join, "d1 long, d2 long, least long, ids string")
    together = joined.repartition(*NODE).sortWithinPartitions(*NODE, "least").select(*NODE, "ids")
    return together.mapInArrow(digest, "d1 long, d2 long, ends_sha256 string")


def _shard_totals(paths: DataFrame, n_rows: int, rows_per_shard: int, stretch: int) -> DataFrame:
    """``d1, d2, n_leaves, saved_tokens``: the sums of ``leaf`` and ``saved`` over each node's subtree."""
    shard = F.pmod(F.xxhash64("conv_id", "stretch"), F.lit(salts_for(n_rows, rows_per_shard))).alias("shard")

    def add_up(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        digests = [np.stack([column(name).view(np.uint64) for name in names], axis=1) for names in (NODE, PARENT)]
        nodes, totals = subtree_totals(*digests, column("depth"), np.stack([column("leaf"), column("saved")], axis=1), stretch)
        return pa.table({"d1": nodes[:, 0].view(np.int64), "d2": nodes[:, 1].view(np.int64), "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1]})

    parts = paths.select(shard, *NODE, *PARENT, "depth", "leaf", "saved").groupBy("shard")
    found = parts.applyInArrow(add_up, "d1 long, d2 long, n_leaves long, saved_tokens long")
    return found.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, rows_per_shard: int = ROWS_PER_SHARD, stretch: int = STRETCH) -> DataFrame:
    """The trie of conversations given as ``conv_id, part, depth, size, a, b, chars``, one row per node.

    Returns ``conv_id`` (the node's smallest member), ``depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens`` and ``ends_sha256``. Members are the conversations that begin with the node's turns, and
    ``saved_tokens`` adds up, over the subtree, the characters of each node's last turn for every member but
    one. ``ends_sha256`` hashes the ids of the members that end here. No conversations give no rows.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    # the root's own row adds nothing to the digests, so the root is 0, 0
    marks = [F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(*order)) for order in (("depth", "a", "b"), ("b", "a", "depth"))]
    marked = turns.withColumns(dict(zip(["m1", "m2"], marks, strict=True)))
    paths = _running(marked, ["depth"], F.bit_xor, lambda x, y: x.bitwiseXOR(y), {"d1": F.col("m1"), "d2": F.col("m2")})
    paths = paths.select("conv_id", "depth", "size", "chars", *NODE, *[F.col(d).bitwiseXOR(F.col(m)).alias(p) for d, m, p in (("d1", "m1", "p1"), ("d2", "m2", "p2"))])
    paths = paths.checkpoint()
    nodes = paths.groupBy(*NODE, *PARENT, "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("deepest")
    ).checkpoint()
    n_rows = paths.count()
    # every node is counted on the path of the conversation that owns it
    own = nodes.select(
        "conv_id", "depth", (F.col("deepest") == F.col("depth")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    )
    counted = paths.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved"]).withColumn("stretch", F.floor(F.col("depth") / stretch))
    # the last node of a stretch also gets what the later stretches of its conversation add up to
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    ends = counted.groupBy("conv_id", "stretch").agg(F.max("depth").alias("depth"), F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    carried = ends.select("conv_id", "depth", F.sum("leaf").over(later).alias("more"), F.sum("saved").over(later).alias("more_saved")).filter("more is not null")
    counted = counted.join(carried, ["conv_id", "depth"], "left").fillna(0, ["more", "more_saved"])
    counted = counted.withColumns({"leaf": F.col("leaf") + F.col("more"), "saved": F.col("saved") + F.col("more_saved")})
    totals = _shard_totals(counted, n_rows, rows_per_shard, stretch)

    children = nodes.filter("depth > 0").groupBy(F.col("p1").alias("d1"), F.col("p2").alias("d2")).agg(F.count("*").alias("n_children"))
    found = nodes.join(totals, NODE).join(children, NODE, "left").join(_ids_digest(paths.filter("depth = size")), NODE, "left")
    # one node, such as the root, may be the parent of a large share of all
    parent = F.when(F.col("depth") > 0, F.struct(*PARENT)).alias("parent")
    owners = nodes.select(F.struct(F.col("d1").alias("p1"), F.col("d2").alias("p2")).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = lookup_join(found.select("*", parent), owners, on="parent", salt_cols=NODE, n_salts=salts_for(n_rows))
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
