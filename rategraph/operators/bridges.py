"""The edges whose removal splits a component of an undirected graph, and what each would cut off.

A spanning forest is walked once around every tree, down and up each of its edges. The walk is a linked list of arcs,
whose places are found by pointer jumping: each round doubles how far an arc sees, so a long path takes as many
rounds as the logarithm of its length. Most arcs only look for the next stop, and only the stops, one arc in sixteen or
so, go on to the end. What hangs below a tree edge is then one stretch of the walk.

Every edge outside the forest puts the same 64-bit hash on both of its ends. Below a tree edge they cancel out under
exclusive or unless such an edge leads elsewhere, so a tree edge is a bridge if nothing is left. Only if the hashes of
different edges happen to cancel, with a probability of 2^-64 for each tree edge, would an edge be listed wrongly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rategraph.operators.density import simple_edges
from rategraph.operators.graph import spanning_links, stored
from rategraph.operators.skew import ROWS_PER_SALT, lookup_join, salts_for

# arcs out of one vertex that a task should put in order
ARCS_PER_PART = 2_000_000
# one arc in so many is a stop, from which the others learn their place
ARCS_PER_STOP = 16


def _walk(tree: DataFrame, marks: DataFrame, n_salts: int, n_parts: int) -> DataFrame:
    """The walk around each tree of ``edge, a, b, component``: ``arc, next, mark``.

    Arcs 2 i and 2 i + 1 lead along edge i from a to b and back. ``next`` is negative at the end of a walk, which starts
    and ends at the component's smallest vertex. One arc into each vertex carries the vertex's ``mark``, the others 0.
    """
    ways = [F.struct((F.col("edge") * 2 + i).alias("arc"), F.col(tail).alias("tail")) for i, tail in enumerate("ab")]
    arcs = tree.select("component", F.inline(F.array(*ways)))
    # the arcs out of a vertex form a ring; a hub's ring is put together from several parts
    arcs = arcs.withColumn("part", F.pmod(F.xxhash64("arc"), F.lit(n_parts)))
    around = Window.partitionBy("tail").orderBy("part")
    parts = arcs.groupBy("tail", "part").agg(F.min("arc").alias("first"))
    parts = parts.select("tail", "part", F.lead("first").over(around).alias("following"), F.first("first").over(around).alias("start"))
    parts = lookup_join(parts, marks.withColumnRenamed("vertex", "tail"), on="tail", salt_cols=["part"], n_salts=n_salts)
    ring = arcs.withColumn("turn", F.lead("arc").over(Window.partitionBy("tail", "part").orderBy("arc"))).join(parts, ["tail", "part"])
    # whoever comes in by an arc's reverse leaves by the arc that follows it in the ring
    back = F.col("arc").bitwiseXOR(F.lit(1))
    turn = F.coalesce("turn", "following")
    ends = turn.isNull() & (F.col("tail") == F.col("component"))
    return ring.select(
        back.alias("arc"), F.when(ends, -1 - back).otherwise(F.coalesce(turn, "start")).alias("next"),
        F.when(F.col("arc") == F.col("start"), F.coalesce("mark", F.lit(0))).otherwise(0).alias("mark"),
    )


def _ahead(arcs: DataFrame) -> DataFrame:
    return arcs.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("mark").alias("more"), F.col("left").alias("further"))


def _jumped(arcs: DataFrame, ahead: DataFrame) -> DataFrame:
    """``arc, next, mark, left`` after a jump to where ``next`` has come; the end of a walk stays."""
    return arcs.join(ahead, "next", "left").select(
        "arc", F.coalesce("then", "next").alias("next"), F.col("mark").bitwiseXOR(F.coalesce("more", F.lit(0))).alias("mark"),
        (F.col("left") + F.coalesce("further", F.lit(0))).alias("left"),
    )


def _followed(arcs: DataFrame, there: Column) -> DataFrame:
    """``arc, next, mark, left`` with every arc moved on until ``there`` holds for its ``next``.

    Arcs that have arrived are stored apart, so that no round reads what an earlier one has moved on.
    """
    arrived = None
    while True:
        split = stored(arcs.withColumn("there", there), ["there"])
        here, moving = (split.filter(which).drop("there") for which in ("there", "not there"))
        arrived = here if arrived is None else arrived.unionByName(here)
        if moving.isEmpty():
            return arrived
        arcs = _jumped(moving, _ahead(arrived.unionByName(moving)))


def _places(walk: DataFrame) -> DataFrame:
    """For each arc of ``arc, next, mark``, itself and all arcs after it: their number ``left`` and their marks' exclusive or."""
    end = F.col("next") < 0
    stop = [F.pmod(F.xxhash64(arc), F.lit(ARCS_PER_STOP)) == 0 for arc in ("arc", "next")]
    near = _followed(walk.select("arc", "next", "mark", F.lit(1).cast("long").alias("left")), end | stop[1])
    # most stops are on the way until the last rounds, so all of them stay in one table
    stops = stored(near.filter(stop[0]))
    while not stops.filter(~end).isEmpty():
        stops = stored(_jumped(stops, _ahead(stops)))
    return _jumped(near, _ahead(stops)).select("arc", "mark", "left")


def _smallest_below(bridges: DataFrame, places: DataFrame, n_salts: int) -> DataFrame:
    """``bridges`` with ``cut_component``, the smallest head among ``places`` whose ``left`` is in [low, high).

    Minima are kept for aligned stretches of 1, 2, 4, ... arcs; any range consists of at most two of each length.
    """
    longest = bridges.agg(F.max(F.col("high") - F.col("low"))).first()[0] or 1
    levels = F.sequence(F.lit(0), F.lit(longest.bit_length() - 1))
    spread = places.repartitionByRange("component", "left")  # neighbours meet before the shuffle
    spread = spread.select("component", "left", "head", F.explode(levels).alias("level"))
    stretch = F.struct("component", "level", F.expr("shiftright(left, level)").alias("at")).alias("stretch")
    minima = spread.groupBy(stretch).agg(F.min("head").alias("smallest"))
    asked = bridges.withColumn("level", F.explode(F.sequence(F.lit(0), F.floor(F.log2(F.col("high") - F.col("low"))).cast("int"))))
    asked = asked.withColumn("from", -F.expr("shiftright(-low, level)")).withColumn("to", F.expr("shiftright(high, level)"))
    odd = [F.when((F.col("from") < F.col("to")) & (F.col(end) % 2 == 1), F.col(end) - less) for end, less in (("from", 0), ("to", 1))]
    asked = asked.withColumn("left", F.explode(F.array_compact(F.array(*odd))))
    asked = asked.select(*bridges.columns, F.struct("component", "level", F.col("left").alias("at")).alias("stretch"))
    found = lookup_join(asked, minima, on="stretch", salt_cols=["vertex_a", "vertex_b"], n_salts=n_salts, how="inner")
    return found.groupBy(*bridges.columns).agg(F.min("smallest").alias("cut_component"))


def graph_bridges(edges: DataFrame, rows_per_salt: int | None = ROWS_PER_SALT) -> DataFrame:
    """The bridges of ``src, dst``: ``vertex_a, vertex_b, component, cut_component, n_cut_off``.

    Direction, repeated edges and self-loops do not matter. ``component`` is the smallest vertex of the component,
    ``cut_component`` the smallest of the part that loses its connection to that vertex, and ``n_cut_off`` the part's size.
    """
    e = stored(simple_edges(edges))
    n_arcs = 2 * e.count()
    n_salts, n_parts = salts_for(n_arcs, rows_per_salt), salts_for(n_arcs, rows_per_salt or ARCS_PER_PART)
    rows = e.select(F.lit(0).alias("batch"), F.lit(0).alias("line_id"), F.col("a").alias("src"), F.col("b").alias("dst"))
    links = spanning_links(rows, rows_per_salt)
    tree = stored(links.select(F.monotonically_increasing_id().alias("edge"), F.col("src").alias("a"), F.col("dst").alias("b"), "component"))
    others = e.join(tree, ["a", "b"], "left_anti").select(F.explode(F.array("a", "b")).alias("vertex"), F.xxhash64("a", "b").alias("mark"))
    places = _places(_walk(tree, others.groupBy("vertex").agg(F.bit_xor("mark").alias("mark")), n_salts, n_parts))
    # the walk goes down an edge before it comes up again
    ways = places.groupBy(F.expr("shiftright(arc, 1)").alias("edge")).agg(
        (F.min("left") + 1).alias("low"), (F.max("left") + 1).alias("high"), F.max_by("arc", "left").alias("down"), (F.bit_xor("mark") == 0).alias("bridge")
    )
    below = F.when(F.col("down") % 2 == 0, F.col("b")).otherwise(F.col("a"))
    both = stored(ways.join(tree, "edge").select("a", "b", "component", "low", "high", "bridge", below.alias("head")))
    bridges = both.filter("bridge").select(
        F.col("a").alias("vertex_a"), F.col("b").alias("vertex_b"), "component", F.expr("shiftright(high - low + 1, 1)").alias("n_cut_off"), "low", "high"
    )
    # every vertex but a walk's first is entered downwards once
    entered = both.select("component", (F.col("high") - 1).alias("left"), "head")
    return _smallest_below(bridges, entered, n_salts).select("vertex_a", "vertex_b", "component", "cut_component", "n_cut_off")
