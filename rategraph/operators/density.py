"""How closely knit an undirected graph is around each vertex: triangles and core numbers.

Both work on the distinct edges between different vertices, in either direction; self-loops only list their vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rategraph.operators.graph import connected_components, graph_vertices, stored
from rategraph.operators.skew import ROWS_PER_SALT, lookup_join, salts_for
from rategraph.session import ensure_checkpoint_dir


def simple_edges(edges: DataFrame) -> DataFrame:
    """The distinct edges ``a < b`` of ``src, dst``, without self-loops."""
    return edges.filter("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    ends = [F.struct(F.col(one).alias("vertex"), F.col(other).alias("other")) for one, other in ("ab", "ba")]
    return edges.select(F.explode(F.array(*ends)).alias("e")).select("e.*")


def triangle_counts(edges: DataFrame, rows_per_salt: int | None = ROWS_PER_SALT) -> DataFrame:
    """Distinct neighbours and triangles of every endpoint of ``src, dst``: ``vertex, n_neighbors, n_triangles``.

    Every edge points to its end with more neighbours. Then no vertex of m edges points to more than sqrt(2 m)
    others, not even a hub, and a triangle is an edge whose ends point to the same vertex.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = simple_edges(edges).checkpoint()
    n_salts = salts_for(e.count(), rows_per_salt)
    degrees = _both_ways(e).groupBy("vertex").agg(F.count("*").alias("n_neighbors")).checkpoint()
    ranked = e
    for end in ("a", "b"):
        rank = degrees.select(F.col("vertex").alias(end), F.struct("n_neighbors", "vertex").alias(f"rank_{end}"))
        ranked = lookup_join(ranked, rank, on=end, salt_cols=["b" if end == "a" else "a"], n_salts=n_salts, how="inner")
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    arcs = ranked.select(low["vertex"].alias("low"), high["vertex"].alias("high")).checkpoint()
    ahead = arcs.groupBy("low").agg(F.collect_list("high").alias("ahead")).checkpoint()
    # the ends that point nowhere, such as the largest hub, drop out here
    met = lookup_join(arcs, ahead.select(F.col("low").alias("high"), F.col("ahead").alias("of_high")), on="high", salt_cols=["low"], n_salts=n_salts, how="inner")
    thirds = met.join(ahead, "low").select("low", "high", F.array_intersect("ahead", "of_high").alias("third")).filter(F.size("third") > 0)
    ends = F.array(*[F.struct(F.col(end).alias("vertex"), F.size("third").cast("long").alias("n")) for end in ("low", "high")])
    corners = thirds.select(F.explode(F.concat(ends, F.transform("third", lambda v: F.struct(v.alias("vertex"), F.lit(1).cast("long").alias("n"))))).alias("c"))
    triangles = corners.groupBy("c.vertex").agg(F.sum("c.n").alias("n_triangles"))
    found = graph_vertices(edges).join(degrees, "vertex", "left").join(triangles, "vertex", "left")
    return found.fillna(0, ["n_neighbors", "n_triangles"]).select("vertex", "n_neighbors", "n_triangles")


def _without_trees(e: DataFrame, n_salts: int) -> DataFrame:
    """The edges ``a, b`` that are left when vertices with a single neighbour are removed again and again.

    A round removes whole chains of vertices with one or two neighbours that end in one with a single neighbour. What
    a removed chain hung on takes part in the next round only if two or more chains, or all but one edge, are gone,
    so the number of rounds grows with the logarithm of the graph and not with the length of its paths.
    """
    while True:
        degrees = stored(_both_ways(e).groupBy("vertex").agg(F.count("*").alias("n")).filter("n <= 2"))
        tips = degrees.filter("n = 1").select("vertex")
        if tips.isEmpty():
            return e
        thin = [degrees.select(F.col("vertex").alias(end)) for end in ("a", "b")]
        links = e.join(thin[0], "a", "left_semi").join(thin[1], "b", "left_semi").select(F.col("a").alias("src"), F.col("b").alias("dst"))
        chains = connected_components(links.unionByName(tips.select(F.col("vertex").alias("src"), F.col("vertex").alias("dst"))))
        ending = chains.join(tips, "vertex", "left_semi").select("component").distinct()
        gone = stored(chains.join(ending, "component", "left_semi").select("vertex", F.lit(True).alias("gone")))
        for end, other in ("ab", "ba"):
            e = lookup_join(e, gone.withColumnRenamed("vertex", end), on=end, salt_cols=[other], n_salts=n_salts).filter("gone is null").drop("gone")
        e = stored(e)


def core_numbers(edges: DataFrame, rows_per_salt: int | None = ROWS_PER_SALT) -> DataFrame:
    """The largest k for which each endpoint of ``src, dst`` is in a k-core: ``vertex, core``.

    Trees are peeled off first. In the rest every vertex starts with its number of neighbours and takes, round by
    round, the largest h for which h neighbours have at least h. The values never rise and settle at the core
    numbers. The smallest value of a round is final for the vertices that have it, and they no longer count for the others,
    so the next round reads only the edges to the rest. A hub's neighbours are counted by value, so its list never
    comes together in one task.
    """
    e = stored(simple_edges(edges))
    n_salts = salts_for(2 * e.count(), rows_per_salt)
    near = stored(_both_ways(_without_trees(e, n_salts)))
    live = stored(near.groupBy("vertex").agg(F.count("*").alias("core")))
    cores, least = live.limit(0), 0
    above = Window.partitionBy("vertex").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    while not live.isEmpty():
        values = live.select(F.col("vertex").alias("other"), F.col("core").alias("value"))
        near = stored(lookup_join(near.select("vertex", "other"), values, on="other", salt_cols=["vertex"], n_salts=n_salts, how="inner"))
        counted = near.groupBy("vertex", "value").agg(F.count("*").alias("n"))
        reached = counted.select("vertex", F.least("value", F.sum("n").over(above)).alias("h")).groupBy("vertex").agg(F.max("h").alias("h"))
        # every vertex of this round is in a core of at least the smallest value so far
        core = F.greatest("h", F.lit(least).cast("long"))
        after = stored(live.join(reached, "vertex", "left").select("vertex", core.alias("core"), (core < F.col("core")).alias("fell")))
        least, fell = after.agg(F.min("core"), F.max("fell")).first()
        final = F.col("core") <= least if fell else F.lit(True)
        cores = cores.unionByName(after.filter(final).select("vertex", "core"))
        live = after.filter(~final).select("vertex", "core")
    peeled = e.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().withColumn("peeled", F.lit(1).cast("long"))
    found = graph_vertices(edges).join(cores, "vertex", "left").join(peeled, "vertex", "left")
    return found.select("vertex", F.coalesce("core", "peeled", F.lit(0)).alias("core"))
