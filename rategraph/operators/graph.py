"""Graph operators on an undirected edge list ``(src, dst)``.

Connected components use alternating large-star and small-star contraction (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014), which converges in O(log^2 n) rounds
whatever the diameter, so long paths need few rounds. Each round is per-vertex minimum
aggregations (partial, map-side) and lookup joins. A vertex whose only edge leads to a smaller
vertex shares that vertex's label whatever follows, so it is set aside with its edge, and the next round
reads only the rest. On sparse graphs that is a third or less, so most of the work is the first round's.
Every round's edges are tables in the shared checkpoint folder, which cuts the lineage and lets a lost
executor recompute only the current round. The loop stops when no edge is left; the driver never
holds vertices or edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rategraph.operators.skew import ROWS_PER_SALT, lookup_join, salts_for, salts_of
from rategraph.session import fresh_path
from rategraph.sources.text import write_table


def _checked(col: str) -> F.Column:
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(f"NULL vertex in column {col}"))).otherwise(F.col(col))


def graph_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The distinct endpoints: ``vertex``."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("vertex")).distinct()


def graph_adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected neighbour lists with repeats kept, ascending: ``vertex, neighbors``.

    Each edge (u, v) adds v to u's list and u to v's; a self-loop adds the vertex twice. The list of
    a vertex is one output row by definition, so a hub's row grows with its degree.
    """
    both = edges.select(F.col(src).alias("vertex"), F.col(dst).alias("nbr")).unionByName(
        edges.select(F.col(dst).alias("vertex"), F.col(src).alias("nbr"))
    )
    return both.groupBy("vertex").agg(F.sort_array(F.collect_list("nbr")).alias("neighbors"))


def _min_smaller_neighbour(e: DataFrame, key: str) -> DataFrame:
    """For every vertex with a smaller neighbour: that smallest neighbour, keyed as ``key``."""
    return e.groupBy(F.col("b").alias(key)).agg(F.min("a").alias("m"))


def _large_star(e: DataFrame, n_salts: int) -> DataFrame:
    # every larger neighbour b of a is linked to m(a), the minimum of a and its neighbours
    mins = _min_smaller_neighbour(e, "a")
    joined = lookup_join(e, mins, on="a", salt_cols=["b"], n_salts=n_salts)
    # repeated edges are harmless to the small-star step that follows, which deduplicates
    return joined.select(F.coalesce("m", "a").alias("a"), F.col("b"))


def _small_star(e: DataFrame, n_salts: int) -> DataFrame:
    # b and every smaller neighbour a of b are linked to m(b), the minimum of b's smaller side
    mins = _min_smaller_neighbour(e, "b")
    joined = lookup_join(e, mins, on="b", salt_cols=["a"], n_salts=n_salts, how="inner")
    linked = joined.filter(F.col("a") != F.col("m")).select(F.col("m").alias("a"), F.col("a").alias("b"))
    centres = mins.select(F.col("m").alias("a"), F.col("b"))
    return linked.unionByName(centres).distinct()


def _mark_leaves(e: DataFrame) -> DataFrame:
    """Distinct edges with ``leaf``: true if ``b`` has no other edge."""
    centres = e.select(F.col("a").alias("b"), F.lit(True).alias("centre")).distinct()
    counted = e.withColumn("n", F.count("*").over(Window.partitionBy("b"))).join(centres, "b", "left")
    return counted.select("a", "b", ((F.col("n") == 1) & F.col("centre").isNull()).alias("leaf"))


def stored(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """The rows, written to the shared folder and read from there."""
    path = fresh_path(df.sparkSession, "edges")
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    rows_per_salt: int | None = ROWS_PER_SALT,
) -> DataFrame:
    """Label every endpoint with the smallest vertex id of its component: ``vertex, component``.

    Direction, repeated edges and self-loops do not matter; a vertex whose only edge is a
    self-loop labels itself. A NULL endpoint is an error.
    """
    e0 = edges.select(_checked(src).alias("src"), _checked(dst).alias("dst"))
    # one pass over the input: distinct undirected edges, self-loops kept only to list their vertex
    undirected = stored(e0.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    e = undirected.filter(F.col("a") != F.col("b"))
    n_salts = salts_for(e.count(), rows_per_salt)
    aside = []
    while not e.isEmpty():
        marked = stored(_mark_leaves(_small_star(_large_star(e, n_salts), n_salts)), partition_by=["leaf"])
        aside.append(marked.filter("leaf").select(F.col("b").alias("vertex"), F.col("a").alias("component")))
        e = marked.filter("not leaf").select("a", "b")
    # what a leaf hung on got its own label in a later round, or is the smallest vertex of its component
    labels = aside.pop() if aside else None
    while aside:
        known = labels.select(F.col("vertex").alias("component"), F.col("component").alias("final"))
        leaves = lookup_join(aside.pop(), known, on="component", salt_cols=["vertex"], n_salts=n_salts)
        labels = leaves.select("vertex", F.coalesce("final", "component").alias("component")).unionByName(labels)
    own = undirected.filter(F.col("a") == F.col("b")).select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    if labels is None:
        return own
    both = F.array(F.struct("vertex", "component"), F.struct(F.col("component").alias("vertex"), "component"))
    return labels.select(F.inline(both)).unionByName(own).groupBy("vertex").agg(F.min("component").alias("component"))


def merge_components(labeling: DataFrame, new_edges: DataFrame, rows_per_salt: int | None = ROWS_PER_SALT) -> DataFrame:
    """Fold new edges ``src, dst`` into a labeling without the edges behind it: ``vertex, component``."""
    return relabel_components(labeling, new_edges, rows_per_salt).select("vertex", "component")


def with_labels(edges: DataFrame, labeling: DataFrame, n_salts: int = 1) -> DataFrame:
    """``edges`` with the labels of their ends as ``src_label`` and ``dst_label``, NULL for a vertex without one."""
    edges = edges.withColumns({end: _checked(end) for end in ("src", "dst")})
    for end, other in (("src", "dst"), ("dst", "src")):
        labels = labeling.select(F.col("vertex").alias(end), F.col("component").alias(f"{end}_label"))
        edges = lookup_join(edges, labels, on=end, salt_cols=[other], n_salts=n_salts)
    return edges


def relabel_components(labeling: DataFrame, new_edges: DataFrame, rows_per_salt: int | None = ROWS_PER_SALT, labelled: bool = False) -> DataFrame:
    """The labeling ``(vertex, component)`` after new edges ``src, dst``: ``vertex, component, previous``.

    ``previous`` is the vertex's label before, NULL for a new vertex.

    Each new edge is mapped to the labels of its endpoints (an unseen endpoint stands for
    itself), components are computed on that contracted graph, and the result relabels every old
    vertex and adds the new ones. Labels stay the smallest vertex id of each merged component,
    provided the input labels are. ``labelled`` new edges have been through ``with_labels`` and are not looked up again.
    """
    lab = labeling.select("vertex", "component")
    n_salts = salts_of(lab, rows_per_salt)
    # the new edges with their endpoints' labels are read twice (contracted graph, unseen
    # endpoints); they are as small as the new batch, so store them rather than redo the
    # lookups against the stored labeling
    with_both = new_edges if labelled else stored(with_labels(new_edges.select("src", "dst"), lab, n_salts))
    contracted = with_both.select(F.coalesce("src_label", "src").alias("src"), F.coalesce("dst_label", "dst").alias("dst"))
    merged = connected_components(contracted, rows_per_salt=rows_per_salt)
    relabel = merged.select(F.col("vertex").alias("component"), F.col("component").alias("new_component"))
    old = lookup_join(lab, relabel, on="component", salt_cols=["vertex"], n_salts=n_salts).select(
        "vertex", F.coalesce("new_component", "component").alias("component"), F.col("component").alias("previous")
    )
    # endpoints without a label are the new vertices; no pass over the stored labeling is needed
    unseen = with_both.select(F.when(F.col("src_label").isNull(), F.col("src")).alias("vertex")).unionByName(
        with_both.select(F.when(F.col("dst_label").isNull(), F.col("dst")).alias("vertex"))
    )
    fresh = unseen.filter(F.col("vertex").isNotNull()).distinct().join(merged, "vertex", "inner")
    return old.unionByName(fresh.select("vertex", "component", F.lit(None).cast("bigint").alias("previous")))


def _joined_by_first_edges(live: DataFrame, n_salts: int) -> DataFrame:
    """The groups that form when every vertex of ``a, b, at`` takes its first edge: ``vertex, at, group``.

    ``at`` is the edge that the vertex took. Following the edges to ever earlier ones ends at two vertices that took the
    same edge; the smaller one names the group. Each step doubles how far a vertex sees.
    """
    ends = [F.struct(F.col(one).alias("vertex"), F.col(other).alias("group")) for one, other in ("ab", "ba")]
    firsts = live.select("at", F.inline(F.array(*ends))).groupBy("vertex").agg(F.min(F.struct("at", "group")).alias("first"))
    taken = stored(firsts.select("vertex", "first.*"))
    back = taken.select(F.col("vertex").alias("group"), F.col("at").alias("back"))
    group = F.when((F.col("at") == F.col("back")) & (F.col("vertex") < F.col("group")), F.col("vertex")).otherwise(F.col("group"))
    moving = seen = stored(lookup_join(taken, back, on="group", salt_cols=["vertex"], n_salts=n_salts, how="inner").select("vertex", "at", group.alias("group")))
    arrived = None
    while True:
        ahead = seen.select(F.col("vertex").alias("group"), F.col("group").alias("then"))
        further = lookup_join(moving, ahead, on="group", salt_cols=["vertex"], n_salts=n_salts, how="inner")
        further = stored(further.select("vertex", "at", F.col("then").alias("group"), (F.col("then") != F.col("group")).alias("moved")), partition_by=["moved"])
        moving, there = (further.filter(which).drop("moved") for which in ("moved", "not moved"))
        arrived = there if arrived is None else arrived.unionByName(there)
        if moving.isEmpty():
            return arrived
        seen = arrived.unionByName(moving)


def spanning_links(edges: DataFrame, rows_per_salt: int | None = ROWS_PER_SALT) -> DataFrame:
    """The edges that joined two until then separate components, if edges are read in ``(batch, line_id)`` order.

    Takes and returns ``line_id, batch, src, dst``, and adds ``component``, the smallest vertex id of the final
    component. These edges are the minimum spanning forest under that order, so they are found by Boruvka
    rounds: the first edge at each component is one of them, and the components that such edges join become
    one vertex of the next round. Rounds at least halve the number of components that still have edges, and
    what a round found is not read again before the last one is done.
    """
    place = F.struct("batch", "line_id", "src", "dst")
    live = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), place.alias("at"))
    rounds = []
    while True:
        # of the edges between the same two components only the first can be a link
        ends = live.filter("a != b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        live = stored(ends.agg(F.min("at").alias("at")))
        n_live = live.count()
        if rounds and not n_live:
            break
        n_salts = salts_for(n_live, rows_per_salt)
        groups = _joined_by_first_edges(live, n_salts)
        rounds.append((groups, n_salts))
        # every vertex with an edge has taken one, so both ends are in the groups
        for end, other in ("ab", "ba"):
            named = groups.select(F.col("vertex").alias(end), F.col("group").alias("new"))
            live = lookup_join(live, named, on=end, salt_cols=[other], n_salts=n_salts, how="inner").drop(end).withColumnRenamed("new", end)
    links = last = None
    for groups, n_salts in reversed(rounds):
        # the vertex that names a group took the same edge as another one
        found = groups.withColumn("link", F.col("vertex") != F.col("group"))
        if last is not None:
            known = last.select(F.col("vertex").alias("group"), F.col("group").alias("final"))
            found = lookup_join(found, known, on="group", salt_cols=["vertex"], n_salts=n_salts)
            found = found.select("vertex", "at", F.coalesce("final", "group").alias("group"), "link")
        last = stored(found)
        own = last.filter("link").select("group", "at.*")
        links = own if links is None else links.unionByName(own)
    # the links of a component touch all of its vertices
    smallest = links.groupBy("group").agg(F.min(F.least("src", "dst")).alias("component"))
    named = lookup_join(links, smallest, on="group", salt_cols=["src", "dst"], n_salts=rounds[0][1], how="inner")
    return named.select("line_id", "batch", "src", "dst", "component")


def withdrawn_components(edges: DataFrame, rows_per_salt: int | None = ROWS_PER_SALT) -> DataFrame:
    """What withdrawing each load alone would change: ``batch, vertex, old_component, new_component``.

    ``edges`` has ``batch, src, dst``. A row is a vertex that the other loads label differently, or no longer name
    (NULL). The largest load stays whenever another one is withdrawn, so the groups of vertices that it joins are
    single vertices of those runs, which then only read the other loads' edges. They are labelled in one run, in which a
    vertex is a pair of the withdrawn load and a group, and only where that load has edges.
    """
    lines = stored(edges.select("batch", F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    n_salts = salts_of(lines, rows_per_salt)
    largest = lines.filter("batch is not null").groupBy("batch").count().orderBy(F.desc("count"), "batch").first()
    in_largest = F.col("batch").eqNullSafe(F.lit(largest["batch"] if largest else None))
    joined = stored(connected_components(lines.filter(in_largest), rows_per_salt=rows_per_salt))
    others = stored(with_labels(lines.filter(~in_largest), joined, n_salts))
    members = stored(
        relabel_components(joined, others, rows_per_salt, labelled=True).select(
            "vertex", F.coalesce("previous", "vertex").alias("group"), F.col("previous").isNotNull().alias("stays"), F.col("component").alias("old_component")
        )
    )
    # a group is named after one of its members, whose row stands for the group
    groups = stored(members.filter("vertex = group").select("group", "stays", "old_component"))
    placed = others.select("batch", *(F.coalesce(f"{end}_label", end).alias(end) for end in ("src", "dst"))).distinct()
    placed = stored(lookup_join(placed, groups.select(F.col("group").alias("src"), "old_component"), on="src", salt_cols=["dst"], n_salts=n_salts, how="inner"))
    loads = stored(placed.groupBy("old_component").agg(F.collect_set("batch").alias("loads")))
    kept = lookup_join(placed, loads, on="old_component", salt_cols=["src", "dst"], n_salts=n_salts, how="inner")
    kept = kept.select("batch", "src", "dst", F.explode("loads").alias("without")).filter("batch != without")
    pair = [F.struct("without", F.col(end).alias("id")).alias(end) for end in ("src", "dst")]
    left = connected_components(kept.select(*pair), rows_per_salt=rows_per_salt)
    left = left.select(F.col("vertex.without").alias("batch"), F.col("vertex.id").alias("group"), F.col("component.id").alias("label"))
    touched = groups.filter("stays").select("old_component").distinct()
    groups = lookup_join(groups, loads, on="old_component", salt_cols=["group"], n_salts=n_salts, how="inner")
    groups = groups.select(F.explode("loads").alias("batch"), "group", "stays", "old_component").join(left, ["batch", "group"], "left")
    groups = groups.withColumn("new_component", F.coalesce("label", F.when(F.col("stays"), F.col("group"))))
    changed = ~F.col("old_component").eqNullSafe(F.col("new_component"))
    smaller = members.select("vertex", "group").join(groups.filter(changed), "group")
    # without the largest load, its components are labelled from the others' own edges
    rest = connected_components(others.filter("batch is not null"), rows_per_salt=rows_per_salt).withColumnRenamed("component", "new_component")
    largest_gone = members.join(touched, "old_component", "left_semi").join(rest, "vertex", "left").filter(changed)
    largest_gone = largest_gone.withColumn("batch", F.lit(largest["batch"] if largest else None).cast(lines.schema["batch"].dataType))
    columns = ["batch", "vertex", "old_component", "new_component"]
    return smaller.select(columns).unionByName(largest_gone.select(columns))


def component_lookup(labeling: DataFrame, probes: DataFrame, vertex_col: str = "vertex", strict: bool = False) -> DataFrame:
    """The label of each distinct probe vertex: NULL when the labeling does not know it, or an
    error with ``strict``."""
    distinct = probes.select(F.col(vertex_col).alias("vertex")).distinct()
    found = distinct.join(labeling.select("vertex", "component"), "vertex", "left")
    if not strict:
        return found
    unknown = F.raise_error(F.concat(F.lit("vertex not in the labeling: "), F.col("vertex").cast("string")))
    return found.select("vertex", F.when(F.col("component").isNull(), unknown).otherwise(F.col("component")).alias("component"))


def labeling_text(labeling: DataFrame) -> DataFrame:
    """``vertex component`` text lines."""
    return labeling.select(F.concat_ws(" ", F.col("vertex").cast("string"), F.col("component").cast("string")).alias("text"))
