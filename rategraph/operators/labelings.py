"""Audits of component labelings ``(run, vertex, component)`` written by several solver runs.

Each run is one labeling; exact repeated rows count once. Comparisons are made per unordered pair of runs
and rest on one list of faults. Vertices to which every run gives the same label as to another vertex count once
before labels are spread over pairs of runs, so what is spread grows with the number of components and of
disagreements, not with the number of vertices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _distinct_rows(labelings: DataFrame) -> DataFrame:
    return labelings.select("run", "vertex", "component").distinct()


def run_pairs(labelings: DataFrame) -> DataFrame:
    """Every unordered pair of distinct run names: ``run_a < run_b``."""
    runs = labelings.select("run").distinct()
    return runs.select(F.col("run").alias("run_a")).join(runs.select(F.col("run").alias("run_b")), F.col("run_a") < F.col("run_b"))


def _other_runs(labelings: DataFrame) -> DataFrame:
    """For every run each of the others: ``run, other``."""
    pairs = run_pairs(labelings)
    return pairs.select(F.col("run_a").alias("run"), F.col("run_b").alias("other")).unionByName(
        pairs.select(F.col("run_b").alias("run"), F.col("run_a").alias("other"))
    )


def _faults(found: DataFrame, id_col: str, fault_a: str, fault_b: str) -> DataFrame:
    """Faults of ``run`` against ``other`` as rows of their pair, named by which of the two is run_a."""
    fault = F.when(F.col("run") < F.col("other"), F.lit(fault_a)).otherwise(F.lit(fault_b))
    return found.select(F.least("run", "other").alias("run_a"), F.greatest("run", "other").alias("run_b"), fault.alias("fault"), F.col(id_col).alias("id"))


def check_component_roots(labelings: DataFrame) -> DataFrame:
    """Per run and label: n_vertices carrying it and root_ok (the label labels itself)."""
    rows = _distinct_rows(labelings)
    return rows.groupBy("run", "component").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.bool_or(F.col("vertex") == F.col("component")).alias("root_ok"),
    )


def partition_faults(labelings: DataFrame) -> DataFrame:
    """Why two runs are not the same partition: ``run_a, run_b, fault, id``.

    ``only_a`` and ``only_b`` name a vertex that the other run lacks. ``split`` names a label of run_a that
    meets two or more labels of run_b on the vertices of both, ``merged`` a label of run_b that meets two or
    more of run_a.
    """
    n_runs = labelings.select("run").distinct().count()
    seen = labelings.groupBy("vertex").agg(F.sort_array(F.collect_set(F.struct("run", "component"))).alias("labels"))
    runs = F.array_distinct("labels.run")
    lacking = seen.select("vertex", runs.alias("runs")).filter(F.size("runs") < n_runs)
    lacking = lacking.select("vertex", "runs", F.explode("runs").alias("run")).join(_other_runs(labelings), "run")
    unmatched = _faults(lacking.filter(~F.array_contains("runs", F.col("other"))), "vertex", "only_a", "only_b")
    # of the vertices with the same labels in every run one is enough, and a label meets several if the smallest
    # and the largest of them differ
    labels = seen.select("labels").distinct().select("labels", F.explode("labels").alias("own"))
    met = labels.select("own.run", "own.component", F.explode("labels").alias("met")).filter("run != met.run")
    met = met.groupBy("run", F.col("met.run").alias("other"), "component").agg(F.min("met.component").alias("low"), F.max("met.component").alias("high"))
    return unmatched.unionByName(_faults(met.filter("low != high"), "component", "split", "merged"))


def labeling_faults(labelings: DataFrame) -> DataFrame:
    """Why two runs are not the same well-rooted partition: ``run_a, run_b, fault, id``.

    Adds ``root_a`` and ``root_b`` to ``partition_faults``: a label that the run does not give to the vertex
    of the same id. A pair of runs without a row passes ``verify_labelings``.
    """
    rootless = check_component_roots(labelings).filter(~F.col("root_ok")).join(_other_runs(labelings), "run")
    return partition_faults(labelings).unionByName(_faults(rootless, "component", "root_a", "root_b"))


def compare_labelings(labelings: DataFrame) -> DataFrame:
    """Per pair of runs: vertex counts, unmatched vertices, split and merged labels, equivalence.

    n_split counts labels of run_a paired with two or more labels of run_b over the shared
    vertices; n_merged the reverse. Equivalent means no unmatched vertex, split or merge.
    """
    sizes = labelings.groupBy("run").agg(F.countDistinct("vertex").alias("n"))
    counts = partition_faults(labelings).groupBy("run_a", "run_b").agg(
        F.count_if(F.col("fault").isin("only_a", "only_b")).alias("n_unmatched"),
        F.count_if(F.col("fault") == "split").alias("n_split"),
        F.count_if(F.col("fault") == "merged").alias("n_merged"),
    )
    pairs = (
        run_pairs(labelings)
        .join(sizes.select(F.col("run").alias("run_a"), F.col("n").alias("n_a")), "run_a")
        .join(sizes.select(F.col("run").alias("run_b"), F.col("n").alias("n_b")), "run_b")
        .join(counts, ["run_a", "run_b"], "left")
        .fillna(0, ["n_unmatched", "n_split", "n_merged"])
    )
    equivalent = (F.col("n_unmatched") == 0) & (F.col("n_split") == 0) & (F.col("n_merged") == 0)
    return pairs.select("run_a", "run_b", "n_a", "n_b", "n_unmatched", "n_split", "n_merged", equivalent.alias("equivalent"))


def verify_labelings(labelings: DataFrame) -> DataFrame:
    """The checker: a pair of runs passes when sizes match, both are well-rooted and equivalent."""
    roots = check_component_roots(labelings).groupBy("run").agg(F.bool_and("root_ok").alias("roots_ok"))
    cmp = compare_labelings(labelings)
    out = (
        cmp.join(roots.select(F.col("run").alias("run_a"), F.col("roots_ok").alias("roots_ok_a")), "run_a")
        .join(roots.select(F.col("run").alias("run_b"), F.col("roots_ok").alias("roots_ok_b")), "run_b")
    )
    same_size = F.col("n_a") == F.col("n_b")
    return out.select(
        "run_a",
        "run_b",
        same_size.alias("same_size"),
        "roots_ok_a",
        "roots_ok_b",
        "equivalent",
        (same_size & F.col("roots_ok_a") & F.col("roots_ok_b") & F.col("equivalent")).alias("success"),
    )


def diff_label_runs(labelings: DataFrame) -> DataFrame:
    """Per pair of runs, the (vertex, component) rows whose copy counts differ, with the surplus.

    The copies of a row are counted once for all runs. Only rows that the runs do not all hold equally
    often are then compared pair by pair.
    """
    n_runs = labelings.select("run").distinct().count()
    counts = labelings.groupBy("vertex", "component", "run").agg(F.count(F.lit(1)).alias("n"))
    by_row = counts.groupBy("vertex", "component").agg(
        F.map_from_entries(F.collect_list(F.struct("run", "n"))).alias("copies"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    differing = by_row.filter((F.size("copies") < n_runs) | (F.col("least") != F.col("most")))
    sides = differing.select("vertex", "component", "copies", F.explode("copies").alias("run", "n")).join(_other_runs(labelings), "run")
    others: Column = F.try_element_at("copies", F.col("other"))
    # a pair of which both runs hold the row comes up twice; the first run's side stands for it
    once = sides.withColumn("others", others).filter(F.col("others").isNull() | (F.col("run") < F.col("other")))
    net = once.withColumn("net", F.col("n") - F.coalesce("others", F.lit(0))).filter("net != 0")
    return net.select(
        F.least("run", "other").alias("run_a"),
        F.greatest("run", "other").alias("run_b"),
        "vertex",
        "component",
        F.when((F.col("run") < F.col("other")) == (F.col("net") > 0), F.lit("a")).otherwise(F.lit("b")).alias("side"),
        F.abs("net").alias("copies"),
    )
