"""Graph jobs over the stored ``edge_lines`` table (raw edge-list lines in load batches).

Batch 0 is the initial graph; batches 1 to 9 arrive later. The merge job stores the batch-0
labeling as a table version, reads it back and folds the later batches into a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.operators import bridges as B
from rategraph.operators import density as D
from rategraph.operators import graph as G
from rategraph.session import fresh_path
from rategraph.sources.edges import edges_quarantine, load_edges
from rategraph.sources.tables import read_table
from rategraph.sources.text import write_table


def _edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid edge lines as typed edges: line_id, batch, src, dst."""
    return load_edges(_edge_lines(spark, data_dir))


def edges_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed edge lines as stored: line_id, batch, line."""
    return edges_quarantine(_edge_lines(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.graph_vertices(edges_load(spark, data_dir))


def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.graph_adjacency(edges_load(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest-id component label of every vertex of all valid edges: vertex, component."""
    return G.connected_components(edges_load(spark, data_dir))


def connected_components_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of edges read leniently (first two digit runs of each line)."""
    return G.connected_components(load_edges(_edge_lines(spark, data_dir), lenient=True))


def base_and_later_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    edges = edges_load(spark, data_dir)
    return edges.filter(F.col("batch") == 0), edges.filter(F.col("batch") > 0)


def merge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeling of all batches, built by folding batches 1-9 into the stored batch-0 labeling."""
    base_edges, later = base_and_later_edges(spark, data_dir)
    versions = fresh_path(spark, "labeling")
    write_table(G.connected_components(base_edges), f"{versions}/v0")
    stored = spark.read.parquet(f"{versions}/v0")
    write_table(G.merge_components(stored, later), f"{versions}/v1")
    return spark.read.parquet(f"{versions}/v1")


def component_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that each later batch retires: batch, old_component, new_component, n_vertices.

    Every batch is merged into the labeling stored after the batch before it, and the result is stored as a
    new version that also keeps each vertex's previous label.
    """
    edges = edges_load(spark, data_dir)
    batches = sorted(row["batch"] for row in edges.select("batch").distinct().collect())  # one number per load
    versions = fresh_path(spark, "labeling")
    labels = G.connected_components(edges.filter(F.col("batch") == (batches[0] if batches else 0)))
    path = f"{versions}/batch={batches[0] if batches else 0}"
    write_table(labels.withColumn("previous", F.lit(None).cast("bigint")), path)
    for batch in batches[1:]:
        merged = G.relabel_components(spark.read.parquet(path), edges.filter(F.col("batch") == batch))
        path = f"{versions}/batch={batch}"
        write_table(merged, path)
    stored = spark.read.schema("vertex bigint, component bigint, previous bigint, batch int").parquet(versions)
    retired = stored.filter(F.col("previous") != F.col("component"))
    return retired.groupBy("batch", F.col("previous").alias("old_component"), F.col("component").alias("new_component")).agg(
        F.count("*").alias("n_vertices")
    )


def component_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that first joined two components, in load order: line_id, batch, src, dst, component."""
    return G.spanning_links(edges_load(spark, data_dir))


def component_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that change or disappear if one batch is taken back: batch, vertex, old_component, new_component."""
    return G.withdrawn_components(edges_load(spark, data_dir))


def graph_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose removal splits a component: vertex_a, vertex_b, component, cut_component, n_cut_off."""
    return B.graph_bridges(edges_load(spark, data_dir))


def graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbours and triangles at every vertex: vertex, n_neighbors, n_triangles."""
    return D.triangle_counts(edges_load(spark, data_dir))


def graph_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep in a dense core every vertex lies: vertex, core."""
    return D.core_numbers(edges_load(spark, data_dir))


def component_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-0 label of every distinct endpoint of batches 1-9 (NULL when unknown)."""
    base_edges, later = base_and_later_edges(spark, data_dir)
    probes = G.graph_vertices(later)
    return G.component_lookup(G.connected_components(base_edges), probes)


# Expected-result SQL (DuckDB dialect) for the load and the per-vertex listings. Component labels have
# no SQL here: the tests check them against a union-find over the same edges.

_PARSED_EDGES = r"""
stripped AS (
  SELECT line_id, batch, line, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s FROM edge_lines),
parsed AS (
  SELECT line_id, batch, line, s,
         TRY_CAST(regexp_extract(s, '^([0-9]+)\s+([0-9]+)(\s.*)?$', 1) AS BIGINT) AS src,
         TRY_CAST(regexp_extract(s, '^([0-9]+)\s+([0-9]+)(\s.*)?$', 2) AS BIGINT) AS dst
  FROM stripped),
valid AS (
  SELECT line_id, batch, src, dst FROM parsed
  WHERE NOT (s = '' OR starts_with(s, '#')) AND src IS NOT NULL AND dst IS NOT NULL)
"""

VALID_EDGES_SQL = f"WITH {_PARSED_EDGES} SELECT line_id, batch, src, dst FROM valid"

MALFORMED_EDGE_LINES_SQL = f"""WITH {_PARSED_EDGES}
SELECT line_id, batch, line FROM parsed
WHERE NOT (s = '' OR starts_with(s, '#')) AND (src IS NULL OR dst IS NULL)"""

EDGE_VERTICES_SQL = f"""WITH {_PARSED_EDGES}
SELECT DISTINCT unnest([src, dst]) AS vertex FROM valid"""

NEIGHBOUR_LISTS_SQL = f"""WITH {_PARSED_EDGES},
both_ways AS (SELECT src AS vertex, dst AS nbr FROM valid UNION ALL SELECT dst, src FROM valid)
SELECT vertex, list(nbr ORDER BY nbr) AS neighbors FROM both_ways GROUP BY vertex"""

TRIANGLES_SQL = f"""WITH {_PARSED_EDGES},
arcs AS (SELECT src AS a, dst AS b FROM valid WHERE src <> dst UNION SELECT dst, src FROM valid WHERE src <> dst),
degrees AS (SELECT a AS vertex, count(*) AS n_neighbors FROM arcs GROUP BY a),
corners AS (
  SELECT x.a, x.b, y.b AS c FROM arcs x JOIN arcs y ON y.a = x.b AND x.a < x.b AND x.b < y.b SEMI JOIN arcs z ON z.a = x.a AND z.b = y.b),
triangles AS (SELECT vertex, count(*) AS n_triangles FROM (SELECT unnest([a, b, c]) AS vertex FROM corners) GROUP BY vertex)
SELECT v.vertex, coalesce(n_neighbors, 0) AS n_neighbors, coalesce(n_triangles, 0) AS n_triangles
FROM (SELECT DISTINCT unnest([src, dst]) AS vertex FROM valid) v LEFT JOIN degrees USING (vertex) LEFT JOIN triangles USING (vertex)"""
