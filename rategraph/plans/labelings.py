"""Labeling audit jobs over the stored ``labelings`` table (run, vertex, component)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rategraph.operators import labelings as L
from rategraph.session import fresh_path
from rategraph.sources.labelings import labelings_quarantine, load_labelings, run_lines, write_labelings
from rategraph.sources.tables import read_table
from rategraph.sources.text import write_table


def _labelings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelings")


def check_component_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.check_component_roots(_labelings(spark, data_dir))


def compare_labelings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.compare_labelings(_labelings(spark, data_dir))


def verify_labelings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.verify_labelings(_labelings(spark, data_dir))


def diff_label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.diff_label_runs(_labelings(spark, data_dir))


def audit_labeling_files(spark: SparkSession, files: str, quarantine: str) -> DataFrame:
    """The faults between the runs whose files lie below ``files``; unreadable lines go to ``quarantine``."""
    lines = run_lines(spark, files)
    write_table(labelings_quarantine(lines), quarantine)
    return L.labeling_faults(load_labelings(lines))


def labeling_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's labeling as text files and audit the files: run_a, run_b, fault, id."""
    root = fresh_path(spark, "labeling_files")
    write_labelings(_labelings(spark, data_dir), f"{root}/runs")
    return audit_labeling_files(spark, f"{root}/runs", f"{root}/quarantine")


# Expected-result SQL (DuckDB dialect) for the labeling audits.

LABEL_ROOTS_SQL = """
WITH d AS (SELECT DISTINCT run, vertex, component FROM labelings)
SELECT run, component, count(*) AS n_vertices, bool_or(vertex = component) AS root_ok
FROM d GROUP BY run, component"""

_PAIR_COMPARISON = """
d AS (SELECT DISTINCT run, vertex, component FROM labelings),
runs AS (SELECT DISTINCT run FROM d),
pairs AS (SELECT a.run AS run_a, b.run AS run_b FROM runs a JOIN runs b ON a.run < b.run),
sizes AS (SELECT run, count(DISTINCT vertex) AS n FROM d GROUP BY run),
shared AS (
  SELECT a.run AS run_a, b.run AS run_b, a.vertex, a.component AS la, b.component AS lb
  FROM d a JOIN d b ON a.vertex = b.vertex AND a.run < b.run),
common AS (SELECT run_a, run_b, count(DISTINCT vertex) AS n_common FROM shared GROUP BY run_a, run_b),
lp AS (SELECT DISTINCT run_a, run_b, la, lb FROM shared),
split AS (
  SELECT run_a, run_b, count(*) AS n_split
  FROM (SELECT run_a, run_b, la FROM lp GROUP BY run_a, run_b, la HAVING count(*) > 1) GROUP BY run_a, run_b),
merged AS (
  SELECT run_a, run_b, count(*) AS n_merged
  FROM (SELECT run_a, run_b, lb FROM lp GROUP BY run_a, run_b, lb HAVING count(*) > 1) GROUP BY run_a, run_b),
cmp AS (
  SELECT p.run_a, p.run_b, sa.n AS n_a, sb.n AS n_b,
         sa.n + sb.n - 2 * coalesce(c.n_common, 0) AS n_unmatched,
         coalesce(s.n_split, 0) AS n_split, coalesce(m.n_merged, 0) AS n_merged
  FROM pairs p
  JOIN sizes sa ON sa.run = p.run_a JOIN sizes sb ON sb.run = p.run_b
  LEFT JOIN common c ON c.run_a = p.run_a AND c.run_b = p.run_b
  LEFT JOIN split s ON s.run_a = p.run_a AND s.run_b = p.run_b
  LEFT JOIN merged m ON m.run_a = p.run_a AND m.run_b = p.run_b)
"""

LABELING_EQUIVALENCE_SQL = f"""WITH {_PAIR_COMPARISON}
SELECT run_a, run_b, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, CAST(n_unmatched AS BIGINT) AS n_unmatched,
       CAST(n_split AS BIGINT) AS n_split, CAST(n_merged AS BIGINT) AS n_merged,
       n_unmatched = 0 AND n_split = 0 AND n_merged = 0 AS equivalent
FROM cmp"""

LABELING_CHECK_SQL = f"""WITH {_PAIR_COMPARISON},
roots AS (
  SELECT run, bool_and(ok) AS roots_ok
  FROM (SELECT run, component, bool_or(vertex = component) AS ok FROM d GROUP BY run, component) GROUP BY run)
SELECT c.run_a, c.run_b, c.n_a = c.n_b AS same_size, ra.roots_ok AS roots_ok_a, rb.roots_ok AS roots_ok_b,
       c.n_unmatched = 0 AND c.n_split = 0 AND c.n_merged = 0 AS equivalent,
       c.n_a = c.n_b AND ra.roots_ok AND rb.roots_ok AND c.n_unmatched = 0 AND c.n_split = 0 AND c.n_merged = 0 AS success
FROM cmp c JOIN roots ra ON ra.run = c.run_a JOIN roots rb ON rb.run = c.run_b"""

LABEL_ROW_DIFF_SQL = """
WITH counts AS (SELECT run, vertex, component, count(*) AS n FROM labelings GROUP BY ALL),
runs AS (SELECT DISTINCT run FROM labelings),
pairs AS (SELECT a.run AS run_a, b.run AS run_b FROM runs a JOIN runs b ON a.run < b.run),
keys AS (
  SELECT p.run_a, p.run_b, c.vertex, c.component FROM pairs p JOIN counts c ON c.run IN (p.run_a, p.run_b)
  GROUP BY ALL),
net AS (
  SELECT k.run_a, k.run_b, k.vertex, k.component, coalesce(ca.n, 0) - coalesce(cb.n, 0) AS d
  FROM keys k
  LEFT JOIN counts ca ON ca.run = k.run_a AND ca.vertex = k.vertex AND ca.component = k.component
  LEFT JOIN counts cb ON cb.run = k.run_b AND cb.vertex = k.vertex AND cb.component = k.component)
SELECT run_a, run_b, vertex, component, CASE WHEN d > 0 THEN 'a' ELSE 'b' END AS side, CAST(abs(d) AS BIGINT) AS copies
FROM net WHERE d <> 0"""

LABELING_FAULTS_SQL = f"""WITH {_PAIR_COMPARISON},
rootless AS (SELECT run, component FROM d GROUP BY run, component HAVING NOT bool_or(vertex = component))
SELECT DISTINCT p.run_a, p.run_b, 'only_a' AS fault, vertex AS id FROM pairs p JOIN d ON d.run = p.run_a
WHERE NOT EXISTS (FROM d o WHERE o.run = p.run_b AND o.vertex = d.vertex)
UNION ALL
SELECT DISTINCT p.run_a, p.run_b, 'only_b', vertex FROM pairs p JOIN d ON d.run = p.run_b
WHERE NOT EXISTS (FROM d o WHERE o.run = p.run_a AND o.vertex = d.vertex)
UNION ALL SELECT p.run_a, p.run_b, 'root_a', component FROM pairs p JOIN rootless r ON r.run = p.run_a
UNION ALL SELECT p.run_a, p.run_b, 'root_b', component FROM pairs p JOIN rootless r ON r.run = p.run_b
UNION ALL SELECT run_a, run_b, 'split', la FROM lp GROUP BY run_a, run_b, la HAVING count(*) > 1
UNION ALL SELECT run_a, run_b, 'merged', lb FROM lp GROUP BY run_a, run_b, lb HAVING count(*) > 1"""
