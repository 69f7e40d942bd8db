"""Word-count jobs over the ratings text and over the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rategraph.operators import tokens as T
from rategraph.operators.compare import diff_multisets
from rategraph.sources.tables import read_table


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated tokens of every ratings line, empty tokens dropped: token, n."""
    return T.token_count(read_table(spark, data_dir, "rating_lines"))


def token_count_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every ratings line, counting empty tokens except trailing ones: token, n."""
    return T.token_count_keep_empty(read_table(spark, data_dir, "rating_lines"))


def token_count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the two word counts disagree, as multisets of (token, n): token, n, side, copies."""
    left = token_count(spark, data_dir)
    right = token_count_keep_empty(spark, data_dir)
    return diff_multisets(left, right, ["token", "n"], "left", "right")


def documents_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated tokens of every line of every document: token, n."""
    return T.document_token_count(read_table(spark, data_dir, "documents"))


# Expected-result SQL (DuckDB dialect) stating what each word count returns.

COMMA_TOKEN_COUNT_SQL = """
SELECT token, count(*) AS n
FROM (SELECT unnest(string_split(line, ',')) AS token FROM rating_lines)
WHERE token <> '' GROUP BY token"""

_KEEP_EMPTY_TOKENS = """
SELECT unnest(CASE WHEN line = '' THEN ['']
                   WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS token
FROM rating_lines"""

COMMA_TOKEN_COUNT_KEEP_EMPTY_SQL = f"SELECT token, count(*) AS n FROM ({_KEEP_EMPTY_TOKENS}) GROUP BY token"

TOKEN_COUNT_DIFF_SQL = f"""
WITH l AS ({COMMA_TOKEN_COUNT_SQL}),
r AS ({COMMA_TOKEN_COUNT_KEEP_EMPTY_SQL}),
lo AS (SELECT token, n FROM l EXCEPT ALL SELECT token, n FROM r),
ro AS (SELECT token, n FROM r EXCEPT ALL SELECT token, n FROM l)
SELECT token, n, 'left' AS side, count(*) AS copies FROM lo GROUP BY token, n
UNION ALL
SELECT token, n, 'right' AS side, count(*) AS copies FROM ro GROUP BY token, n"""

DOCUMENT_TOKEN_COUNT_SQL = """
SELECT token, count(*) AS n
FROM (SELECT unnest(string_split(line, ',')) AS token
      FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents))
WHERE token <> '' GROUP BY token"""
