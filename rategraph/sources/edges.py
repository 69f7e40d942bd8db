"""Edge-list text: parse ``src dst`` lines into typed edges, skipping blanks and comments.

Strict mode: after stripping surrounding spaces, tabs and carriage returns, an empty line or one
starting with ``#`` is skipped. Otherwise the first two whitespace-separated fields must be
unsigned decimal integers that fit in a signed 64-bit value; later fields (such as a weight) are
ignored. Anything else is malformed and set aside.

Lenient mode: the first two maximal runs of ASCII digits are the endpoints, whatever surrounds
them (signs, letters, commas). Fewer than two runs, or a run beyond 64 bits, is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.sources.parse import parsed_once
from rategraph.sources.text import read_lines

_SKIP = r"^[ \t\r]*(#|\z)"
_STRICT = r"^[ \t\r]*([0-9]+)\s+([0-9]+)(?:\s|\z)"


def _edge_fields(skipped: Column, src_text: Column, dst_text: Column) -> Column:
    src = src_text.try_cast("bigint")
    dst = dst_text.try_cast("bigint")
    status = (
        F.when(skipped, F.lit("skipped"))
        .when(src.isNotNull() & dst.isNotNull(), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )
    return F.struct(status.alias("status"), src.alias("src"), dst.alias("dst"))


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` ('valid', 'skipped', 'malformed'), ``src`` and ``dst`` (NULL unless parsed)."""
    line = F.col(line_col)
    fields = _edge_fields(
        line.rlike(_SKIP), F.regexp_extract(line, _STRICT, 1), F.regexp_extract(line, _STRICT, 2)
    )
    return parsed_once(lines, fields)


def parse_edge_lines_lenient(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lenient parse: endpoints are the first two digit runs of the line."""
    line = F.col(line_col)
    runs = F.regexp_extract_all(line, F.lit("[0-9]+"), 0)
    skipped = line.rlike(r"^\s*(#|\z)")
    return parsed_once(lines, _edge_fields(skipped, F.get(runs, 0), F.get(runs, 1)))


def load_edges(edge_lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Valid lines as edges: line_id, batch, src, dst (direction as written, repeats kept)."""
    parse = parse_edge_lines_lenient if lenient else parse_edge_lines
    return parse(edge_lines).filter(F.col("status") == "valid").select("line_id", "batch", "src", "dst")


def edges_quarantine(edge_lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Malformed lines exactly as stored: line_id, batch, line."""
    parse = parse_edge_lines_lenient if lenient else parse_edge_lines
    return parse(edge_lines).filter(F.col("status") == "malformed").select("line_id", "batch", "line")


def read_edges(spark: SparkSession, path: str, lenient: bool = False) -> DataFrame:
    """Edge-list text files (a file or a folder of files) as ``src, dst``, malformed lines dropped."""
    lines = read_lines(spark, path).withColumn("batch", F.lit(0))
    return load_edges(lines, lenient).select("src", "dst")
