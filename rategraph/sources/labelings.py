"""Labeling text files: one ``vertex label`` line per vertex, as component solvers write them.

Ids are decimal integers with an optional sign. Blank lines and lines that start with ``#`` are skipped;
any other line that is not two ids is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.sources.parse import parsed_once
from rategraph.sources.text import read_lines

_TWO_IDS = r"^[ \t\r]*([+-]?[0-9]+)[ \t]+([+-]?[0-9]+)[ \t\r]*\z"


def parse_labeling_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` ('valid', 'skipped', 'malformed'), ``vertex`` and ``component``."""
    line = F.col(line_col)
    vertex, component = (F.regexp_extract(line, _TWO_IDS, i).try_cast("bigint") for i in (1, 2))
    valid = vertex.isNotNull() & component.isNotNull()
    status = F.when(line.rlike(r"^[ \t\r]*(#|\z)"), F.lit("skipped")).when(valid, F.lit("valid")).otherwise(F.lit("malformed"))
    return parsed_once(lines, F.struct(status.alias("status"), vertex.alias("vertex"), component.alias("component")))


def read_labeling(spark: SparkSession, path: str, run: str | None = None) -> DataFrame:
    """The labeling of one file or folder: ``run, vertex, component``; every line is kept, repeats too.

    An unreadable line raises. ``run`` defaults to the name of the file.
    """
    parsed = parse_labeling_lines(read_lines(spark, path)).filter(F.col("status") != "skipped")
    bad = F.raise_error(F.concat(F.lit("bad labeling line: "), F.col("line"))).cast("bigint")
    vertex = F.when(F.col("status") == "malformed", bad).otherwise(F.col("vertex"))
    return parsed.select(F.coalesce(F.lit(run), F.col("file")).alias("run"), vertex.alias("vertex"), "component")


def write_labelings(labelings: DataFrame, path: str) -> None:
    """Write each run's rows as ``vertex label`` lines to a folder ``run=NAME`` of its own."""
    line = F.concat_ws(" ", F.col("vertex").cast("string"), F.col("component").cast("string"))
    labelings.select(line.alias("value"), "run").write.mode("errorifexists").partitionBy("run").text(path)


def run_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the folders ``run=NAME`` below ``path``: ``run, line``."""
    found = spark.read.schema("value string, run string").text(path)
    return found.select(F.coalesce("run", F.lit("")).alias("run"), F.col("value").alias("line"))  # a folder cannot have an empty name


def load_labelings(lines: DataFrame) -> DataFrame:
    """The readable lines of ``run_lines``: ``run, vertex, component``."""
    return parse_labeling_lines(lines).filter("status = 'valid'").select("run", "vertex", "component")


def labelings_quarantine(lines: DataFrame) -> DataFrame:
    """The lines of ``run_lines`` that are not two ids: ``run, line``."""
    return parse_labeling_lines(lines).filter("status = 'malformed'").select("run", "line")
