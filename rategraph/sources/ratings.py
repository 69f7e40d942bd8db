"""Ratings-matrix text: parse lines ``title,r1,...,rU`` into typed rows, quarantining bad lines.

Each line is split on every comma with empty fields kept, trailing ones included. Field 0 is the
title, kept byte for byte. Field i >= 1 is the rating of user i: an empty field is NULL, otherwise
it must be a decimal integer with optional sign, leading zeros and surrounding spaces that fits in
32 bits. A line with any other field is invalid and is set aside with the first bad position.
The parse is a single projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.sources.parse import parsed_once
from rategraph.sources.text import read_lines

_INTEGER_FIELD = r"^ *[+-]?[0-9]+ *\z"
# after the title, a valid line holds only digits, signs, spaces and commas; possessive
# quantifiers keep this a single linear pass over the line
_PLAIN_LINE = r"^[^,]*+[0-9 ,+-]*+\z"


def _field_ok(x: Column) -> Column:
    return (x == "") | (x.rlike(_INTEGER_FIELD) & x.try_cast("int").isNotNull())


def _null_count(arr: Column) -> Column:
    return F.size(arr) - F.size(F.array_compact(arr))


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``item``, ``ratings`` (ARRAY<INT>, NULL for blanks), ``bad_position`` (0 when valid)
    and ``bad_field`` (the first invalid field as written).

    Fast path: a line with only digits, signs, spaces and commas after its title is valid exactly
    when every non-empty field casts to an integer, which is one cast per field. Only the other
    lines, all invalid, pay for a per-field pattern check to locate the first bad field.
    """
    fields = F.split(F.col(line_col), ",", -1)
    raw = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    first = F.struct(
        fields[0].alias("item"),
        raw.alias("_raw"),
        F.transform(raw, lambda x: F.when(x != "", x.try_cast("int"))).alias("ratings"),
        F.col(line_col).rlike(_PLAIN_LINE).alias("_plain"),
    )
    typed = parsed_once(lines, first)
    raw_c, ratings_c = F.col("_raw"), F.col("ratings")
    clean = F.col("_plain") & (_null_count(ratings_c) == F.size(raw_c) - F.size(F.array_remove(raw_c, "")))
    slow_position = F.array_position(F.transform(raw_c, lambda x: ~_field_ok(x)), True).cast("int")
    bad_position = F.when(clean, F.lit(0)).otherwise(slow_position)
    return (
        typed.withColumn("bad_position", bad_position)
        .withColumn("bad_field", F.when(F.col("bad_position") > 0, F.element_at(raw_c, F.col("bad_position"))))
        .drop("_raw", "_plain")
    )


def load_ratings(rating_lines: DataFrame) -> DataFrame:
    """Valid lines as a matrix: line_id, file, item, ratings."""
    return (
        parse_rating_lines(rating_lines)
        .filter(F.col("bad_position") == 0)
        .select("line_id", "file", "item", "ratings")
    )


def ratings_quarantine(rating_lines: DataFrame) -> DataFrame:
    """Invalid lines: line_id, file, bad_position (first bad field, 1-based), bad_field as written."""
    return (
        parse_rating_lines(rating_lines)
        .filter(F.col("bad_position") > 0)
        .select("line_id", "file", "bad_position", "bad_field")
    )


def matrix_text(matrix: DataFrame) -> DataFrame:
    """Write-back form of a matrix: ``title,r1,...,rU`` with plain decimals and blank for NULL."""
    cells = F.transform("ratings", lambda r: F.coalesce(r.cast("string"), F.lit("")))
    return matrix.select(
        "line_id",
        F.concat(F.col("item"), F.when(F.size("ratings") > 0, F.concat(F.lit(","), F.array_join(cells, ","))).otherwise(F.lit(""))).alias(
            "text"
        ),
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Ratings-matrix text files (a file or a folder of files) as a matrix, invalid lines dropped."""
    return load_ratings(read_lines(spark, path))
