"""Evaluate a per-line parse exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parsed_once(lines: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a per-line parse struct, evaluated exactly once per line.

    The struct is emitted through ``inline`` of a one-element array. A later filter on its
    fields then stays above the parse; otherwise the optimizer pushes the filter below the
    projection and copies every regex of the parse into it, so each line is parsed many times.
    """
    return lines.select("*", F.inline(F.array(fields)))
