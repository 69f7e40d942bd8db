"""Carriage returns and Unicode line separators inside stored lines, and means of very large sums."""

from __future__ import annotations

import os
import subprocess
import sys
from rategraph.sources.edges import parse_edge_lines
from rategraph.sources.ratings import parse_rating_lines


def _lines(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")


def test_rating_field_with_a_final_carriage_return_is_invalid(spark):
    rows = parse_rating_lines(_lines(spark, ["A,5,4\r", "A,5,4", "A,5\r,4"])).orderBy("line_id").collect()
    assert [row["bad_position"] for row in rows] == [2, 0, 1]


def test_edge_fields_after_the_second_are_ignored_whatever_they_hold(spark):
    rows = parse_edge_lines(_lines(spark, ["1 2 x\ry", "1 2\r", "\u2028", "1 2x", "\r", "1 2 \u2028"])).orderBy("line_id").collect()
    assert [row["status"] for row in rows] == ["valid", "valid", "malformed", "malformed", "skipped", "valid"]


def test_session_keeps_the_master_that_was_submitted():
    code = "from rategraph.session import build_session; print('MASTER', build_session().sparkContext.master)"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(__file__)))
    assert "MASTER local[2]" in out.stdout
