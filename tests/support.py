"""Helpers for comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["rating_lines", "edge_lines", "kv_requests", "kv_snapshot", "labelings", "documents"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row: tuple, float_idx: set[int]):
    return tuple("" if i in float_idx else repr(v) for i, v in enumerate(row))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Equal as multisets of rows (order ignored); floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a_rows, e_rows = _rows(actual, cols), _rows(expected, cols)
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != expected {len(e_rows)}"
    float_idx = {
        i
        for i, c in enumerate(cols)
        if any(isinstance(r[i], float) for r in a_rows[:50] + e_rows[:50])
    }
    a_rows.sort(key=lambda r: _sort_key(r, float_idx))
    e_rows.sort(key=lambda r: _sort_key(r, float_idx))
    for ra, re_ in zip(a_rows, e_rows):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if i in float_idx and x is not None and y is not None:
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (cols[i], ra, re_)
            else:
                assert x == y, (cols[i], ra, re_)
