"""Shared helpers for the test suite: table folders and DuckDB comparisons."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "measurements",
    "zip_classes",
    "landed_files",
    "extract_manifest",
    "fetched_files",
    "processed_files",
    "rural_urban_summary",
    "district_summary",
    "mailtype_summary",
    "stored_lane_summary",
    "extract_periods",
    "mail_volumes",
    "zip_classes_update",
    "relanded_files",
    "relanded_lines",
    "raw_extract_lines",
)


def data_root() -> Path:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


def table_dir(scale: str) -> str:
    return str(data_root() / scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def _sort_key(row):
    return tuple((v is None, str(_norm(v)) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False, rel: float = 1e-9) -> None:
    """Assert a Spark DataFrame and a DuckDB query return the same rows and columns."""
    got = spark_df.collect()
    cols, want = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got_rows = [tuple(r) for r in got]
    assert len(got_rows) == len(want), (len(got_rows), len(want))
    if not ordered:
        got_rows = sorted(got_rows, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for g, w in zip(got_rows, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert _close(a, b, rel), (g, w)
