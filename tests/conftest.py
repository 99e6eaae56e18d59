"""Shared fixtures: a local Spark session and the study tables in DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    work = tempfile.mkdtemp(prefix="panelspark-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("panelspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("panelspark.work.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(sql: str, data_dir: str):
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import pandas as pd

        if v is pd.NaT or (not isinstance(v, (str, bytes, tuple)) and pd.isna(v)):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(pdf, columns):
    return [tuple(_norm(r[c]) for c in columns) for _, r in pdf.iterrows()]


def assert_same_rows(actual_pdf, expected_pdf, rel=1e-9, abs_tol=1e-9):
    """Compare two frames as multisets of rows, floats within a tolerance."""
    assert list(actual_pdf.columns) == list(expected_pdf.columns), (list(actual_pdf.columns), list(expected_pdf.columns))
    cols = list(actual_pdf.columns)
    a = rows_of(actual_pdf, cols)
    e = rows_of(expected_pdf, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"

    def key(r):
        return tuple((x is None, str(type(x).__name__), round(x, 6) if isinstance(x, float) else str(x)) for x in r)

    a.sort(key=key)
    e.sort(key=key)
    for ra, re in zip(a, e):
        for x, y in zip(ra, re):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, re)
            else:
                assert x == y, (ra, re)
