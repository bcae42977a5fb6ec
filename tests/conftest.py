"""Shared fixtures: one local Spark session and helpers that compare a report with DuckDB."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from bizlens.session import local_session

TABLES = (
    "categories customers products shop_orders order_lines departments job_grades employees "
    "performance_reviews separations tickets retail_weekly"
).split()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """``sf0.01`` and the like resolve under TEST_DATA_DIR; ``odd`` is its sibling copy with dirty rows."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="bizlens-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="bizlens-test-"))
    yield s


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.isdir(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return float(v)
    return str(v) if not isinstance(v, (str, bool)) else v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.6f}") for v in row)


def rows_close(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, sql: str, base_dir: str, ordered: bool = False, tol: float = 1e-6):
    """The Spark report and the DuckDB statement give the same rows (and column names)."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = duck(base_dir).sql(sql)
    want_cols = list(res.columns)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not rows_close(g, w, tol)]
    assert not bad, bad[:5]
