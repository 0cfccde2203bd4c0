"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from marketscope.plans import reference_sql


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) or isinstance(value, np.floating):
        return None if math.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def assert_matches(spark_df, data_dir: str, sql: str, tol: float = 1e-6) -> None:
    """Same columns, same row count and the same rows (order-insensitive)."""
    expected = duckdb_frame(data_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == list(expected.columns), (got_cols, list(expected.columns))
    got = sorted(rows_of(spark_df.toPandas()), key=_sort_key)
    exp = sorted(rows_of(expected), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), f"\n got {g}\n exp {e}"


def assert_job_matches(spark, job, name: str, data_dir: str, tol: float = 1e-6) -> None:
    assert_matches(job(spark, data_dir), data_dir, reference_sql(name), tol)
