"""Comparison helpers: run a DuckDB statement over the same Parquet tables and
compare its rows with a Spark result, order-free."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "tzinfo"):
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None)
    for c in out.columns:
        s = out[c]
        if s.dtype == object and len(s.dropna()) and type(s.dropna().iloc[0]).__name__ == "date":
            out[c] = pd.to_datetime(s)
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _cells_equal(a, b, rel: float) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (
        isinstance(b, float) and math.isnan(b)
    ):
        na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
        nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
        return na and nb
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal multisets of rows, column names included; floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _normalise(actual)
    e = _normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    cols = list(a.columns)
    key = [c for c in cols if not pd.api.types.is_float_dtype(a[c])] or cols
    a = a.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    for i in range(len(a)):
        ra = a.iloc[i].tolist()
        re_ = e.iloc[i].tolist()
        ra = [None if (x is pd.NaT) else x for x in ra]
        re_ = [None if (x is pd.NaT) else x for x in re_]
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, pd.Timestamp):
                x = x.to_pydatetime()
            if isinstance(y, pd.Timestamp):
                y = y.to_pydatetime()
            assert _cells_equal(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def duck_rows(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()
