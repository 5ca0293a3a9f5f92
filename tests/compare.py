"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def canonical(v, digits: int = 6):
    """Arrays (lists or NumPy arrays, nested) as comparable text; floats rounded."""
    if isinstance(v, np.ma.core.MaskedConstant):
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join("null" if canonical(x, digits) is None else str(canonical(x, digits)) for x in v) + "]"
    if isinstance(v, (float, np.floating)):
        return None if np.isnan(v) else round(float(v), digits)
    return v


def normalize(df: pd.DataFrame, columns: list[str], digits: int = 6) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None).astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s) or pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype(float).round(digits)
        elif s.map(lambda v: isinstance(v, (list, tuple, np.ndarray))).any():
            out[c] = s.map(lambda v: canonical(v, digits))
        else:
            out[c] = s.map(lambda v: None if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)) else str(v))
    out = out.sort_values(columns, na_position="first", kind="mergesort").reset_index(drop=True)
    return out


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    columns = list(spark_df.columns)
    got = normalize(spark_df.toPandas(), columns, digits)
    want = normalize(expected, columns, digits)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for c in columns:
        a, b = got[c], want[c]
        if a.dtype == float and b.dtype == float:
            bad = ~(np.isclose(a, b, rtol=1e-7, atol=10 ** -(digits - 1), equal_nan=True))
        else:
            bad = ~((a == b) | (a.isna() & b.isna()))
        assert not bad.any(), f"column {c} differs in {int(bad.sum())} rows, first:\n{got[bad].head(3)}\n{want[bad].head(3)}"
