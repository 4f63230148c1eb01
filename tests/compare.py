"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("air_readings", "map_features", "scenes", "pixels", "land_classes", "rf_model_trees")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]") if not hasattr(s.dropna().iloc[0], "hour") else s
        if pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(9)
        if pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("float64")
    key = [c for c in out.columns]
    return out.sort_values(key, na_position="last", kind="mergesort").reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got), _normalise(expected)
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True)
            assert ok.all(), (c, g[~ok].head(), e[~ok].head())
        else:
            aa = a.astype(object).where(a.notna(), None).tolist()
            bb = b.astype(object).where(b.notna(), None).tolist()
            assert [str(x) for x in aa] == [str(x) for x in bb], c
