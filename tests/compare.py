"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["posting_index", "remote_share", "series_obs", "quotes", "code_crosswalk",
          "exposure_scores", "employment", "sector_rules", "posting_counts"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            vals = s.dropna()
            if len(vals) and hasattr(vals.iloc[0], "isoformat"):
                df[c] = pd.to_datetime(s)
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    return df


def _missing(x) -> bool:
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def assert_same(spark_df, con, sql: str, keys: list[str] | None = None, rtol=1e-9, atol=1e-9):
    got = _norm(spark_df.toPandas())
    want = _norm(con.execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    keys = keys or list(got.columns)
    got = got.sort_values(keys, na_position="last").reset_index(drop=True)
    want = want.sort_values(keys, na_position="last").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype(float).to_numpy()
            b = b.astype(float).to_numpy()
            assert np.array_equal(np.isnan(a), np.isnan(b)), f"NULL mismatch in {c}"
            m = ~np.isnan(a)
            np.testing.assert_allclose(a[m], b[m], rtol=rtol, atol=atol, err_msg=c)
        else:
            aa = [None if _missing(x) else x for x in a]
            bb = [None if _missing(x) else x for x in b]
            bad = [(i, x, y) for i, (x, y) in enumerate(zip(aa, bb)) if not (x == y or (x is None and y is None))]
            assert not bad, f"{c}: {bad[:5]}"
