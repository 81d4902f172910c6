"""Helpers to compare a Spark result with a DuckDB result regardless of row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("weblog_lines", "request_archive", "stats_current", "metric_emissions", "consumer_offsets")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").astype("Int64")
            out.loc[s.isna(), c] = pd.NA
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.astype("object")
    return out


def frames_equal(got: pd.DataFrame, exp: pd.DataFrame, float_tol: float = 1e-9) -> tuple[bool, str]:
    if list(got.columns) != list(exp.columns):
        return False, f"columns {list(got.columns)} != {list(exp.columns)}"
    if len(got) != len(exp):
        return False, f"rows {len(got)} != {len(exp)}"
    g = _normalise(got)
    e = _normalise(exp)
    cols = list(g.columns)
    g = g.sort_values(cols, na_position="first").reset_index(drop=True)
    e = e.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=float_tol, atol=float_tol, equal_nan=True)
        else:
            ok = (a.isna() & b.isna()) | (a == b).fillna(False)
        ok = np.asarray(ok, dtype=bool)
        if not ok.all():
            i = int(np.argmin(ok))
            return False, f"column {c} differs at sorted row {i}: {g.iloc[i].to_dict()} vs {e.iloc[i].to_dict()}"
    return True, ""
