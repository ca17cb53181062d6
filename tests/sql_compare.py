"""Comparing query results with DuckDB."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "model_input",
    "channel_weights",
    "sampler_settings",
    "experiments",
    "runs",
    "run_params",
    "run_metrics",
    "run_artifacts",
    "model_draws",
    "drop_listing",
    "sampler_steps",
    "run_inputs",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_localize(None)
            df[c] = df[c].astype(str)
        elif df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: None
                if v is None or (isinstance(v, float) and math.isnan(v))
                else (float(v) if hasattr(v, "as_tuple") else str(list(map(str, v))) if isinstance(v, list | np.ndarray) else str(v))
            )
    return df


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rtol: float = 1e-6) -> None:
    """Same multiset of rows, numbers compared with a relative tolerance."""
    left, right = _norm(left), _norm(right[list(left.columns)])
    assert len(left) == len(right), (len(left), len(right))
    cols = list(left.columns)
    left = left.sort_values(cols, na_position="first").reset_index(drop=True)
    right = right.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = left[c], right[c]
        if a.dtype.kind in "fi" or b.dtype.kind in "fi":
            a, b = pd.to_numeric(a, errors="coerce"), pd.to_numeric(b, errors="coerce")
            ok = np.isclose(a, b, rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)).to_numpy()
        assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}"
