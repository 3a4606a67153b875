"""Shared fixtures: a local Spark session, DuckDB over the same parquet
tables, and a frame comparison that tolerates float rounding."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from roadplan.session import build_session

TABLES = ["incident_log", "upcoming_log", "seen_store", "feed_drops", "geocode_cache",
          "provider_pages", "plan_overrides"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", shuffle_partitions=8)
    yield s
    s.stop()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join(_norm(x) for x in v)
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}={_norm(x)}" for k, x in sorted(v.items())) + "}"
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return "<null>"
    if isinstance(v, (pd.Timestamp,)):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    return str(v)


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(_norm)
        elif "datetime" in str(out[c].dtype):
            s = pd.to_datetime(out[c])
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_localize(None)
            out[c] = s.map(_norm)
        elif out[c].dtype == bool:
            out[c] = out[c].map(_norm)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                        atol: float = 1e-6):
    """Same rows (as a multiset, or keyed), same columns; floats compared
    with a small tolerance, everything else as text."""
    a, e = normalise(actual), normalise(expected)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), (len(a), len(e))
    sort_cols = key or [c for c in a.columns if a[c].dtype == object] or list(a.columns)
    a = a.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    e = e.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind in "fiub" and y.dtype.kind in "fiub":
            ok = np.isclose(x.astype(float), y.astype(float), equal_nan=True, atol=atol, rtol=1e-9)
        else:
            ok = (x.astype(str) == y.astype(str)).to_numpy()
        if not ok.all():
            i = np.where(~ok)[0][:5]
            raise AssertionError(f"column {c}: {int((~ok).sum())} mismatches, e.g. "
                                 f"{list(zip(x.iloc[i], y.iloc[i]))}")
