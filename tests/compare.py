"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("listens_train", "listens_validation", "listens_test", "play_log", "track_catalog", "user_vectors",
          "track_vectors", "tuning_trials")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    frame = rel.df()
    for name, kind in zip(rel.columns, rel.types):
        if str(kind) == "DATE":
            frame[name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in frame[name]]
    return frame


def norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT or (not isinstance(v, str) and pd.isna(v)):
        return None
    return v


def rows(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in frame.itertuples(index=False, name=None)]


def key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, f"{round(value, 5):+.5f}")
    if isinstance(value, tuple):
        return (2, tuple(key(x) for x in value))
    return (3, str(value))


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-6) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows(got), key=lambda r: tuple(key(x) for x in r))
    w = sorted(rows(want), key=lambda r: tuple(key(x) for x in r))
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert close(a, b, tol), f"row {i}: {a!r} != {b!r}"
