"""Comparing a job's rows with its DuckDB reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(base_dir: str, sql: str, extra: dict | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def normalise(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    rows = [tuple(_norm_value(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return rows


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 5) if isinstance(v, float) else v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Multiset equality of rows, floats compared with a tolerance."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, f"columns {list(actual.columns)} != {columns}"
    a = sorted(normalise(actual, columns), key=_sort_key)
    e = sorted(normalise(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} expected"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{c}: {x} != {y} in {ra} vs {re_}"
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{c}: {x} != {y} in {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {re_}"


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
