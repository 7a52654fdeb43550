from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd

from thinfile.sources.tables import TABLES


def duck_query(sql: str, folder: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def read_sql(module_file: str, name: str) -> str:
    with open(os.path.join(os.path.dirname(module_file), name)) as fh:
        return fh.read()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (float, int)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _ts(v):
    t = pd.Timestamp(v)
    return t.tz_convert(None) if t.tzinfo is not None else t


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Compare two result frames row for row, matched on ``key``."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    cols = [c for c in left.columns if c in right.columns]
    lk = left.sort_values(key).reset_index(drop=True)
    rk = right.sort_values(key).reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(lk[c].tolist(), rk[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, f"{c} row {i} key {lk.loc[i, key].tolist()}: {a!r} vs {b!r}"
                continue
            if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (
                    f"{c} row {i} key {lk.loc[i, key].tolist()}: {a!r} vs {b!r}"
                )
            else:
                if isinstance(a, (dt.date, pd.Timestamp)) and isinstance(b, (dt.date, pd.Timestamp)):
                    a, b = _ts(a), _ts(b)
                assert a == b, f"{c} row {i} key {lk.loc[i, key].tolist()}: {a!r} vs {b!r}"
