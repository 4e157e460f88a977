"""Compare a Spark job's result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["impressions", "predictions", "token_params", "field_catalog", "run_results", "run_history", "log_lines"]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert equal row sets keyed by ``key``; floats compare within a tolerance."""
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(want.columns)

    def rows(df):
        out = {}
        for rec in df[cols].itertuples(index=False):
            rec = dict(zip(cols, rec))
            k = tuple(_norm(rec[c]) for c in key)
            assert k not in out, f"key {k} twice"
            out[k] = rec
        return out

    g, w = rows(got), rows(want)
    assert set(g) == set(w), (set(g) ^ set(w))
    for k, wr in w.items():
        gr = g[k]
        for c in cols:
            a, b = _norm(gr[c]), _norm(wr[c])
            if a is None or b is None:
                assert a is None and b is None, (k, c, a, b)
            elif isinstance(b, float) or isinstance(a, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)
