"""Compare a Spark result with a DuckDB reference result, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, (int, bool, str)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize_rows(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[c]) if isinstance(r, dict) else _norm(r[i]) for i, c in enumerate(columns)))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()], df.columns


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same(spark_df, con, sql, rel_tol: float = 1e-6):
    s_rows, s_cols = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(con, sql)
    assert list(s_cols) == list(d_cols), f"columns differ: {s_cols} vs {d_cols}"
    a = normalize_rows(s_rows, s_cols)
    b = normalize_rows(d_rows, d_cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-6), f"{s_cols[i]}: {x} vs {y}"
            else:
                assert u == v, f"{s_cols[i]}: {x} vs {y}"
