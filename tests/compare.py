"""Compare a Spark result with rows computed another way, up to float rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, cols, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def rows_of_duck(con, sql, cols, digits=6):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    out = []
    for rec in cur.fetchall():
        vals = []
        for i in idx:
            v = rec[i]
            if isinstance(v, decimal.Decimal):
                v = float(v)
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, con, sql, cols=None, digits=6):
    cols = cols or spark_df.columns
    got = rows_of_spark(spark_df, cols, digits)
    want = rows_of_duck(con, sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
