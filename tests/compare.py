"""Test tables, and comparing a Spark result with that of reference SQL run by DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pytest import approx

TABLES = ["feed_actions", "message_actions", "experiments", "alert_rules", "impact_windows"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=_key)


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def assert_close(df, con, sql, key):
    """As ``assert_same`` for rows with a unique ``key``, but doubles may differ by 1e-9 instead of in their sixth digit."""
    value = lambda v: None if v is None else approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else _norm(v)
    rest = [c for c in df.columns if c not in key]
    names = (rel := con.sql(sql)).columns
    want = [dict(zip(names, r)) for r in rel.fetchall()]
    expected = {tuple(_norm(r[k]) for k in key): [value(r[c]) for c in rest] for r in want}
    rows = df.collect()
    got = {tuple(_norm(r[k]) for k in key): [r[c] if isinstance(r[c], float) else _norm(r[c]) for c in rest] for r in rows}
    assert len(rows) == len(got) and len(want) == len(expected)
    assert got == expected
