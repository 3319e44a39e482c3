"""DuckDB over the same parquet tables, and row comparison with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "glowgrid" / "plans" / "sql"


def connect(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(Path(sf_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df, places=6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql, cols, places=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in res.fetchall()), key=repr)


def _close(x, y, tol=1e-6):
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(p, q, tol) for p, q in zip(x, y))
    return x == y


def assert_same(df, con, sql, places=6):
    cols, a = spark_rows(df, 12)
    b = duck_rows(con, sql, cols, 12)
    assert len(a) == len(b), f"{len(a)} spark rows vs {len(b)} sql rows"
    if all(_close(x, y) for x, y in zip(a, b)):
        return
    cols, a = spark_rows(df, places)
    b = duck_rows(con, sql, cols, places)
    diff = [r for r in a if r not in set(b)][:3]
    assert a == b, f"rows differ, e.g. {diff}"
