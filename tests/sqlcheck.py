"""Compare a Spark result with DuckDB running SQL over the same Parquet tables."""

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("subscriber_rows", "generated_customers", "feature_roles")


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(df, base_dir: str, sql: str, digits: int = 9):
    names, expected = duck(base_dir, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = normalised([tuple(r) for r in df.collect()], digits)
    want = normalised(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
