"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return f
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x, places) for x in v])
    if isinstance(v, dict):
        return json.dumps({k: _norm(x, places) for k, x in sorted(v.items())})
    return v


def spark_rows(df, places=6):
    return [tuple(_norm(v, places) for v in row) for row in df.collect()]


def duck_rows(con, sql, places=6):
    return [tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    # Floats sort by ten significant digits: enough to separate ids and
    # amounts, coarse enough that last-bit differences keep rows aligned.
    return tuple((0, "") if v is None else (1, f"{v:.10g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, places):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=10 ** -places, abs_tol=10 ** -places):
                return False
        elif x != y:
            return False
    return True


def assert_same(df, con, sql, places=6, ordered=False, json_cols=()):
    got = spark_rows(df, places)
    want = duck_rows(con, sql, places)
    names = df.columns
    for idx in [names.index(c) for c in json_cols]:
        got = [r[:idx] + (_canon_json(r[idx]),) + r[idx + 1:] for r in got]
        want = [r[:idx] + (_canon_json(r[idx]),) + r[idx + 1:] for r in want]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert _close(a, b, places), f"\nspark : {a}\nduckdb: {b}"
    return len(got)


def _canon_json(text):
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True)
