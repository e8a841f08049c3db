"""Run a reference statement in DuckDB over a tables folder and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _json_or_text(v: str):
    """JSON text compares as JSON (key order and spacing free); other text as is."""
    stripped = v.strip()
    if stripped[:1] in ("{", "[") and stripped[-1:] in ("}", "]"):
        try:
            return ("json", _norm(json.loads(stripped)))
        except ValueError:
            return v
    return v


def _norm(v):
    if isinstance(v, str):
        return _json_or_text(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float | Decimal):
        return round(float(v), 6)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (multisets), compared on Spark's columns."""
    scols = spark_df.columns
    srows = [tuple(_norm(r[c]) for c in scols) for r in spark_df.collect()]
    dcols, drows = duck(tables_dir, sql)
    missing = [c for c in scols if c not in dcols]
    assert not missing, f"reference lacks columns {missing}"
    idx = [dcols.index(c) for c in scols]
    drows = [tuple(_norm(r[i]) for i in idx) for r in drows]
    a, b = Counter(srows), Counter(drows)
    only_spark = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    return len(srows), len(drows), only_spark, only_ref
