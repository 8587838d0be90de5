"""Comparing query results as multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def normalized_rows(rows, columns, digits: int = 6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [r.asDict() for r in df.select(*columns).collect()], columns


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()], names


def diff(spark_result, duck_result, digits: int = 6, limit: int = 5):
    """A short description of the difference, or '' when the multisets agree."""
    rows_a, cols = spark_result
    rows_b, _ = duck_result
    a = normalized_rows(rows_a, cols, digits)
    b = normalized_rows(rows_b, cols, digits)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only in query: {only_a}; only in reference: {only_b}"


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    for table in ("placement_map", "dsp_report", "ads_report", "rm_report"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con
