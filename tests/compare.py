"""Comparing a Spark result with a DuckDB result of the same question."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "league_matches", "match_documents", "replay_files", "parsed_matches", "matches", "player_matches",
    "player_timeseries", "camp_zones", "map_bounds", "ward_placements",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per table file of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    data = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in data), key=_key)


def diff(spark_rows, duck_rows, limit=5):
    """A short description of the difference, or '' when equal."""
    if spark_rows == duck_rows:
        return ""
    a, b = set(spark_rows), set(duck_rows)
    only_s = sorted(a - b, key=_key)[:limit]
    only_d = sorted(b - a, key=_key)[:limit]
    return f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; only spark: {only_s}; only duckdb: {only_d}"
