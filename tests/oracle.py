"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("trips", "stations", "station_info", "station_status", "assessment_messages", "retake_messages",
          "attempt_exports", "game_messages", "web_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return bag(tuple(r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        return bag(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, tables_dir: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for a, b in zip(got, want):
        assert a == b, f"Spark {a} != DuckDB {b}"
