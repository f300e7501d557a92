"""Compare a Spark result with a DuckDB query stating it over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ["quote_ticks", "snapshot_lines", "sector_members", "trade_calendar", "alert_limits",
          "goods_messages", "logins", "chat_messages", "order_events", "rack_events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", decimal.Decimal(repr(round(v, 9))).normalize()) if math.isfinite(v) else ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", "")
    return (type(v).__name__, v)


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql):
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, the SQL statement has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n   sql {w}"
