"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("ga_events", "ga_events_intraday", "conversation_reviews", "site_articles", "report_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Comparable form of one value: doubles to six places, UTC-naive times."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in zip(v.__fields__, v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def _key(row):
    return tuple("\x00" if x is None else repr(x) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)
