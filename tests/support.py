"""Comparison helpers: run reference SQL in DuckDB and compare result multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _canon(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_canon(x) for x in v))
    return ("s", v)


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in tuple(r)) for r in rows)


def assert_same_rows(actual, expected, limit: int = 5) -> None:
    a, e = canon_rows(actual), canon_rows(expected)
    if a != e:
        missing = list((e - a).elements())[:limit]
        extra = list((a - e).elements())[:limit]
        raise AssertionError(
            f"row multisets differ: {sum(a.values())} actual vs {sum(e.values())} expected\n"
            f"missing: {missing}\nextra: {extra}"
        )
