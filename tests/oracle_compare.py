"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from starloom.sources.tables import SHOP_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*SHOP_TABLES, "events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime, dt.time)):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def same_result(df, con, sql: str) -> tuple[bool, str]:
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    expected = normalized(cur.fetchall())
    got = normalized(df.collect())
    if cols != df.columns:
        return False, f"columns {df.columns} != {cols}"
    if got != expected:
        extra = [r for r in got if r not in set(expected)][:3]
        missing = [r for r in expected if r not in set(got)][:3]
        return False, f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}"
    return True, ""
