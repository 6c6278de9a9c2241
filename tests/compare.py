"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("friend_lists", "profiles", "held_out_links", "friend_list_updates")


def _norm(v, digits: int = 6):
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (date, datetime)):
        return v.isoformat()
    return v


def _key(row):
    return repr(row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), sorted((_norm(r) for r in rows), key=_key)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((_norm(r) for r in cur.fetchall()), key=_key)


def mismatch(df: DataFrame, data_dir: str, sql: str) -> str | None:
    """None when the Spark rows equal the SQL rows (as multisets), else a short description."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(data_dir, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} sql {dcols}"
    if srows == drows:
        return None
    only_s = [r for r in srows if r not in drows][:3]
    only_d = [r for r in drows if r not in srows][:3]
    return (f"rows differ: spark {len(srows)} sql {len(drows)}; "
            f"spark only {str(only_s)[:400]}; sql only {str(only_d)[:400]}")
