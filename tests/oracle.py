"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.12g}"))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", float(f"{float(value):.12g}"))
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if hasattr(value, "item"):
        return norm(value.item())
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    assert scols == dcols, (scols, dcols)
    a = Counter(tuple(norm(v) for v in r) for r in srows)
    b = Counter(tuple(norm(v) for v in r) for r in drows)
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    assert a == b, f"rows differ: {len(srows)} vs {len(drows)}; missing {missing}; extra {extra}"
