"""Compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("trips_raw_legacy", "trips_raw_current", "archive_objects",
          "archive_members", "landing_lines")


def duck_connection(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_multiset(a_rows, b_rows, label=""):
    a, b = Counter(a_rows), Counter(b_rows)
    if a == b:
        return
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    raise AssertionError(f"{label}: {len(a_rows)} vs {len(b_rows)} rows\n"
                         f" only spark: {only_a}\n only sql: {only_b}")


def compare_with_sql(spark_df, sql: str, root: str, label: str = ""):
    s = spark_rows(spark_df)
    d = duck_rows(duck_connection(root), sql, spark_df.columns)
    assert_same_multiset(s, d, label)
    return len(s)
