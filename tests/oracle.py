"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "comment_log", "quote_log", "forum_comments", "price_polls", "symbols",
    "lexicon", "modifiers", "stopwords",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> tuple[Counter, Counter]:
    """Rows only in Spark and rows only in DuckDB (as multisets), on shared columns."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    cols = [c for c in s_cols if c in d_cols and c not in ignore]
    assert set(s_cols) - set(ignore) == set(d_cols) - set(ignore), (s_cols, d_cols)
    si = [s_cols.index(c) for c in cols]
    di = [d_cols.index(c) for c in cols]
    a = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    b = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    return a - b, b - a
