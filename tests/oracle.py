"""Compare a Spark result with a SQL statement of the same result run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("listings", "listings_details", "calendar", "neighbourhoods", "neighbourhood_shapes", "calendar_watch")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)


def spark_rows(df):
    return df.columns, sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def assert_matches(df, folder: str, sql: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(folder, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if srows != drows:
        a, b = set(srows), set(drows)
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; only in Spark: {list(a - b)[:3]}; "
                             f"only in SQL: {list(b - a)[:3]}")
