"""Comparison helpers: order-insensitive row equality with float tolerance."""

import datetime as dt
import math

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(data_dir, tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected):
    a, b = canon(actual), canon(expected)
    if a != b:
        sa, sb = set(a), set(b)
        extra = [r for r in a if r not in sb][:5]
        missing = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; extra {extra}; missing {missing}")


def plan_text(df) -> str:
    """The physical plan as text, through SQL ``EXPLAIN`` on a temporary view."""
    name = "_plan_probe"
    df.createOrReplaceTempView(name)
    try:
        return df.sparkSession.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect()[0][0]
    finally:
        df.sparkSession.catalog.dropTempView(name)
