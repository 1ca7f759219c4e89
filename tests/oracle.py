"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("faculty", "companies", "enrollees", "career_profiles", "stop_words")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df: DataFrame, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in df.collect())


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df: DataFrame, con, sql: str, places: int = 6) -> None:
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
