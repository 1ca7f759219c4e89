"""Tables in hash buckets: what a merge rewrites, keeps, removes and leaves out."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from entwine.sources.keyed import KeyedTable


def changes(spark, *rows):
    return spark.createDataFrame(list(rows), "k bigint, t int, v string")


def content(table):
    return {r.k: (r.t, r.v) for r in table.read().collect()}


def files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet") if "/data/" in str(p)}


def test_replacing_some_buckets_takes_only_their_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k")
    table.replace(changes(spark, *[(k, 1, "a") for k in range(50)]), note="first")
    assert table.latest().note == "first"
    some = table.latest().changed[:2]
    part = table.read(some)
    keys = {r.k for r in part.collect()}
    table.replace(part.withColumn("v", F.lit("b")), buckets=some)
    assert content(table) == {k: (1, "b" if k in keys else "a") for k in range(50)}
    with pytest.raises(ValueError):
        table.replace(changes(spark, *[(k, 1, "c") for k in range(50)]), buckets=some)
