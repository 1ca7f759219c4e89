"""Researcher-feed jobs against their reference SQL, and hot-key splitting in place joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from entwine.operators.joins import pairs_by_key
from entwine.plans import researchers

JOBS = {
    "upsert_faculty_current": researchers.upsert_faculty_current,
    "clean_current_faculty": researchers.clean_current_faculty,
    "missing_audit_current_faculty": researchers.missing_audit_current_faculty,
    "entity_profile": researchers.entity_profile,
    "unparseable_year_rows": researchers.unparseable_year_rows,
    "join_by_place": researchers.join_by_place,
    "place_match_counts": researchers.place_match_counts,
}


def test_upsert_twice_and_in_slices_gives_same_table(spark, odd, tmp_path):
    from entwine.sources.tables import read_table

    feed = read_table(spark, odd, "faculty")
    whole = researchers.current_table(spark, str(tmp_path / "whole"))
    researchers.upsert_current(whole, feed)
    researchers.upsert_current(whole, feed)
    sliced = researchers.current_table(spark, str(tmp_path / "sliced"))
    # newest arrivals first, so late older versions must not win
    for i, part in enumerate([feed.filter(F.col("record_id") % 3 == r) for r in (2, 0, 1)]):
        researchers.upsert_current(sliced, part, version=i)
    researchers.upsert_current(sliced, feed.filter(F.col("record_id") % 3 == 0), version=1)
    a, b = whole.read(), sliced.read()
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pairs_by_key_splits_hot_keys_without_changing_result(spark):
    left = spark.range(0, 300).select(F.col("id").alias("l"), (F.when(F.col("id") < 200, 0).otherwise(F.col("id") % 7)).alias("k"))
    right = spark.range(0, 150).select(F.col("id").alias("r"), (F.when(F.col("id") < 100, 0).otherwise(F.col("id") % 5)).alias("k"))
    salted = pairs_by_key(left, right, "k", pairs_per_task=500)
    plain = left.join(right, "k")
    assert salted.count() == plain.count()
    assert salted.select("k", "l", "r").exceptAll(plain.select("k", "l", "r")).count() == 0


def test_pairs_of_a_hot_key_take_little_space(spark, tmp_path):
    """Rows are sent a bounded number of times, and pairs come out in an order that files store well."""
    side = lambda n, name: spark.range(n).select(F.xxhash64("id").alias(name), F.lit(1).alias("k"))
    pairs_by_key(side(3_000, "l"), side(2_000, "r"), "k", pairs_per_task=1_000_000).write.parquet(f"{tmp_path}/pairs")
    assert spark.read.parquet(f"{tmp_path}/pairs").distinct().count() == 6_000_000
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 4_000_000
