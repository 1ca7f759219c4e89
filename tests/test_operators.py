"""Operators on small hand-built tables, including odd rows: NULLs, NaN, blanks, repeats."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entwine.functions.missing import parse_int_text
from entwine.operators.impute import impute_elapsed_years, impute_max, impute_mean, impute_row_count, impute_string, replace_missing
from entwine.operators.joins import concat_by_position, pairs_by_key
from entwine.operators.ordering import with_row_index
from entwine.operators.profile import missing_counts, missing_rule_matrix, row_counts
from entwine.storage import shared_dir

# made-up company rows for the test: one of each kind of missing metro
METRO_ROWS = [
    (1, 10, "Austin"),
    (2, None, None),
    (3, 250, ""),
    (4, 40, " "),
    (5, None, "NaN"),
    (6, 7, "  "),
]


@pytest.fixture()
def startups(spark):
    return spark.createDataFrame(METRO_ROWS, "rank int, workers int, metro string")


def test_five_rules_on_metro(spark, startups):
    rows = {r.column_name: r for r in missing_rule_matrix(startups, "t").collect()}
    m = rows["metro"]
    assert (m.n_null, m.n_space, m.n_string, m.n_blank) == (1, 2, 3, 5)
    assert rows["workers"].n_numeric == 2


def test_fills_on_fixture(spark, startups):
    assert [r.workers for r in impute_max(startups, ["workers"]).orderBy("rank").collect()] == [10, 250, 250, 40, 250, 7]
    means = [r.workers for r in impute_mean(startups, ["workers"]).orderBy("rank").collect()]
    assert means[1] == pytest.approx(76.75)
    assert [r.workers for r in impute_row_count(startups, ["workers"]).orderBy("rank").collect()][1] == 6
    filled = {r.rank: r.metro for r in impute_string(startups, ["metro"]).collect()}
    assert [filled[i] for i in (2, 3, 5)] == ["Unknown"] * 3 and filled[4] == " " and filled[6] == "  "
    still = missing_counts(impute_string(startups, ["metro"]), "blank").collect()
    assert {r.column_name: r.n_missing for r in still}["metro"] == 2


def test_cast_then_ordered_fills(spark):
    df = spark.createDataFrame(
        [(1, "2001.0", "24.0"), (2, None, None), (3, "2015.0", None), (4, "2010.9", " "), (5, " ", "3.0")],
        "id int, start string, years string",
    )
    cast = df.select("id", parse_int_text("start").alias("start"), parse_int_text("years").alias("years"))
    out = replace_missing(cast, ["start", "years"], derived={"years": "start"}, as_of_year=2025).df
    got = {r.id: (r.start, r.years) for r in out.collect()}
    assert got == {1: (2001, 24), 2: (2015, 10), 3: (2015, 10), 4: (2010, 15), 5: (2015, 3)}
    alone = impute_elapsed_years(cast, "years", "start").collect()
    assert {r.id: r.years for r in alone}[2] is None


def test_parse_int_text_edges(spark):
    # made-up number texts covering signs, padding, junk and overflow
    texts = [" 45 ", "45.0", "-0.5", "+7", "1,250", "NaN", "ten", "", None, "99999999999", "2010.9", "1e3", "\t5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_text("t")).collect()]
    assert got == [45, 45, 0, 7, None, None, None, None, None, None, 2010, None, None]


def test_nan_and_dates_are_handled_by_type(spark):
    df = spark.createDataFrame(
        [(1.0, True, dt.date(2020, 1, 1)), (float("nan"), None, None), (None, False, dt.date(2021, 5, 6))],
        "x double, b boolean, d date",
    )
    rows = {r.column_name: r for r in missing_rule_matrix(df, "t").collect()}
    assert (rows["x"].n_null, rows["x"].n_space, rows["x"].n_blank) == (1, 1, 2)
    assert rows["b"].n_blank == 1 and rows["d"].n_blank == 1


def test_empty_table_and_dotted_names(spark):
    df = spark.createDataFrame([], "`a.b` string, `Years of Experience` double")
    assert {r.column_name: r.n_missing for r in missing_counts(df, "blank").collect()} == {"a.b": 0, "Years of Experience": 0}
    assert row_counts(df, "t").first().n_rows == 0


def test_row_index_is_contiguous_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x")).repartition(13)
    got = with_row_index(df, [F.col("x")], "i").orderBy("i").collect()
    assert [r.i for r in got] == list(range(1000)) and [r.x for r in got] == sorted(r.x for r in got)


def test_positions_keep_one_copy_of_each_side_and_read_only_needed_columns(spark):
    folder = Path(shared_dir(spark)) / "entwine" / "stored"
    before = set(folder.glob("*"))
    left = spark.range(500).select("id", F.lit("wide").alias("l_text"))
    right = spark.range(300).select(F.col("id").alias("r"), F.lit("wide").alias("r_text"))
    out = concat_by_position(left, right, [F.col("id").desc()], [F.col("r")])
    rows = out.select("position", "id", "r").orderBy("position").collect()
    assert [(r.position, r.id, r.r) for r in rows] == [(p, 500 - p, p - 1 if p <= 300 else None) for p in range(1, 501)]
    assert len(set(folder.glob("*")) - before) == 2
    narrow = out.select("position", "id", "r")._jdf.queryExecution().executedPlan().toString()
    assert "l_text" not in narrow and "r_text" not in narrow


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(0, 12), m=st.integers(0, 12))
def test_concat_by_position_has_the_longer_length(spark, n, m):
    left = spark.createDataFrame([(i, f"l{i}") for i in range(n)], "a long, la string")
    right = spark.createDataFrame([(j, f"r{j}") for j in range(m)], "b long, rb string")
    out = concat_by_position(left, right, [F.col("a")], [F.col("b")]).collect()
    assert len(out) == max(n, m)
    assert all((r.a is None or r.a == r.position - 1) and (r.b is None or r.b == r.position - 1) for r in out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(st.integers(0, 2), max_size=15), right=st.lists(st.integers(0, 2), max_size=15))
def test_pairs_by_key_counts_every_pair(spark, left, right):
    ldf = spark.createDataFrame([(i, k) for i, k in enumerate(left)] or [], "l long, k int")
    rdf = spark.createDataFrame([(j, k) for j, k in enumerate(right)] or [], "r long, k int")
    got = pairs_by_key(ldf, rdf, "k", pairs_per_task=3).count()
    assert got == sum(left.count(k) * right.count(k) for k in range(3))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6), st.just(math.nan)), min_size=1, max_size=12))
def test_imputation_is_idempotent_and_keeps_present_values(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    once = impute_max(df, ["x"])
    twice = impute_max(once, ["x"])
    a = {r.i: r.x for r in once.collect()}
    assert {i: repr(x) for i, x in a.items()} == {r.i: repr(r.x) for r in twice.collect()}
    for i, v in enumerate(values):
        if v is not None and not math.isnan(v):
            assert a[i] == v
