"""Cases on small rows made up for the test: exact numbers, line breaks, type guesses, keys, and restarted streams."""

from __future__ import annotations

import os
import shutil

from entwine.functions.missing import parse_int_text
from entwine.operators.impute import impute_max
from entwine.operators.joins import join_inner
from entwine.operators.tfidf import fit_vocabulary
from entwine.plans import cleaning, segments, text
from entwine.plans.exchange import guess_types
from entwine.sources.csv import read_csv
from entwine.streaming import feeds


def test_number_text_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("45\n",), ("45",), (" 45.9 ",)], "x string")
    assert [r[0] for r in df.select(parse_int_text("x")).collect()] == [None, 45, 45]


def test_large_integers_are_filled_in_exactly(spark):
    df = spark.createDataFrame([(9007199254740993,), (None,)], "x bigint")
    assert {r[0] for r in impute_max(df, ["x"]).collect()} == {9007199254740993}


def test_guessed_types(spark):
    rows = [("1", "3000000000", "1.5", "true", "2020-01-01", "1d", ""), ("", "2", "NaN", "false", "2020-01-02", "2d", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    kinds = [r.inferred_type for r in guess_types(df).orderBy("position").collect()]
    assert kinds == ["int", "bigint", "double", "string", "string", "string", "string"]


def test_inner_join_matches_missing_keys_and_renames_shared_columns(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (1, "d")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "k int, v string")
    found = join_inner(left, right, ["k"])
    assert found.columns == ["k", "v_x", "v_y"]
    assert {tuple(r) for r in found.collect()} == {(1, "a", "x"), (1, "d", "x"), (None, "b", "y")}
    assert join_inner(left, right, ["k"], null_safe=False).count() == 2


def test_csv_marks_for_missing_cells(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\nNA,1\nx,NA\n")
    rows = read_csv(spark, str(tmp_path / "in.csv"), null_value="NA").collect()
    assert [tuple(r) for r in rows] == [(None, "1"), ("x", None)]


def test_cleaning_stores_the_first_blank_row(spark, odd):
    run = cleaning.run_clean_companies(spark, odd)
    stored = spark.read.parquet(f"{os.path.dirname(run.path)}/first_blank_row").collect()
    assert stored == cleaning.first_blank_workers_row(spark, odd).collect()


def test_sweep_reports_the_error_of_its_own_centres(spark, sf001):
    points = [(r.f0, r.f1) for r in segments.scaled_points(spark, sf001).collect()]
    fits = segments.kmeans.sweep(segments.assemble(segments.scaled_points(spark, sf001), segments.POINTS), "features", (2, 5), 42)
    swept = {r.k: r.wssse for r in segments.segment_sweep(spark, sf001).collect()}
    for fit in fits:
        centers = fit.model.clusterCenters()
        error = sum(min((x - c[0]) ** 2 + (y - c[1]) ** 2 for c in centers) for x, y in points)
        assert abs(error - swept[fit.k]) < 1e-6 * error


def test_pruned_vocabulary_is_part_of_the_whole_one(spark, sf01):
    every = {(r.term, r.df, r.idf) for r in text.tfidf_vocabulary(spark, sf01).collect()}
    pruned = text.vocabulary_pruned_min_df(spark, sf01).orderBy("term_index").collect()
    assert {(r.term, r.df, r.idf) for r in pruned} == {t for t in every if t[1] >= 5}
    assert [r.term_index for r in pruned] == list(range(len(pruned)))
    assert [r.term for r in pruned] == sorted(r.term for r in pruned)
    assert fit_vocabulary.__defaults__ == (1,)


def test_restarted_stream_keeps_its_vocabulary_and_reads_its_table_alone(spark, sf001, odd, tmp_path):
    for t in ("companies", "stop_words"):
        shutil.copyfile(f"{sf001}/{t}.parquet", tmp_path / f"{t}.parquet")
    os.mkdir(tmp_path / "faculty.parquet")
    shutil.copyfile(f"{sf001}/faculty.parquet", tmp_path / "faculty.parquet" / "part-1.parquet")
    shutil.copyfile(f"{odd}/faculty.parquet", tmp_path / "faculty.parquet_old")
    first = feeds.stream_tfidf_faculty(spark, str(tmp_path))
    terms = {r[0] for r in text.tfidf_vocabulary(spark, sf001).select("term").collect()}
    n = spark.read.parquet(f"{sf001}/faculty.parquet").select("record_id").distinct().count()
    assert first.select("record_id").distinct().count() <= n

    # Other companies and more feed rows arrive while the stream is stopped.
    shutil.copyfile(f"{odd}/companies.parquet", tmp_path / "companies.parquet")
    shutil.copyfile(f"{odd}/faculty.parquet", tmp_path / "faculty.parquet" / "part-2.parquet")
    spark.catalog.clearCache()
    second = feeds.stream_tfidf_faculty(spark, str(tmp_path))
    assert second.count() > first.count()
    assert {r[0] for r in second.select("term").distinct().collect()} <= terms
