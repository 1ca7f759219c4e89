"""Text jobs against reference SQL, fixture weights and MLlib's hashing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from entwine.operators import tfidf
from entwine.plans import text

JOBS = {
    "document_term_counts": text.document_term_counts,
    "tfidf_vocabulary": text.tfidf_vocabulary,
    "text_features": text.text_features,
    "tfidf_vectors": text.tfidf_vectors,
}


def test_fixture_weights(spark):
    # made-up descriptions for the test
    fit = spark.createDataFrame(
        [(1, "Solar panels and SOLAR batteries!"), (2, "Solar storage for the grid"), (3, "Gene therapy (R&D), 2019")],
        "doc_id long, text string",
    )
    apply = spark.createDataFrame(
        [(1, "Solar grid economics"), (2, "Gene-therapy trials"), (3, "Gene editing"), (4, None)],
        "doc_id long, text string",
    )
    stops = spark.createDataFrame([("and",), ("for",), ("the",)], "word string")
    vocab = tfidf.fit_vocabulary(fit, tfidf.term_counts(fit, stops))
    idf = {r.term: r.idf for r in vocab.table.collect()}
    assert idf["solar"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["grid"] == pytest.approx(math.log(4 / 2) + 1)
    fw = {(r.doc_id, r.term): r.weight for r in tfidf.weights(tfidf.term_counts(fit, stops), vocab).collect()}
    assert fw[(1, "solar")] == pytest.approx(0.732359, abs=1e-6)
    assert fw[(2, "storage")] == pytest.approx(0.622766, abs=1e-6)
    assert fw[(3, "rd")] == pytest.approx(0.577350, abs=1e-6)
    aw = {(r.doc_id, r.term): r.weight for r in tfidf.weights(tfidf.term_counts(apply, stops), vocab).collect()}
    assert aw == pytest.approx({(1, "grid"): 0.795961, (1, "solar"): 0.605349, (3, "gene"): 1.0}, abs=1e-6)
    vec = {r.doc_id: r for r in tfidf.sparse_vectors(apply, tfidf.weights(tfidf.term_counts(apply, stops), vocab), 8).collect()}
    assert vec[2].indices == [] and vec[4].values == []


def test_hashed_weights_equal_vocabulary_weights_without_collisions(spark, sf001):
    hashed = text.hashed_term_features(spark, sf001, num_features=1 << 24)
    exact = text.text_features(spark, sf001).filter(F.col("side") == "company")
    buckets = exact.select("term", F.pmod(F.hash("term"), F.lit(1 << 24)).alias("bucket")).distinct()
    assert buckets.select("bucket").distinct().count() == buckets.count()
    mine = {(r.company_id, r.bucket): r.weight for r in hashed.collect()}
    theirs = {(r.doc_id, r.bucket): r.weight for r in exact.join(buckets, "term").collect()}
    assert mine.keys() == theirs.keys()
    assert all(abs(mine[k] - theirs[k]) < 1e-9 for k in mine)


def test_frequent_terms_and_document_frequencies(spark, sf01):
    vocab = {r.term: r.df for r in text.tfidf_vocabulary(spark, sf01).collect()}
    top = text.frequent_terms_approx(spark, sf01).collect()
    assert len(top) == min(100, len(vocab))
    d100 = sorted(vocab.values(), reverse=True)[len(top) - 1]
    assert all(vocab[r.term] >= d100 and r.df_est == vocab[r.term] for r in top)
    est = {r.term: r.df_est for r in text.approx_term_document_frequency(spark, sf01).collect()}
    assert est == vocab


def test_dense_matrix_holds_every_weight_at_the_place_of_its_term(spark, sf001):
    width = 64
    vocab = {r.term_index: r.term for r in text.tfidf_vocabulary(spark, sf001).collect()}
    exact = text.text_features(spark, sf001).filter(F.col("side") == "company").collect()
    rows = text.tfidf_matrix_wide(spark, sf001, width).collect()
    found = {(r.company_id, vocab[r.block * width + i]): w for r in rows for i, w in enumerate(r.weights)}
    companies = {r.doc_id for r in text.company_docs(spark, sf001).collect()}
    assert found.keys() == {(c, t) for c in companies for t in vocab.values()}
    assert sum(len(r.weights) for r in rows) == len(found)
    assert {k: w for k, w in found.items() if w} == {(r.doc_id, r.term): r.weight for r in exact}


def test_blocks_of_a_small_matrix_by_name(spark):
    docs = spark.createDataFrame([(1,), (2,), (3,)], "doc_id long")
    table = spark.createDataFrame([(i, t) for i, t in enumerate("abcde")], "term_index int, term string")
    w = spark.createDataFrame([(1, 0, 0.6), (1, 4, 0.8), (2, 3, 1.0)], "doc_id long, term_index int, weight double")
    blocks = tfidf.matrix_blocks(docs, w, 5, 3)
    by_block = [tfidf.named_columns(blocks, tfidf.Vocabulary(table, 3), b, 3).orderBy("doc_id") for b in (0, 1)]
    assert [b.columns for b in by_block] == [["doc_id", "a", "b", "c"], ["doc_id", "d", "e"]]
    assert [tuple(r) for r in by_block[0].collect()] == [(1, 0.6, 0.0, 0.0), (2, 0.0, 0.0, 0.0), (3, 0.0, 0.0, 0.0)]
    assert [tuple(r) for r in by_block[1].collect()] == [(1, 0.0, 0.8), (2, 1.0, 0.0), (3, 0.0, 0.0)]
    assert tfidf.matrix_blocks(docs, w.limit(0), 0, 3).count() == 0


def test_every_task_writes_the_matrix_rows_of_its_own_texts(spark, tmp_path):
    """Rows full of zeros are never gathered: a block has a file from each task that holds texts."""
    # made-up descriptions for the test
    texts = spark.range(40).selectExpr("id AS company_id", "concat('solar ', IF(id % 2 = 0, 'grid', 'wind')) AS description")
    texts.write.parquet(f"{tmp_path}/companies.parquet")
    spark.createDataFrame([("and",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    rows = text.tfidf_matrix_wide(spark, str(tmp_path), 2).select("company_id", "block", F.input_file_name().alias("file"))
    found = rows.groupBy("block").agg(F.count_distinct("file").alias("files"), F.count("company_id").alias("n")).collect()
    assert {r.block: r.n for r in found} == {0: 40, 1: 40}
    assert all(r.files > 1 for r in found)


def test_more_texts_go_to_more_tasks(spark, sf001, monkeypatch):
    """Counted words of one task are bounded by its number of texts, not by the size of the table."""
    monkeypatch.setattr(text, "DOCS_PER_TASK", 10)
    docs = text.researcher_docs(spark, sf001)
    sizes = text.document_term_counts(spark, sf001).filter("side = 'researcher'").groupBy(F.spark_partition_id()).agg(F.count_distinct("doc_id").alias("n"))
    assert docs.count() > 300
    assert max(r.n for r in sizes.collect()) < 40
