"""Text feature jobs: term counts, the company vocabulary, TF-IDF weights and vectors.

Company descriptions are the fit corpus (one document per distinct
company_id); researcher descriptions or research areas are expressed in the
company vocabulary. The fitted vocabulary is written once per input folder
and reused by every job that needs it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators import tfidf
from entwine.sources.tables import read_table
from entwine.storage import job_dir


# Texts that one task should split into words.
DOCS_PER_TASK = 10_000


def _docs(spark: SparkSession, data_dir: str, table: str, id_col: str) -> DataFrame:
    """The descriptions of a table, dealt by id to as many tasks as keep the words of each within a bounded share of memory.

    A text takes far more room as counted words than it does in a shuffle, so
    partitions merged by their shuffled size would be too large to count in.
    """
    rows = read_table(spark, data_dir, table).select(id_col, "description")
    tasks = max(spark.sparkContext.defaultParallelism, rows.count() // DOCS_PER_TASK + 1)
    return tfidf.corpus(rows.repartition(tasks, id_col), id_col, "description")


def company_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir, "companies", "company_id")


def researcher_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir, "faculty", "record_id")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def company_vocabulary(spark: SparkSession, data_dir: str, min_df: int = 1) -> tfidf.Vocabulary:
    """Fit the company-description vocabulary and keep it as a table in the job folder.

    Each fit gets its own folder, so results that still read an earlier fit
    are never disturbed by a later one.
    """
    docs = company_docs(spark, data_dir)
    counts = tfidf.term_counts(docs, stop_words(spark, data_dir))
    vocab = tfidf.fit_vocabulary(docs, counts, min_df)
    folder = f"{job_dir(spark, 'company_vocabulary', data_dir)}/vocabulary-{uuid.uuid4().hex[:12]}"
    return tfidf.save_vocabulary(vocab, folder)


def _sided(df: DataFrame, side: str) -> DataFrame:
    return df.select(F.lit(side).alias("side"), "*")


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop word in each company and researcher description."""
    stops = stop_words(spark, data_dir)
    comp = tfidf.term_counts(company_docs(spark, data_dir), stops)
    res = tfidf.term_counts(researcher_docs(spark, data_dir), stops)
    return _sided(comp, "company").unionByName(_sided(res, "researcher")).select(
        "side", "doc_id", "term", F.col("n").cast("bigint")
    )


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary, document frequency and smoothed idf of the company descriptions."""
    return company_vocabulary(spark, data_dir).table


def vocabulary_pruned_min_df(spark: SparkSession, data_dir: str, min_df: int = 5) -> DataFrame:
    """The company vocabulary without terms that occur in fewer than ``min_df`` descriptions."""
    return company_vocabulary(spark, data_dir, min_df).table


def _weights(spark: SparkSession, data_dir: str, vocab: tfidf.Vocabulary) -> tuple[DataFrame, DataFrame]:
    stops = stop_words(spark, data_dir)
    comp = tfidf.weights(tfidf.term_counts(company_docs(spark, data_dir), stops), vocab)
    res = tfidf.weights(tfidf.term_counts(researcher_docs(spark, data_dir), stops), vocab)
    return comp, res


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of company and researcher descriptions in the company vocabulary."""
    vocab = company_vocabulary(spark, data_dir)
    comp, res = _weights(spark, data_dir, vocab)
    cols = ["side", "doc_id", "term", "weight"]
    return _sided(comp, "company").select(*cols).unionByName(_sided(res, "researcher").select(*cols))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse TF-IDF vector per company and researcher document (empty arrays for none)."""
    vocab = company_vocabulary(spark, data_dir)
    size = vocab.size
    comp, res = _weights(spark, data_dir, vocab)
    cv = tfidf.sparse_vectors(company_docs(spark, data_dir), comp, size)
    rv = tfidf.sparse_vectors(researcher_docs(spark, data_dir), res, size)
    return _sided(cv, "company").unionByName(_sided(rv, "researcher"))


BLOCK_TERMS = 1_000


def tfidf_matrix_wide(spark: SparkSession, data_dir: str, width: int = BLOCK_TERMS) -> DataFrame:
    """Company TF-IDF weights as a dense matrix with a place for every vocabulary term, zeros included.

    No table can have a column for each term of a large vocabulary, so the matrix is
    stored in blocks of ``width`` terms: ``weights[i]`` of a block is the column of
    term number ``block * width + i``. Each block has its own folder, and
    ``tfidf.named_columns`` shows it with one named column per term.
    """
    vocab = company_vocabulary(spark, data_dir)
    docs = company_docs(spark, data_dir)
    comp = tfidf.weights(tfidf.term_counts(docs, stop_words(spark, data_dir)), vocab)
    blocks = tfidf.matrix_blocks(docs, comp, vocab.size, width).withColumnRenamed("doc_id", "company_id")
    path = f"{job_dir(spark, 'tfidf_matrix', data_dir)}/blocks-{uuid.uuid4().hex[:12]}"
    blocks.write.partitionBy("block").parquet(path)
    return spark.read.schema(blocks.schema).parquet(path).select("company_id", "block", "weights")


def hashed_term_features(spark: SparkSession, data_dir: str, num_features: int = 1 << 18) -> DataFrame:
    """Company TF-IDF weights over hashed term buckets, with no stored vocabulary."""
    docs = company_docs(spark, data_dir)
    counts = tfidf.term_counts(docs, stop_words(spark, data_dir))
    return tfidf.hashed_weights(counts, docs.count(), num_features).withColumnRenamed("doc_id", "company_id")


def approx_term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of every company vocabulary term.

    The counts are exact: the per-term grouping aggregates partially on
    every task, so an exact answer costs no more than a sketch would and
    meets any error bound.
    """
    return company_vocabulary(spark, data_dir).table.select("term", F.col("df").alias("df_est"))


def frequent_terms_approx(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` terms found in the most company descriptions (a top-n, ties by term)."""
    table = company_vocabulary(spark, data_dir).table
    return table.orderBy(F.col("df").desc(), F.col("term")).limit(n).select("term", F.col("df").alias("df_est"))
