"""TF-IDF over a long ``(doc_id, term, ...)`` table that never leaves the cluster.

Documents are tokenised where they sit; term counts are grouped per
document; the vocabulary is one grouping per term (partially aggregated, so
a term in every document costs one row per task); weights are a join to the
vocabulary and a per-document norm. Nothing is densified: a document's row
count is its number of distinct known terms.

Weights follow the smoothed form: ``idf = ln((1 + N) / (1 + df)) + 1``,
weight = count x idf, divided by the document's Euclidean norm over known
terms. ``N`` counts every fit document, empty ones included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entwine.functions.columns import col
from entwine.functions.text import clean_text, tokenize
from entwine.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from entwine.operators.ordering import with_row_index


def corpus(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text)``, one row per distinct id; NULL text becomes ''.

    Rows sharing an id must be copies (the input tables promise this); the
    de-duplication aggregates partially, so a large group of copies does not
    land on one task.
    """
    return (
        df.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
        .dropDuplicates(["doc_id"])
        .select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    )


def tokens(docs: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
    """``(doc_id, term)`` per token occurrence, stop words removed (broadcast anti-join)."""
    exploded = docs.select("doc_id", F.explode(tokenize(clean_text(F.col("text")))).alias("term"))
    if stop_words is not None:
        stops = stop_words.select(F.col("word").alias("term")).distinct()
        exploded = exploded.join(broadcast_if_small(stops), "term", "left_anti")
    return exploded


def term_counts(docs: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
    """``(doc_id, term, n)``: occurrences of each term in each document.

    When ``docs`` is already partitioned by ``doc_id`` (as ``corpus`` leaves
    it) the grouping needs no further shuffle.
    """
    return tokens(docs, stop_words).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))


@dataclass
class Vocabulary:
    """Fitted terms: ``(term_index, term, df, idf)`` plus the number of fit documents."""

    table: DataFrame
    n_docs: int

    @property
    def size(self) -> int:
        return self.table.count()


def fit_vocabulary(docs: DataFrame, counts: DataFrame, min_df: int = 1) -> Vocabulary:
    """Document frequency and smoothed idf of terms in at least ``min_df`` documents, numbered in code-point order."""
    n_docs = docs.count()
    dfs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") >= min_df)
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    table = with_row_index(dfs.withColumn("idf", idf), [F.col("term")], "term_index")
    return Vocabulary(
        table.select(F.col("term_index").cast("int"), "term", F.col("df").cast("bigint"), "idf"), n_docs
    )


def save_vocabulary(vocab: Vocabulary, path: str) -> Vocabulary:
    """Write the vocabulary as a reusable table and return it read back."""
    vocab.table.write.mode("overwrite").parquet(path)
    return Vocabulary(vocab.table.sparkSession.read.parquet(path), vocab.n_docs)


def weights(counts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``(doc_id, term, term_index, weight)``: unit-norm TF-IDF over known terms.

    The vocabulary side is broadcast when its checked size allows; the norm
    is a window over each document's own terms, which are already together.
    """
    known = counts.join(broadcast_if_small(vocab.table), "term")
    raw = known.withColumn("_w", F.col("n") * F.col("idf"))
    # In the order of terms, so that equal texts get equal weights to the last digit.
    of_doc = Window.partitionBy("doc_id").orderBy("term")
    of_doc = of_doc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(of_doc))
    return raw.select("doc_id", "term", "term_index", (F.col("_w") / norm).alias("weight"))


def sparse_vectors(docs: DataFrame, w: DataFrame, size: int) -> DataFrame:
    """``(doc_id, size, indices, values)`` per document; documents without known terms get empty arrays."""
    per_doc = w.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("term_index").alias("i"), F.col("weight").alias("v")))).alias("_e")
    )
    joined = docs.select("doc_id").join(per_doc, "doc_id", "left")
    entries = F.coalesce(F.col("_e"), F.array().cast("array<struct<i:int,v:double>>"))
    return joined.select(
        "doc_id",
        F.lit(size).cast("int").alias("size"),
        F.transform(entries, lambda e: e["i"]).alias("indices"),
        F.transform(entries, lambda e: e["v"]).alias("values"),
    )


def matrix_blocks(docs: DataFrame, w: DataFrame, n_terms: int, width: int) -> DataFrame:
    """The dense matrix of documents and terms, cut into blocks of ``width`` neighbouring terms.

    ``(doc_id, block, weights)``: ``weights[i]`` belongs to term number
    ``block * width + i`` and is 0.0 where the document lacks the term. Each document
    has a row for every block, so no row grows with the vocabulary. An empty
    vocabulary gives no rows.
    """
    n_blocks = -(-n_terms // width)
    of_doc = F.array_sort(F.collect_list(F.struct(F.col("term_index").alias("i"), F.col("weight").alias("w"))))
    blocks = F.sequence(F.lit(0), F.lit(n_blocks - 1)) if n_blocks else F.array().cast("array<int>")
    rows = docs.select("doc_id").join(w.groupBy("doc_id").agg(of_doc.alias("_all")), "doc_id", "left")
    rows = rows.select("doc_id", "_all", F.explode(blocks).alias("block"))
    inside = F.filter(F.coalesce("_all", F.array().cast("array<struct<i:int,w:double>>")), lambda c: F.floor(c["i"] / width) == F.col("block"))
    placed = F.transform(inside, lambda c: F.struct((c["i"] % width).alias("at"), c["w"].alias("w")))
    # Put in the order of blocks while they are short: zeros are filled in last, and never sorted or sent.
    rows = rows.select("doc_id", "block", placed.alias("_cells")).sortWithinPartitions("block")
    found = F.col("_cells")
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    end = F.least(F.lit(width), F.lit(n_terms) - F.col("block") * width)
    before = lambda i: F.coalesce(F.get(found, i - 1)["at"], F.lit(-1))
    filled = F.transform(found, lambda c, i: F.concat(zeros(c["at"] - before(i) - 1), F.array(c["w"])))
    rest = zeros(end - before(F.size(found)) - 1)
    return rows.select("doc_id", "block", F.concat(F.flatten(filled), rest).alias("weights"))


def named_columns(blocks: DataFrame, vocab: Vocabulary, block: int, width: int) -> DataFrame:
    """One block as a wide table: ``doc_id`` and one column per term, named by it."""
    terms = vocab.table.filter(F.floor(F.col("term_index") / width) == block).orderBy("term_index").select("term")
    columns = [F.col("weights")[i].alias(r.term) for i, r in enumerate(terms.collect())]
    return blocks.filter(F.col("block") == block).select("doc_id", *columns)


def hashed_weights(counts: DataFrame, n_docs: int, num_features: int = 1 << 18) -> DataFrame:
    """``(doc_id, bucket, weight)``: TF-IDF over hashed buckets, with no stored vocabulary.

    The bucket is ``pmod(hash(term), num_features)`` with Spark's built-in
    Murmur3 ``hash``, evaluated in the JVM. Counts and document frequencies
    are taken per bucket, so colliding terms share a weight.
    """
    buckets = counts.groupBy("doc_id", F.pmod(F.hash("term"), F.lit(num_features)).alias("bucket")).agg(
        F.sum("n").alias("n")
    )
    dfs = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    # At most one row per bucket; sending it to the documents leaves those where they are.
    by_bucket = dfs.withColumn("idf", idf)
    by_bucket = F.broadcast(by_bucket) if num_features <= BROADCAST_MAX_ROWS else by_bucket
    raw = buckets.join(by_bucket, "bucket").withColumn("_w", F.col("n") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("doc_id")))
    return raw.select("doc_id", F.col("bucket").cast("int"), (F.col("_w") / norm).alias("weight"))
