"""Quality rules for documents, and verdicts on the hosts they come from.

Every document is measured by a few rules. Failures are then counted for each
host, whose rates are drawn towards the usual one by a beta prior fitted to
all hosts: a host with few documents is not condemned for one of them. Hosts
on which most documents fail lose all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.scratch import written
from entwine.llm.spans import BLANK, let

MIN_WORDS = 50
MAX_REPEATED = 50
MAX_SYMBOLS = 30
WORST_HOST = 0.5
RUN = 3


def repeated_words(words: Column) -> Column:
    """Words in runs of three that occur twice or more in ``words``, the first occurrence included.

    ``words`` must be a column of its own, not an expression. Equal runs are
    found by sorting their hashes, and only in texts that have any.
    """
    count = F.size(words) - (RUN - 1)
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.lit(0), count)),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def places(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(
            s,
            lambda x, j: F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(let(ordered, twice), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-RUN).alias("last"), F.lit(0).cast("bigint").alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(RUN), i - a["last"])).alias("n"))
        return F.aggregate(starts, first, step)["n"]

    none = F.lit(0).cast("bigint")
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), none).otherwise(covered(places(r))))


def measure(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``host``, the rule counts and ``base_failed``. NULL texts have no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        F.col(host_col).alias("host"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(f"[^{BLANK}]+"), F.lit(0)).alias("words"),
    )
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(f"[^{BLANK}]"))
    return split.select(
        "doc_id",
        "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    ).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
    )


def judge_hosts(measured: DataFrame) -> DataFrame:
    """Each host's ``documents``, ``failures``, shrunken ``failure_rate`` and ``host_kept``.

    A document fails if its base rules do or if symbols make up more than
    ``MAX_SYMBOLS`` percent of its word characters. The beta prior takes the
    mean and the spread of the hosts' own rates; without any spread it weighs
    as much as one host of average size. NULL hosts are not judged.
    """
    failed = F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("word_chars"))
    hosts = written(
        measured.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if(failed).alias("failures")),
        "hosts",
    )
    rate = F.col("failures") / F.col("documents")
    mean, spread, usual = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg("documents")).first()
    strength = 0.0
    if mean is not None:
        most = mean * (1 - mean)
        strength = max(most / spread - 1, 0.0) if spread else float(usual)
    shrunken = (F.col("failures") + F.lit(strength * (mean or 0.0))) / (F.col("documents") + F.lit(strength))
    return hosts.withColumn("failure_rate", shrunken).withColumn("host_kept", shrunken <= WORST_HOST)


def judge_documents(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Rule counts of every document and whether it stays: its own rules hold and its host is not condemned.

    Rows that repeat stay apart; an empty table gives no rows. Documents
    without a host are judged by their own rules alone.
    """
    measured = written(measure(docs, host_col), "quality")
    verdicts = judge_hosts(measured).select("host", "failure_rate", "host_kept")
    return measured.join(verdicts, "host", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )


def judged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents, with their source as host."""
    return judge_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
