"""Credentials in texts: candidates by form, false alarms removed by a random forest.

Long strings of letters and digits are candidates, and so is every value that a
text assigns to the name of a credential. The forest looks at their length, at
how often letters, digits and signs follow each other, at how much of them
ordinary words cover, at signs of a path, and at the neighbouring words. It
learns from labelled findings, such as those of an earlier review.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.scratch import written
from entwine.llm.spans import find_spans, let, no_spans

#: Characters of names and of most credentials. An equals sign ends a name; at the end of a value it is padding.
RUN = "[A-Za-z0-9+/_.-]"
PADDING = rf"={{1,2}}+(?!['\"]?{RUN})"
#: The end of a name that credentials are assigned to.
NAME = (
    r"(?i:token|secret|passwo?r?d|passphrase|[_-]pass|pwd|credential|"
    r"(?:api|access|account|auth|encryption|private|secret|signing)[\x20_-]?key)(?i:s?)(?:[_-]?[0-9]{1,2})?"
)
#: What stands between a name and its value: closing signs, perhaps a type, a colon or equals sign, an opening quote.
ASSIGNS = (
    r"[\\'\"\]]{0,3}+\s*+(?::\s*+[A-Za-z.\[\]]++\s++(?==))?+[:=]{1,2}+>?+"
    r"\s*+(?:[bfru]?\\?['\"`])?+"
)
#: A value reaches to its closing quote. Without quotes it ends at a blank, and at signs before a blank or a next name.
VALUE = (
    r"(?:(?<=\\['\"])[^'\"\\\r\n]++(?=\\['\"])"
    r"|(?<=[^\\]\")(?:[^\"\\\r\n]|\\.)++(?=\")|(?<=[^\\]')(?:[^'\\\r\n]|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)"
    r"|(?:[^\s'\"`<>&;,.)\]}]|[&;,.)\]}]++(?!\z|[\s'\"`<>]|(?<=[&;,])(?:amp;)?+[\w-]++[:=]))++)"
)
#: Either an assignment, whose value is the candidate, or a whole run of some length that is not itself a name.
CANDIDATE = (
    rf"(?<!{RUN}){RUN}++(?:(?=[\\'\"\]]{{0,3}}+\s*+[:=])(?<={NAME}){ASSIGNS}{VALUE}"
    rf"|(?<={RUN}{{16}})(?:{PADDING}|(?!=)))"
)
#: Assigned values that say where a credential is, not what it is: an address, a variable, a place to fill in.
REFERENCE = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^@=]*|\$\{?\w+\}?|%\w+%|\{\{.*|<[^>]*>?"
    r"|[a-z_]{1,20}(?:\.[A-Za-z_]\w{0,40})+(?:[\[(].*)?)$"
)
SECRET = "[secret]"
#: Words that fill identifiers, file names and addresses but not credentials.
ORDINARY = (
    "and", "api", "app", "archive", "article", "assets", "backup", "blog", "build", "card", "client", "code", "com",
    "config", "content", "copy", "data", "date", "default", "dev", "doc", "docs", "download", "draft", "error",
    "example", "file", "files", "for", "from", "get", "group", "home", "html", "http", "https", "image", "img",
    "index", "item", "job", "lib", "line", "list", "local", "log", "mail", "main", "model", "name", "net", "new",
    "news", "number", "object", "old", "order", "org", "page", "part", "path", "photo", "post", "product", "public",
    "release", "report", "request", "sample", "section", "server", "service", "session", "shop", "site", "source",
    "src", "static", "status", "store", "system", "table", "task", "temp", "test", "text", "the", "time", "tmp",
    "type", "update", "user", "users", "value", "version", "video", "view", "web", "with", "www",
)
#: Labelled rows of each class that the forest is fitted on, at most.
FITTED_ROWS = 20_000
NEIGHBOURS = 256
NUMBERS = ("n_chars", "digits", "capitals", "changes", "distinct", "covered", "path")


def _without_name(span: Column) -> Column:
    """A match of ``CANDIDATE`` as its value alone, with the name it is assigned to as the last word before it.

    ``label`` is 1 for assigned values, 0 for others and for assigned references,
    and NULL for assigned ones that may as well be words of a sentence or names in
    a program.
    """

    def split(lead: Column) -> Column:
        value = F.substr(span["value"], F.char_length(lead) + 1)
        name = F.element_at(F.split(F.regexp_extract(F.lower(lead), f"^{RUN}+", 0), "[+/.]"), -1)
        literal = F.when(value.rlike(r"\s"), F.contains(lead, F.lit("="))).otherwise(
            value.rlike("[0-9]") | lead.rlike("[='\"`]$")
        )
        assigned = lead != ""
        before = F.when(assigned, F.concat(span["before"], F.array(name))).otherwise(span["before"])
        return F.struct(
            (span["start"] + F.char_length(lead)).alias("start"),
            span["end"].alias("end"),
            value.alias("value"),
            before.alias("before"),
            span["after"].alias("after"),
            F.when(~assigned | value.rlike(REFERENCE), 0).when(literal, 1).alias("label"),
        )

    return let(F.regexp_extract(span["value"], rf"^{RUN}++{ASSIGNS}(?=.)", 0), split)


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``start`` and ``end`` in code points, ``value``, and its features.

    ``text_hash`` tells apart texts of one id. NULL and empty texts have no
    candidates; those of repeated rows repeat.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    likely = text.rlike(rf"{RUN}{{16}}") | text.rlike(rf"{NAME}[\\'\"\]]{{0,3}}+\s*+[:=]")
    spans = F.transform(F.when(likely, find_spans(text, CANDIDATE, n_before=3)).otherwise(no_spans()), _without_name)
    fits = lambda s: ~s["label"].eqNullSafe(0) | (s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    value = F.col("value")
    length = F.char_length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    words = F.filter(F.split(F.lower(value), "[^a-z]+"), lambda w: w.isin(*ORDINARY))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.filter(spans, fits)).alias("s"))
        .select("doc_id", "text_hash", "s.*")
        .select(
            "doc_id",
            "text_hash",
            "start",
            "end",
            "value",
            "label",
            F.concat("before", F.array("after")).alias("near"),
            length.cast("double").alias("n_chars"),
            share("[0-9]").alias("digits"),
            share("[A-Z]").alias("capitals"),
            share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]").alias("changes"),
            (F.size(F.array_distinct(F.split(value, ""))) / length).alias("distinct"),
            (F.char_length(F.array_join(words, "")) / length).alias("covered"),
            (value.rlike("[./].*[./]") | F.element_at(F.concat(F.array(F.lit("")), "before"), -1).rlike("[/\\\\]$"))
            .cast("double")
            .alias("path"),
        )
    )


def label_by_assignment(candidates: DataFrame) -> DataFrame:
    """Labelled findings for corpora that nobody has reviewed: what texts assign to a credential's name is one."""
    return candidates.withColumn("is_secret", F.col("label"))


def fit_forest(findings: DataFrame, rows: int = FITTED_ROWS, seed: int = 7) -> PipelineModel | None:
    """Fit the forest on labelled findings (candidates with ``is_secret`` 0 or 1; NULL labels are left out).

    It sees at most about ``rows`` findings of each class, chosen by a hash of
    their place. Without findings of both classes there is nothing to learn,
    and the result is None.
    """
    labelled = findings.filter(F.col("is_secret").isin(0, 1))
    counts = {r[0]: r[1] for r in labelled.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("is_secret") == 1, min(1.0, rows / counts[1])).otherwise(min(1.0, rows / counts[0]))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1_000_000)) < share * 1_000_000)
    return Pipeline(
        stages=[
            HashingTF(inputCol="near", outputCol="words", numFeatures=NEIGHBOURS, binary=True),
            VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
            RandomForestClassifier(labelCol="is_secret", numTrees=20, maxDepth=6, maxBins=16, seed=seed),
        ]
    ).fit(chosen)


def _judged(docs: DataFrame, findings: DataFrame | None) -> DataFrame:
    """All candidates with their ``probability`` and verdict; see ``scan``."""
    candidates = written(label_by_assignment(find_candidates(docs)), "candidates")
    model = fit_forest(candidates if findings is None else findings)
    columns = ["doc_id", "text_hash", "start", "end", "value"]
    if model is None:
        probability = F.coalesce(F.col("label").cast("double"), F.lit(0.5))
        return candidates.select(*columns, probability.alias("probability"), F.col("label").eqNullSafe(1).alias("is_secret"))
    scored = model.transform(candidates.drop("is_secret")).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(*columns, "probability", (F.col("probability") > 0.5).alias("is_secret"))


def scan(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Every candidate in ``docs`` with its ``probability`` and whether it ``is_secret``.

    Without labelled ``findings`` the forest learns from assignments in the
    documents themselves. The forest has the last word either way, so an assigned
    value can be a false alarm. If the labels hold only one class, candidates keep
    them, as probability 0 or 1, or 0.5 where they have none.
    """
    return _judged(docs, findings).drop("text_hash")


def _cleaned(text: Column, secrets: Column) -> Column:
    """``text`` with a mark at each place in ``secrets``, and where their values stand again.

    Only values with a letter and a digit are looked for again, short ones as
    whole words: others may be ordinary words or numbers elsewhere.
    """
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")
    # Longer values first, as one may hold another.
    values = F.array_sort(
        F.array_distinct(F.filter(F.transform(secrets, lambda s: s["value"]), mixed)),
        lambda a, b: F.char_length(b) - F.char_length(a),
    )
    quoted = lambda v: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))

    def clean(part: Column, values: Column) -> Column:
        again = lambda t, v: F.when(F.char_length(v) >= 16, F.replace(t, v, F.lit(SECRET))).otherwise(
            F.regexp_replace(t, quoted(v), F.lit(SECRET))
        )
        return F.aggregate(values, part, again)

    def masked(places: Column, values: Column) -> Column:
        between = lambda start, end: clean(F.substr(text, (start + 1).cast("int"), (end - start).cast("int")), values)
        end = lambda i: F.coalesce(F.get(places, i - 1)["end"], F.lit(0).cast("bigint"))
        parts = F.transform(places, lambda s, i: between(end(i), s["start"]))
        rest = between(end(F.size(places)), F.char_length(text).cast("bigint"))
        return F.array_join(F.concat(parts, F.array(rest)), SECRET)

    return let(F.array_sort(secrets), lambda places: let(values, lambda v: masked(places, v)))


def redact(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``[secret]`` in place of every credential found in them; all rows stay."""
    secrets = (
        _judged(docs, findings)
        .filter("is_secret")
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
        .agg(F.collect_set(F.struct("start", "end", "value")).alias("_secrets"))
    )
    same = docs["doc_id"].eqNullSafe(secrets["_doc_id"]) & (F.xxhash64(docs["text"]) == secrets["_text_hash"])
    clean = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(_cleaned(F.col("text"), F.col("_secrets")))
    return docs.join(secrets, same, "left").withColumn("text", clean).select(docs.columns)


def secrets_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates in all documents, by place, with the forest's verdict; values themselves are left out."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return scan(docs).drop("value")
