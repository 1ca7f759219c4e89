"""Personal data in texts: fixed formats, and further identifiers found by the words around them.

E-mail and IP addresses, card and phone numbers are found by their formats.
They are the seeds of a search for identifiers of no known format: the words
before a seed form a lexical pattern, and patterns and the identifiers they
introduce form a graph. Every token with a digit may be an identifier. Scores
pass along the graph a few times: a pattern is good if known identifiers follow
it and ordinary words do not, and an identifier is as good as the patterns that
introduce it. What good patterns introduce counts as found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.scratch import written
from entwine.llm.spans import BLANK, find_spans, let, no_spans
from entwine.operators.joins import broadcast_if_small

#: Patterns by kind, in the order in which spans of one start are listed. A match starts at the start of its run of
#: characters or where the last match ended; saying so keeps long runs from being searched again at each character.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Tokens with a digit: groups of an account number, long numbers with blanks, and letters and digits joined by signs.
ID = (
    r"(?<![\p{L}\p{N}])(?<![\p{L}\p{N}][._/:-])(?:[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}(?![\p{L}\p{N}]))++(?:\x20[0-9]{1,3}(?![\p{L}\p{N}]))?+"
    r"|(?=[0-9](?:[\x20-]?[0-9]){6})[0-9](?:[\x20-]?[0-9])++(?![\p{L}\p{N}]|[._/:-][\p{L}\p{N}])"
    r"|(?:\p{L}++|[._/:-](?=\p{L}|\p{N}))*+\p{N}(?:[\p{L}\p{N}]++|[._/:-](?=[\p{L}\p{N}]))*+)"
)
KINDS = ("email", "ip", "card", "phone", "id")
#: Digits that a number has at least to be looked at as a card's.
CARD_DIGITS = 14
ROUNDS = 3
#: A pattern counts from so many different known identifiers on, and with this share of them among
#: what follows it. Identifiers that nothing is known about yet count neither way.
MIN_SEEDS = 10
MIN_SCORE = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right counts twice, less 9 if above 9; the sum must end in 0."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    weighed = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    )
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _low_parts(value: Column) -> Column:
    parts = F.split(value, r"\.")
    return F.forall(parts, lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3) & (p.cast("decimal(38,0)") <= 255))


def _spans(text: Column) -> dict[str, Column]:
    """Spans of each kind; ``id`` are all tokens with a digit. The quick tests before each search skip most texts."""
    found = lambda quick, pattern: F.when(quick, find_spans(text, pattern, over_matches=True)).otherwise(no_spans())
    numbers = found(text.rlike(r"[0-9](?:[\x20-]?[0-9]){%d}" % (CARD_DIGITS - 1)), CARD)
    length = lambda s: F.length(_digits(s["value"]))
    return {
        "email": found(F.contains(text, F.lit("@")), EMAIL),
        "ip": F.filter(found(text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), IP), lambda s: _low_parts(s["value"])),
        "phone": F.filter(found(F.contains(text, F.lit("+")), PHONE), lambda s: length(s).between(10, 15)),
        "card": F.filter(numbers, lambda s: length(s).between(CARD_DIGITS, 19) & _passes_luhn(s["value"])),
        "id": found(text.rlike(r"\p{N}"), ID),
    }


def find_formats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``spans`` of known formats and ``others``, further tokens with a digit.

    A span has ``start``, ``kind`` (its place in ``KINDS``), ``end``, the
    ``cue`` (two words before it) and a hash of its value. NULL texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), *[c.alias(k) for k, c in _spans(text).items()])

    def tagged(spans: Column, kind: str) -> Column:
        one = lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            s["end"].alias("end"),
            F.array_join(s["before"], " ").alias("cue"),
            F.xxhash64(s["value"]).alias("value"),
        )
        return F.transform(spans, one)

    base = F.concat(
        tagged(F.col("email"), "email"),
        tagged(F.col("ip"), "ip"),
        tagged(F.col("card"), "card"),
        tagged(F.col("phone"), "phone"),
    )
    return found.select(
        "doc_id", "row", F.sort_array(base).alias("spans"), tagged(F.col("id"), "id").alias("others")
    ).withColumn(
        "others",
        F.filter("others", lambda o: ~F.exists("spans", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))),
    )


def _ordinary_words(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """How many different words without a digit follow each of the ``cues``, as ``ordinary``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"[^{BLANK}]+"), F.lit(0))
    follows = lambda w: F.transform(
        w,
        lambda x, i: F.struct(
            F.concat_ws(" ", F.get(w, i - 1), x).alias("cue"), F.coalesce(F.get(w, i + 1), F.lit("0")).alias("next")
        ),
    )
    pairs = docs.select(F.explode(let(words, follows)).alias("p")).select("p.*").filter(~F.col("next").rlike(r"[\p{N}@]"))
    return pairs.join(broadcast_if_small(cues), "cue", "left_semi").groupBy("cue").agg(F.countDistinct("next").alias("ordinary"))


def score_patterns(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Good cues: those followed by known identifiers, or by ones that other good cues introduce, and by few words.

    ``links`` has one row per distinct ``cue`` and ``value``, with ``seed`` for
    identifiers of a known format and the number of ``ordinary`` words after the
    cue. Values without a score yet do not count. Each round sums over the rows of a cue or of
    a value, which Spark combines before it moves them.
    """
    scored = links.withColumn("value_score", F.when(F.col("seed"), 1.0))
    for _ in range(rounds):
        cues = scored.groupBy("cue").agg(
            (F.sum("value_score") / (F.count("value_score") + F.max("ordinary"))).alias("cue_score"),
            F.count_if(F.col("value_score") >= MIN_SCORE).alias("known"),
        )
        cues = written(cues.filter((F.col("cue_score") >= MIN_SCORE) & (F.col("known") >= MIN_SEEDS)), "cues")
        values = links.join(cues, "cue").groupBy("value").agg(F.max("cue_score").alias("best"))
        scored = written(
            links.join(values, "value", "left").select(
                "cue",
                "value",
                "seed",
                "ordinary",
                F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("value_score"),
            ),
            "scores",
        )
    return cues


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with all its spans of personal data.

    ``base`` holds those of known formats and ``spans`` these and the ones that
    good patterns introduce, each an array of structs sorted by ``start`` and
    kind. Extra columns are ignored, and an empty table gives no rows.
    """
    found = written(find_formats(docs), "formats")
    every = found.select(F.explode(F.concat("spans", "others")).alias("s")).select("s.*").filter("cue != ''")
    pairs = written(
        every.groupBy("cue", "value").agg(F.bool_or(F.col("kind") < KINDS.index("id")).alias("seed")), "pairs"
    )
    # Cues with fewer identifiers cannot become good ones.
    often = written(pairs.groupBy("cue").count().filter(F.col("count") >= MIN_SEEDS).select("cue"), "often")
    ordinary = often.join(_ordinary_words(docs, often), "cue", "left").na.fill(0, ["ordinary"])
    links = written(pairs.join(ordinary, "cue"), "links")
    cues = score_patterns(links).select("cue")
    new = (
        found.filter(F.size("others") > 0)
        .select("row", F.explode("others").alias("s"))
        .join(cues, F.col("s.cue") == cues["cue"], "left_semi")
        .groupBy("row")
        .agg(F.collect_set("s").alias("new"))
    )
    return found.join(new, "row", "left").select(
        "doc_id",
        F.col("spans").alias("base"),
        F.sort_array(F.concat("spans", F.coalesce("new", F.filter("spans", lambda s: F.lit(False))))).alias("spans"),
    )


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of each known kind, a digest of their spans, and all spans as text."""
    found = find_personal_data(docs)
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(k))).cast("bigint").alias(f"n_{k}")
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def personal_data_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_report(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
