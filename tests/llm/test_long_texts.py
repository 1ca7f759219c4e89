"""Span search and masking on long texts, where work per match must not grow with the matches before it."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F

from entwine.llm import language, secret_scan
from entwine.llm.pieces import small_runs
from entwine.llm.spans import BLOCK, find_spans

PATTERN = "[0-9]+[a-zé]*"


def expected(text: str, n_before: int) -> list[tuple]:
    matches = [*re.finditer(PATTERN, text), None]
    return [
        (m.start(), m.end(), m.group(), text[: m.start()].lower().split()[-n_before:], (text[m.end() : n.start() if n else None].lower().split() or [""])[0])
        for m, n in zip(matches, matches[1:])
    ]


def test_spans_of_long_and_short_texts_equal_those_of_a_plain_search(spark):
    texts = ["", "none", "1", "a 1é b"] + [" ".join(f"W{i % 7} ü {i}éx" for i in range(n)) for n in (BLOCK // 2, BLOCK, 5_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    found = rows.select("i", find_spans(F.col("t"), PATTERN, over_matches=True).alias("s")).collect()
    for r in found:
        assert [tuple(s) for s in r.s] == expected(texts[r.i], 2)


def test_many_credentials_of_one_text_are_all_masked(spark):
    # Invented credentials.
    lines = [f'api_key = "k{i:04d}Zq{i * 7919 % 10007:05d}"' for i in range(600)]
    text = secret_scan.redact(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first().text
    assert text == "\n".join([f'api_key = "{secret_scan.SECRET}"'] * 600)


def test_letter_sequences_are_counted_a_bounded_share_of_a_batch_at_a_time(spark, monkeypatch):
    """Sequences take many times the room of their texts; profiles do not depend on how many are counted together."""
    docs = spark.createDataFrame([("en", f"some invented words {i} " * 40) for i in range(30)], "lang string, text string")
    batch = pa.RecordBatch.from_pydict({"text": [r.text for r in docs.collect()]})
    assert max(sum(map(len, part.column("text").to_pylist())) for part in small_runs(batch, "text", 2_000)) <= 3_000
    together = language.learn_profiles(docs)
    monkeypatch.setattr(language, "COUNTED", 500)
    assert language.learn_profiles(docs) == together
