"""Corpus operators on small rows made up for the test, against plain Python and the tokenizers library."""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from entwine.llm import (
    host_quality,
    language,
    mixing,
    personal_data,
    secret_scan,
    sharding,
    shingle_join,
    token_files,
    vector_join,
    word_bpe,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ROWS = "doc_id bigint, text string, lang string, source string, n_tokens string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, near copies of one text, and a very long one. All are invented."""
    rnd = random.Random(1)
    base = [f"w{rnd.randrange(900)}" for _ in range(300)]
    near = [" ".join(w if rnd.random() > 0.01 else f"x{rnd.randrange(10**6)}" for w in base) for _ in range(40)]
    odd = [None, "", " \n\t ", "a", "A", "a b", "a  B", "don't <|endoftext|> stop", "é　 ΑΣ \x1c-\x1cb", "same line\n" * 30]
    return [*odd, *near, near[0], near[0].upper(), "long words " * 20_000, "mail a.b@c.org%x@y.net 1.2.3.4.5 +1 (301) 555-5351"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Has a column whose name clashes with an operator's own."""
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ROWS).repartition(3)


def test_token_files_hold_what_the_library_encodes(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "orc"), path)
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    start = 0
    for row, e in zip(token_files.token_spans(spark, str(tmp_path / "orc")).orderBy("doc_id").collect(), encoded, strict=True):
        ids = [*e.ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)


def test_word_bpe_agrees_with_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = word_bpe.decode(word_bpe.encode(docs.select("doc_id", "text"), path), path).orderBy("doc_id").collect()
    for row, e in zip(found, tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False), strict=True):
        assert row.ids == e.ids
        assert row.decoded == tokenizer.decode(e.ids, skip_special_tokens=False)


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == len(texts)
    shard_of = {}
    for r in rows:
        assert shard_of.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_largest_units_go_to_the_least_loaded_shard():
    assert sharding.schedule({1: 7, 2: 6, 3: 5, 4: 4}, 2) == {1: 0, 2: 1, 3: 1, 4: 0}


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    total = sum(len(WORDS.findall(t or "")) for t in texts)
    targets = {(r.source_size, r.target) for r in rows}
    assert abs(sum(t for _, t in targets) - total) < 1e-6 * total
    for size, target in targets:
        taken = sum(r.taken for r in rows if r.source_size == size)
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= 1
    assert all(r.taken <= 3 * r["size"] for r in rows)
    by_id = lambda found: sorted(found, key=lambda r: r.doc_id)
    assert by_id(rows) == by_id(mixing.mix_sources(docs).collect())


@pytest.mark.parametrize(("similar", "width"), [(90, 3), (80, 5)])
def test_shingle_join_finds_all_links(docs, texts, similar, width):
    def shingles(t):
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similar * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_similar(docs, similar, width).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_copies_are_merged_before_regions_are_gathered(spark):
    places = spark.createDataFrame([(1, 7)] * 50 + [(2, 7), (3, 8), (3, 8)], "set_id bigint, leaf bigint")
    shared = shingle_join._shared_places(places)
    assert sorted(map(tuple, shared.collect())) == [(7, 1), (7, 2)]
    plan = shared._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Window") :]


def test_vectors_link_by_cosine_within_their_label(spark):
    rnd = random.Random(2)
    center = [rnd.gauss(0, 1) for _ in range(32)]
    rows = [(i, [x + rnd.gauss(0, 0.1) for x in center], "ab"[i % 2]) for i in range(60)]
    rows += [(60, None, "a"), (61, [0.0] * 32, "a"), (62, [float("nan")] * 32, "a"), (63, center, None), (64, [], "a")]
    unit = {i: [x / sum(y * y for y in v) ** 0.5 for x in v] for i, v, _ in rows[:60]}
    links = lambda i: sum(j != i and (i - j) % 2 == 0 and sum(a * b for a, b in zip(unit[i], unit[j])) >= 0.98 for j in unit)
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>, label string")
    found = {r.vec_id: r for r in vector_join.link_vectors(vectors).collect()}
    assert {i: found[i].n_links for i in unit} == {i: links(i) for i in unit}
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(60, 65))


def test_language_of_held_out_texts(spark):
    rnd = random.Random(3)
    words = {"en": ["the", "thing", "with", "other"], "fr": ["une", "être", "quelle", "beau"]}
    rows = [(i, " ".join(rnd.choices(words[k], k=30)), k) for i, k in enumerate(["en", "fr"] * 40)]
    rows += [(1000, None, "en"), (1001, "12 %", "fr"), (1002, "", None)]
    found = language.identify(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert {r.lang_pred for r in found if r.doc_id >= 1000} == {"und"}
    assert all(r.lang_pred == ("en", "fr")[r.doc_id % 2] and 0 < r.score <= 1 for r in found if r.doc_id < 1000)
    assert any(r.held_out for r in found)


def test_repeated_words_and_lines(docs, texts):
    for r in host_quality.judge_documents(docs).collect():
        words = WORDS.findall(texts[r.doc_id] or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {x for i, x in enumerate(sorted(runs)[1:]) if x == sorted(runs)[i]} if len(runs) < 1000 else set(runs)
        assert r.n_repeat_words == len({i + j for i, x in enumerate(runs) if x in twice for j in range(3)})
        assert r.n_words == len(words) and not (r.base_failed and r.kept)


def test_personal_data_and_identifiers_after_good_cues(spark, docs, texts):
    last = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}[len(texts) - 1]
    assert (last.n_email, last.n_ip, last.n_phone, last.n_card) == (2, 1, 1, 0)
    # Invented numbers: phone numbers teach the cue, and one identifier of no known format follows it.
    rows = [(i, f"please call me: +1 301 555 {1000 + i} now") for i in range(40)] + [(99, "please call me: 12345678 now")]
    found = personal_data.personal_data_report(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert found.filter("doc_id = 99").first().spans == "id:16:24"


def test_identifiers_with_letters_after_cues_that_mostly_introduce_new_ones(spark):
    # Invented numbers: a few phone numbers teach the cue, and more identifiers of no known format follow it.
    new = [f"AB{i}C{7 * i}" for i in range(40)] + ["DE89 3704 0044 0532 0130 00", "12345678Z", "X-77/4"]
    rows = [(i, f"my contact id: +1 301 555 {1000 + i} now") for i in range(12)]
    rows += [(100 + i, f"see 2 my contact id: {x} now") for i, x in enumerate(new)]
    # Known identifiers stand after these words too, but ordinary words mostly do.
    rows += [(200 + i, f"part of the +1 301 555 {2000 + i} and of the w{chr(97 + i)} now") for i in range(12)]
    rows += [(300, "one of the 15 now")]
    found = personal_data.personal_data_report(spark.createDataFrame(rows, "doc_id bigint, text string"))
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert [spans[100 + i] for i in range(len(new))] == [f"id:21:{21 + len(x)}" for x in new]
    assert spans[300] == ""


def test_secrets_are_replaced_and_other_strings_stay(spark):
    rnd = random.Random(4)
    # Invented credentials and file names.
    key = lambda: "".join(rnd.choices("0123456789abcdef", k=40))
    rows = [(i, f'set token = "{key()}" here') for i in range(30)]
    rows += [(100 + i, f"see /home/user/files/report-{i}-2020.html there") for i in range(30)] + [(200, None), (201, "")]
    clean = secret_scan.redact(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {r.doc_id: r.text for r in clean.collect()}
    assert all(found[i] == f'set token = "{secret_scan.SECRET}" here' for i in range(30))
    assert all(found[i] == t for i, t in rows if i >= 100)


def test_assigned_credentials_of_any_form_are_replaced(spark):
    # Invented credentials; "{}" is where each one stands.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    lines = [
        ("export API_KEY={}", key),
        ("see https://example.com/get?api_key={}&user=bob ok", key),
        ('password = "{}" and again {}.', "Tr0ub4dor3"),
        ("DB_PASSWORD={}; next", "p!ss#w0rd,x&z"),
        ("pwd={} and a cat", "a"),
        ('long_session_token_name_1="{}"', key),
    ]
    rows = [(i or None, line.replace("{}", value)) for i, (line, value) in enumerate(lines)]
    clean = secret_scan.redact(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {r.doc_id: r.text for r in clean.collect()}
    assert found == {i or None: line.replace("{}", secret_scan.SECRET) for i, (line, _) in enumerate(lines)}


def test_empty_tables(spark, docs, tmp_path):
    none = docs.filter(F.lit(False))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(none, str(tmp_path / "orc"), path)
    results = [
        token_files.token_spans(spark, str(tmp_path / "orc")),
        sharding.shard_documents(none),
        mixing.mix_sources(none),
        shingle_join.join_similar(none),
        language.identify(none),
        host_quality.judge_documents(none),
        personal_data.personal_data_report(none),
        secret_scan.scan(none),
        vector_join.link_vectors(spark.createDataFrame([], "vec_id bigint, vector array<double>, label string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
