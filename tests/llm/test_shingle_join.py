"""Groups of near copies: pairs stay as few as the texts."""

from __future__ import annotations

from itertools import combinations

from entwine.llm import shingle_join


def test_family_of_alike_texts_makes_few_pairs(spark, monkeypatch):
    """Texts that the bound cannot tell apart, though none is a near copy of another, are not paired off."""
    # Made up for the test: each text has 22 of 1,980 words of its own; the last two are near copies of the first.
    texts = [" ".join(f"own{i}x{w}" if w % 90 == 3 * i else f"word{w}" for w in range(1980)) for i in range(30)]
    texts += [texts[0] + " end", texts[0] + " other end"]
    sets = [{tuple(t.split()[i : i + 3]) for i in range(len(t.split()) - 2)} for t in texts]
    similar = {(a, b) for a, b in combinations(range(32), 2) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])}
    assert similar == {(0, 30), (0, 31), (30, 31)}

    pairs, written = [], shingle_join.written

    def counted(df, name):
        stored = written(df, name)
        if stored.columns == ["a", "b"]:
            pairs.append(stored.count())
        return stored

    monkeypatch.setattr(shingle_join, "written", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.join_similar(docs).collect()}
    assert found == {i: 0 if i >= 30 else i for i in range(32)}
    assert pairs and max(pairs) <= 4 * len(texts)


def test_large_group_is_compared_in_pieces(spark, monkeypatch):
    """Links are found between the pieces of a group as well as inside them."""
    monkeypatch.setattr(shingle_join, "ROOM", 2_000)
    # Made up for the test: a chain in which only neighbours are near copies.
    texts = [" ".join(f"word{w}" for w in range(3 * i, 3 * i + 100)) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in shingle_join.join_similar(docs).collect()} == {0}
