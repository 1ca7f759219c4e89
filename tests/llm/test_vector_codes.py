"""Vector codes against a search through whole codebooks in plain Python. All vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from entwine.llm import vector_codes

ROWS = "vec_id bigint, vector array<double>, label string, code string, steps string"
INF, NAN = float("inf"), float("nan")


def compress(rows) -> set[tuple]:
    cut = lambda v: [v[i * len(v) // 16 : (i + 1) * len(v) // 16] for i in range(16)]
    whole = [
        (i, cut([math.floor(256 * x) for x in v]), label)
        for i, v, label, *_ in sorted(rows, key=lambda r: r[0])
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    books = [[parts[j] for _, parts, _ in whole[:64]] for j in range(16)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(2):
        for j, book in enumerate(books):
            groups = defaultdict(list)
            for _, parts, _ in whole:
                groups[nearest(parts[j], book)[1]].append(parts[j])
            books[j] = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(book)]
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    found = [(i, label, [nearest(p, book) for p, book in zip(parts, books)]) for i, parts, label in whole]
    errors = Counter()
    for _, label, n in found:
        errors[label] += sum(d for d, _ in n)
    sha = hashlib.sha256(text.encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in n), sum(d for d, _ in n), errors[label], sha) for i, label, n in found}


@pytest.mark.parametrize(("n", "width"), [(400, 64), (30, 16), (150, 48)])
def test_codes_are_those_of_a_full_search(spark, n, width):
    rnd = random.Random(n)
    # Few different values give many ties; a third of the vectors are equal and share a label.
    vector = lambda i: [0.5] * width if i % 3 == 0 else [rnd.choice([-0.1, 0.0, 0.25, rnd.gauss(0, 1)]) for _ in range(width)]
    rows = [(i, vector(i), ("a", "b", None)[i % 3], "x", "y") for i in range(n)]
    bad = [None, [None] * width, [NAN] * width, [0.0] * (width - 1) + [INF], [-INF] + [0.0] * (width - 1)]
    rows += [(-i, v, "a", "x", "y") for i, v in enumerate(bad, 1)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, ROWS).repartition(4)).collect()
    assert len(found) == n
    assert {tuple(r) for r in found} == compress(rows)


def test_search_ends_early_but_never_misses():
    rnd = np.random.default_rng(1)
    for width in (1, 3, 8):
        entries, points = rnd.integers(-9, 9, (50, width)), rnd.integers(-12, 12, (3000, width))
        distances = np.square(points[:, None] - entries).sum(axis=2)
        index, best = vector_codes.nearest(points, entries)
        assert (index == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_odd_lengths_sizes_and_ids(spark):
    rows = [(None, [1e300, -1e300], "a", "", ""), (1, [], None, "", ""), (2, [0.5] * 20, None, "", ""), (2, [0.5] * 20, None, "", "")]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, ROWS)).collect()
    assert len(found) == 4 and all(r.error == 0 and len(r.code) == 32 for r in found)
    assert len({r.code for r in found if r.vec_id == 2}) == 1
    assert vector_codes.compress_vectors(spark.createDataFrame([], ROWS)).count() == 0
