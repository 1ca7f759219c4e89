"""Matches of a pattern in whole texts, with their places and neighbouring words, as SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a regular expression class body.
BLANK = r"\x20\x09-\x0D"
SPAN = "start:bigint,end:bigint,value:string,before:array<string>,after:string"
#: Characters next to a match in which its neighbouring words are looked for.
NEAR = 80
#: Matches that are folded together; at least ``NEAR``.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _span_type() -> str:
    return "array<struct<" + SPAN + ">>"


def no_spans() -> Column:
    return F.array().cast(_span_type())


def find_spans(text: Column, pattern: str, n_before: int = 2, over_matches: bool = False) -> Column:
    """All leftmost, non-overlapping matches of a pattern that never matches an empty string.

    An array of structs: ``start`` and ``end`` (code points, end exclusive),
    ``value``, ``before`` (up to ``n_before`` words to its left, lower case, the
    nearest one last) and ``after`` (the word to its right). The words lie between
    it and the next match, or ``over_matches`` before it. Splitting at the matches
    gives the texts between them, whose lengths add up to the places.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    length = lambda s: F.char_length(s).cast("bigint")
    words = lambda s: F.regexp_extract_all(F.lower(s), F.lit(f"[^{BLANK}]+"), F.lit(0))

    def add(found: Column, x: Column) -> Column:
        start = found["at"] + length(x["gap"])
        left = F.right(F.concat(found["left"], x["gap"]), F.lit(NEAR))
        near = words(left)
        span = F.struct(
            start.alias("start"),
            (start + length(x["match"])).alias("end"),
            x["match"].alias("value"),
            let(near, lambda w: F.slice(w, F.greatest(F.lit(1), F.size(w) - (n_before - 1)), n_before)).alias("before"),
            F.coalesce(F.get(words(F.left(x["next"], F.lit(NEAR))), F.lit(0)), F.lit("")).alias("after"),
        )
        passed = F.right(F.concat(left, x["match"]), F.lit(NEAR)) if over_matches else F.lit("")
        return F.struct(
            (start + length(x["match"])).alias("at"), F.array_append(found["spans"], span).alias("spans"), passed.alias("left")
        )

    def in_blocks(parts: Column) -> Column:
        """Fold block by block: one growing array for all matches would be copied at each of them."""
        last = F.greatest(F.ceil(F.size(parts) / BLOCK).cast("int") - 1, F.lit(0))
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(parts, b * BLOCK + 1, BLOCK))
        zero = F.lit(0).cast("bigint")
        total = lambda sizes: F.aggregate(sizes, zero, lambda a, n: a + n)
        sizes = F.transform(blocks, lambda block: total(F.transform(block, lambda x: length(x["gap"]) + length(x["match"]))))

        def passed(b: Column) -> Column:
            # Every match has a character, so this many of them fill the text that is looked at.
            near = F.slice(parts, F.greatest(b * BLOCK - NEAR, F.lit(0)) + 1, F.least(b * BLOCK, F.lit(NEAR)))
            return F.right(F.array_join(F.transform(near, lambda x: F.concat(x["gap"], x["match"])), ""), F.lit(NEAR))

        def spans(sizes: Column) -> Column:
            start = lambda b: F.struct(
                total(F.slice(sizes, 1, b)).alias("at"), no_spans().alias("spans"), (passed(b) if over_matches else F.lit("")).alias("left")
            )
            return F.flatten(F.transform(blocks, lambda block, b: F.aggregate(block, start(b), add)["spans"]))

        return let(sizes, spans)

    def search(gaps: Column) -> Column:
        parts = F.zip_with(
            F.zip_with(gaps, matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match"))),
            F.slice(gaps, 2, F.size(gaps)),
            lambda a, n: F.struct(a["gap"].alias("gap"), a["match"].alias("match"), n.alias("next")),
        )
        return let(F.filter(parts, lambda x: x["match"].isNotNull()), in_blocks)

    return let(between, search)
