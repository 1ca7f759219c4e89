"""Text cleanup and tokenisation as built-in column expressions (JVM-side, codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that is not an ASCII letter or ASCII whitespace (space, tab, line
# feed, vertical tab, form feed, carriage return) is deleted.
NON_LETTERS = r"[^a-zA-Z \t\n\x0B\f\r]"
# A token is a maximal run of two or more letters.
TOKEN = r"[a-zA-Z]{2,}"


def clean_text(c: Column, pattern: str = NON_LETTERS) -> Column:
    """Lower-case, then delete every character matching ``pattern``; NULL becomes ''."""
    return F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), pattern, "")


def tokenize(c: Column) -> Column:
    """Array of the tokens of cleaned text, in order, repeats kept."""
    return F.regexp_extract_all(c, F.lit(TOKEN), 0)
