"""The five definitions of a missing cell, and exact parsing of numeric text.

Each rule is a boolean Column built from the column's type, so it never casts
text to a number (which raises under ANSI mode) and never calls ``isnan`` on a
type that has no NaN.

========  =====  =========  ====  =====  ==========  ===========
rule      NULL   float NaN  ''    ' '    2+ spaces   text 'nan'
========  =====  =========  ====  =====  ==========  ===========
null      yes    no         no    no     no          no
space     yes    no         no    yes    no          no
blank     yes    yes        yes   yes    yes         yes
numeric   yes    yes        no    yes    no          yes
string    yes    yes        yes   no     no          yes
========  =====  =========  ====  =====  ==========  ===========

Only the space character counts as space: trimming removes ``' '`` and nothing
else, so a tab or a non-breaking space makes a cell present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.functions.columns import col, is_float, is_text

RULES = ("null", "space", "blank", "numeric", "string")

# A finite decimal number: optional sign, digits, optional point and fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing space characters only."""
    return F.trim(c, F.lit(" "))


def is_nan_text(c: Column) -> Column:
    """Text that reads 'nan' in any case once surrounding spaces are removed."""
    return F.lower(trim_spaces(c)) == F.lit("nan")


def missing(c: Column | str, dtype: T.DataType, rule: str) -> Column:
    """Boolean Column: is this cell missing under ``rule`` for a column of ``dtype``."""
    if isinstance(c, str):
        c = col(c)
    if rule not in RULES:
        raise ValueError(f"unknown missing-value rule {rule!r}; expected one of {RULES}")
    null = c.isNull()
    if rule == "null":
        return null
    if is_text(dtype):
        if rule == "space":
            return null | (c == F.lit(" "))
        if rule == "blank":
            return null | (trim_spaces(c) == F.lit("")) | is_nan_text(c)
        if rule == "numeric":
            return null | (c == F.lit(" ")) | is_nan_text(c)
        return null | (c == F.lit("")) | is_nan_text(c)
    if is_float(dtype) and rule in ("blank", "numeric", "string"):
        return null | F.isnan(c)
    return null


def present(c: Column | str, dtype: T.DataType) -> Column:
    """A numeric cell that is neither NULL nor NaN."""
    if isinstance(c, str):
        c = col(c)
    if is_float(dtype):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def is_decimal_text(c: Column) -> Column:
    """Text that, trimmed of spaces, reads as a finite decimal number."""
    return F.coalesce(trim_spaces(c).rlike(DECIMAL_TEXT), F.lit(False))


def parse_int_text(c: Column | str) -> Column:
    """Decimal text truncated toward zero as int; anything else (or out of range) is NULL.

    The integer part is taken textually, so '2010.9' gives 2010 and '-0.5' gives 0
    with no rounding through floating point.
    """
    if isinstance(c, str):
        c = col(c)
    t = trim_spaces(c)
    whole = F.regexp_replace(F.regexp_extract(t, r"^[+-]?[0-9]+", 0), r"^\+", "")
    return F.when(is_decimal_text(c), whole.try_cast("int")).cast("int")
