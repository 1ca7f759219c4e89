"""Imputation of missing cells: maximum, mean, row count, constant, text and derived fills.

Fill values are statistics of whole columns. All statistics a job needs are
computed in one aggregation and come back as one small row (bounded by the
number of columns, not the data); the fills are then plain ``CASE WHEN``
projections that run inside whole-stage codegen, with no join and no shuffle.
Statistics are taken over present values only, so one NaN cannot spread.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.functions.columns import col, is_float, is_numeric, is_text
from entwine.functions.missing import missing, parse_int_text, present


def column_stats(df: DataFrame, exprs: dict[str, Column]) -> dict:
    """Evaluate named aggregate expressions in one pass; returns a dict of Python values."""
    if not exprs:
        return {}
    names = list(exprs)
    row = df.agg(*[exprs[n].alias(f"_s{i}") for i, n in enumerate(names)]).first()
    return {n: row[f"_s{i}"] for i, n in enumerate(names)}


def cast_int_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn number text such as '2001.0' or ' 2010.9' into int, truncating; junk becomes NULL."""
    return df.withColumns({c: parse_int_text(col(c)) for c in columns})


def _fill(df: DataFrame, c: str, rule: str, value: Column) -> DataFrame:
    dtype = df.schema[c].dataType
    return df.withColumn(c, F.when(missing(col(c), dtype, rule), value).otherwise(col(c)))


def _typed_lit(value, dtype: T.DataType) -> Column:
    """A literal in the column's own type; a fraction put in an int column is truncated."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.lit(int(value)).cast(dtype)
    return F.lit(value).cast(dtype)


def impute_max(df: DataFrame, columns: list[str], rule: str = "numeric") -> DataFrame:
    """Fill missing numeric cells with the column maximum over present values.

    A column with no present value is left alone.
    """
    stats = column_stats(
        df, {c: F.max(F.when(present(c, df.schema[c].dataType), col(c))) for c in columns}
    )
    for c in columns:
        if stats[c] is not None:
            df = _fill(df, c, rule, _typed_lit(stats[c], df.schema[c].dataType))
    return df


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill NULL and NaN with the mean of present values; filled columns become double."""
    stats = column_stats(
        df, {c: F.avg(F.when(present(c, df.schema[c].dataType), col(c).cast("double"))) for c in columns}
    )
    for c in columns:
        dtype = df.schema[c].dataType
        filled = F.when(present(col(c), dtype), col(c).cast("double")).otherwise(
            F.lit(stats[c]).cast("double")
        )
        df = df.withColumn(c, filled)
    return df


def impute_row_count(df: DataFrame, columns: list[str], rule: str = "numeric") -> DataFrame:
    """Fill missing numeric cells with the table's total row count."""
    n = column_stats(df, {"n": F.count(F.lit(1))})["n"]
    for c in columns:
        df = _fill(df, c, rule, _typed_lit(n, df.schema[c].dataType))
    return df


def impute_constant(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Fill NULL and NaN with a fixed number cast to the column type (2.7 gives 2 in an int column)."""
    for c, v in values.items():
        dtype = df.schema[c].dataType
        if not is_numeric(dtype):
            raise TypeError(f"constant fill needs a numeric column, {c!r} is {dtype.simpleString()}")
        df = _fill(df, c, "numeric" if is_float(dtype) else "null", _typed_lit(v, dtype))
    return df


def impute_string(df: DataFrame, columns: list[str], fill: str = "Unknown", rule: str = "string") -> DataFrame:
    """Replace missing text with a placeholder.

    The default ``string`` rule catches NULL, '' and 'nan' but keeps cells of
    spaces; ``rule="blank"`` replaces those too.
    """
    for c in columns:
        if not is_text(df.schema[c].dataType):
            raise TypeError(f"text fill needs a string column, {c!r} is {df.schema[c].dataType.simpleString()}")
        df = _fill(df, c, rule, F.lit(fill))
    return df


def impute_elapsed_years(
    df: DataFrame, target: str, start: str, as_of_year: int = 2025, rule: str = "numeric"
) -> DataFrame:
    """Fill a missing duration with ``as_of_year - start``; stays NULL when ``start`` is NULL."""
    value = (F.lit(as_of_year) - col(start)).cast(df.schema[target].dataType)
    return _fill(df, target, rule, value)


@dataclass
class Imputed:
    """A cleaned table and, per filled column, the single value written (None if it varies)."""

    df: DataFrame
    fill_values: dict[str, object] = field(default_factory=dict)
    rules: dict[str, str] = field(default_factory=dict)


PRE_PREFIX = "_pre_"


def replace_missing(
    df: DataFrame,
    columns: list[str],
    numeric_fill: str | float = "max",
    string_fill: str = "Unknown",
    derived: dict[str, str] | None = None,
    as_of_year: int = 2025,
    keep_pre: bool = False,
) -> Imputed:
    """Fill the listed columns in order.

    A column named in ``derived`` (target -> start column) gets ``as_of_year -
    start``, using ``start`` as already filled if it came earlier in the list;
    other numeric columns get the column maximum (``numeric_fill="max"``) or a
    constant; text columns get ``string_fill`` under the ``string`` rule. All
    maxima come from one aggregation. With ``keep_pre`` the cells as they were
    before filling are kept in ``_pre_<column>`` for fill reports.
    """
    derived = derived or {}
    if not (numeric_fill == "max" or isinstance(numeric_fill, (int, float))):
        raise ValueError(f"numeric_fill must be 'max' or a number, got {numeric_fill!r}")
    for c in columns:
        dtype = df.schema[c].dataType
        if c not in derived and not (is_numeric(dtype) or is_text(dtype)):
            raise TypeError(f"cannot fill {c!r} of type {dtype.simpleString()}")
    if keep_pre:
        df = df.withColumns({f"{PRE_PREFIX}{c}": col(c) for c in columns})
    max_cols = [
        c for c in columns if c not in derived and is_numeric(df.schema[c].dataType) and numeric_fill == "max"
    ]
    maxima = column_stats(
        df, {c: F.max(F.when(present(c, df.schema[c].dataType), col(c))) for c in max_cols}
    )
    fills: dict[str, object] = {}
    rules: dict[str, str] = {}
    for c in columns:
        dtype = df.schema[c].dataType
        if c in derived:
            df = impute_elapsed_years(df, c, derived[c], as_of_year)
            fills[c], rules[c] = None, "numeric"
        elif is_numeric(dtype):
            value = maxima[c] if numeric_fill == "max" else numeric_fill
            rules[c] = "numeric"
            if value is not None:
                df = _fill(df, c, "numeric", _typed_lit(value, dtype))
                fills[c] = value
            else:
                fills[c] = None
        else:
            df = impute_string(df, [c], string_fill)
            fills[c], rules[c] = string_fill, "string"
    return Imputed(df, fills, rules)


def fill_report(imputed: Imputed, table_name: str, pre_types: dict[str, T.DataType]) -> DataFrame:
    """``(table_name, column_name, n_filled, fill_value)`` for a ``keep_pre`` imputation.

    A cell counts as filled when it was missing under its fill rule before and
    holds a value after.
    """
    df = imputed.df
    names = list(imputed.rules)
    agg_row = df.agg(
        *[
            F.count_if(
                missing(col(f"{PRE_PREFIX}{c}"), pre_types[c], imputed.rules[c]) & col(c).isNotNull()
            ).alias(f"_f{i}")
            for i, c in enumerate(names)
        ]
    )

    def text(v):
        if v is None:
            return None
        if isinstance(v, float) and v.is_integer():
            return str(int(v))
        return str(v)

    return agg_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col(f"_f{i}").cast("bigint").alias("n_filled"),
                        F.lit(text(imputed.fill_values.get(c))).cast("string").alias("fill_value"),
                    )
                    for i, c in enumerate(names)
                ]
            )
        )
    )
