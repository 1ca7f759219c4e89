"""Column profiles: missing-cell counts, row counts and numeric statistics.

Every profile is a single aggregation over the table, however many columns or
rules it covers, and the wide result row is turned into long rows with
``inline`` on the one-row aggregate (no second scan, no driver round trip).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.functions.columns import col, is_float, is_int_like
from entwine.functions.missing import RULES, missing, present


def _long(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*rows)))


def missing_counts(df: DataFrame, rule: str, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, n_missing)`` for each column under one rule, in one pass."""
    columns = columns or df.columns
    aggs = [
        F.count_if(missing(col(c), df.schema[c].dataType, rule)).alias(f"_m{i}")
        for i, c in enumerate(columns)
    ]
    agg_row = df.agg(*aggs)
    return _long(
        agg_row,
        [
            F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("bigint").alias("n_missing"))
            for i, c in enumerate(columns)
        ],
    )


def missing_counts_wide(df: DataFrame, rule: str) -> DataFrame:
    """One row, one bigint count per column, named like the column."""
    return df.agg(
        *[
            F.count_if(missing(col(c), df.schema[c].dataType, rule)).cast("bigint").alias(c)
            for c in df.columns
        ]
    )


def missing_rule_matrix(df: DataFrame, table_name: str) -> DataFrame:
    """Counts under all five rules for every column: one aggregation for the table."""
    aggs = []
    for i, c in enumerate(df.columns):
        dtype = df.schema[c].dataType
        for rule in RULES:
            aggs.append(F.count_if(missing(col(c), dtype, rule)).alias(f"_{rule}{i}"))
    agg_row = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            *[F.col(f"_{rule}{i}").cast("bigint").alias(f"n_{rule}") for rule in RULES],
        )
        for i, c in enumerate(df.columns)
    ]
    return _long(agg_row, rows)


RAW_PREFIX = "_raw_"


def with_raw_copies(df: DataFrame) -> DataFrame:
    """Append a copy of every column, so a cleaned projection still carries the raw cells."""
    return df.select("*", *[col(c).alias(f"{RAW_PREFIX}{i}") for i, c in enumerate(df.columns)])


def audit_before_after(
    raw: DataFrame, cleaned_with_raw: DataFrame, before_rule: str = "space", after_rule: str = "blank"
) -> DataFrame:
    """``(column_name, n_before, n_after)``: raw cells under one rule, cleaned cells under another.

    ``cleaned_with_raw`` is the cleaning applied to ``with_raw_copies(raw)``: each
    row carries its cleaned columns and its raw copies, so both counts come
    from one aggregation over one scan.
    """
    aggs = []
    for i, c in enumerate(raw.columns):
        raw_type = raw.schema[c].dataType
        clean_type = cleaned_with_raw.schema[c].dataType
        aggs.append(F.count_if(missing(F.col(f"{RAW_PREFIX}{i}"), raw_type, before_rule)).alias(f"_nb{i}"))
        aggs.append(F.count_if(missing(col(c), clean_type, after_rule)).alias(f"_na{i}"))
    agg_row = cleaned_with_raw.agg(*aggs)
    return _long(
        agg_row,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_nb{i}").cast("bigint").alias("n_before"),
                F.col(f"_na{i}").cast("bigint").alias("n_after"),
            )
            for i, c in enumerate(raw.columns)
        ],
    )


def row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, n_rows, n_distinct_rows)``; NULL equals NULL and NaN equals NaN.

    One grouping on every column gives both numbers: the group sizes sum to the
    row count and the groups are the distinct rows. The grouping aggregates
    partially before its shuffle, so a group of copies, however large, reaches
    the reducer as one row per map task.
    """
    copies = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
    )


def numeric_stats(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """``(table_name, column_name, n_present, max_value, mean_value)`` over present values."""
    if columns is None:
        columns = [
            f.name for f in df.schema.fields if is_int_like(f.dataType) or is_float(f.dataType)
        ]
    aggs = []
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType
        v = F.when(present(col(c), dtype), col(c).cast("double"))
        aggs += [F.count(v).alias(f"_n{i}"), F.max(v).alias(f"_x{i}"), F.avg(v).alias(f"_m{i}")]
    agg_row = df.agg(*aggs)
    return _long(
        agg_row,
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("n_present"),
                F.col(f"_x{i}").alias("max_value"),
                F.col(f"_m{i}").alias("mean_value"),
            )
            for i, c in enumerate(columns)
        ],
    )
