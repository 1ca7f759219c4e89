"""Cleaning jobs for the company list and the researcher feed.

Each job reads its table with the declared schema, profiles the raw cells,
casts the year or head-count text to integers, fills missing cells, and writes
the cleaned table to the shared job folder. Rows are never dropped or merged:
repeated deliveries stay, so the audits count exactly what was delivered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.columns import col, numeric_columns
from entwine.operators.impute import (
    Imputed,
    cast_int_text,
    fill_report,
    impute_constant,
    impute_mean,
    impute_row_count,
    impute_string,
    replace_missing,
)
from entwine.operators.profile import (
    audit_before_after,
    missing_counts,
    missing_counts_wide,
    with_raw_copies,
)
from entwine.sources.tables import read_table
from entwine.storage import job_dir

COMPANY_FILLS = ["workers", "metro"]
FACULTY_TEXT_FILLS = ["department", "location", "expertise", "experience", "qualification", "honours_awards"]
FACULTY_YEARS = ["start_year", "years_experience"]
FACULTY_FILLS = FACULTY_TEXT_FILLS + FACULTY_YEARS
AS_OF_YEAR = 2025


def clean_companies_frame(raw: DataFrame, keep_pre: bool = False) -> Imputed:
    """Head counts to int and filled with the maximum; missing metros to 'Unknown'."""
    return replace_missing(cast_int_text(raw, ["workers"]), COMPANY_FILLS, keep_pre=keep_pre)


def clean_faculty_frame(
    raw: DataFrame, as_of_year: int = AS_OF_YEAR, keep_pre: bool = False, start_year: int | None = None
) -> Imputed:
    """Years to int; text to 'Unknown'; start year to its maximum; experience from the start year.

    Give ``start_year``, the maximum over all rows, to clean a part of them.
    """
    return replace_missing(
        cast_int_text(raw, FACULTY_YEARS),
        FACULTY_FILLS,
        numeric_fill="max" if start_year is None else start_year,
        derived={"years_experience": "start_year"},
        as_of_year=as_of_year,
        keep_pre=keep_pre,
    )


@dataclass
class CleaningRun:
    """What a cleaning job produces: the raw profile, the first blank row and the written table."""

    profile_before: DataFrame
    first_blank_row: DataFrame | None
    cleaned: DataFrame
    path: str


def first_row_where_equals(df: DataFrame, column: str, value: str, order_by: str) -> DataFrame:
    """The first row (by ``order_by``) whose ``column`` equals ``value``; empty if none.

    The filter is pushed into the scan and the limit runs as a per-partition
    top-1 followed by a merge of one row per partition.
    """
    return df.filter(col(column) == F.lit(value)).orderBy(col(order_by)).limit(1)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_clean_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw: DataFrame | None = None
) -> CleaningRun:
    """Profile and clean the company list, or ``raw`` in its place, such as one that was read from CSV."""
    raw = read_table(spark, data_dir, "companies") if raw is None else raw
    out_dir = out_dir or job_dir(spark, "clean_companies", data_dir)
    profile = _write(missing_counts(raw, "space"), f"{out_dir}/profile_before")
    blank = _write(first_row_where_equals(raw, "workers", " ", "rank"), f"{out_dir}/first_blank_row")
    cleaned = _write(clean_companies_frame(raw).df, f"{out_dir}/cleaned")
    return CleaningRun(profile, blank, cleaned, f"{out_dir}/cleaned")


def run_clean_faculty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw: DataFrame | None = None
) -> CleaningRun:
    """Profile and clean the researcher feed, or ``raw`` in its place, such as one that was read from CSV."""
    raw = read_table(spark, data_dir, "faculty") if raw is None else raw
    out_dir = out_dir or job_dir(spark, "clean_faculty", data_dir)
    profile = _write(missing_counts(raw, "space"), f"{out_dir}/profile_before")
    cleaned = _write(clean_faculty_frame(raw).df, f"{out_dir}/cleaned")
    return CleaningRun(profile, None, cleaned, f"{out_dir}/cleaned")


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company list with head counts parsed and filled and blank metros set to 'Unknown'."""
    return run_clean_companies(spark, data_dir).cleaned


def clean_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The researcher feed with year columns cast and missing text and years filled."""
    return run_clean_faculty(spark, data_dir).cleaned


def _audit(raw: DataFrame, clean) -> DataFrame:
    paired = with_raw_copies(raw)
    return audit_before_after(raw, clean(paired).df, before_rule="space", after_rule="blank")


def missing_audit_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per company column: raw under the space rule, cleaned under the blank rule."""
    return _audit(read_table(spark, data_dir, "companies"), clean_companies_frame)


def missing_audit_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per faculty column: raw under the space rule, cleaned under the blank rule."""
    return _audit(read_table(spark, data_dir, "faculty"), clean_faculty_frame)


def first_blank_workers_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-ranked raw company row whose head count is exactly one space."""
    return first_row_where_equals(read_table(spark, data_dir, "companies"), "workers", " ", "rank")


def preview_companies(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best-ranked raw company rows (a top-n, not a full sort)."""
    return read_table(spark, data_dir, "companies").orderBy("rank").limit(n)


def lookup_company_rank(spark: SparkSession, data_dir: str, rank: int = 4) -> DataFrame:
    """Cleaned company rows with a given rank; the filter reaches the Parquet scan."""
    return clean_companies_frame(read_table(spark, data_dir, "companies")).df.filter(F.col("rank") == rank)


def lookup_researchers(spark: SparkSession, data_dir: str, ids: tuple[int, ...] = (56586, 556358)) -> DataFrame:
    """Cleaned feed rows of the given researchers, every version and delivery."""
    cleaned = clean_faculty_frame(read_table(spark, data_dir, "faculty")).df
    return cleaned.filter(F.col("researcher_id").isin(list(ids)))


def blank_counts_wide_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank-rule missing counts of every raw faculty column, as one wide row."""
    return missing_counts_wide(read_table(spark, data_dir, "faculty"), "blank")


def impute_constant_companies(spark: SparkSession, data_dir: str, value: float = 0) -> DataFrame:
    """Founding year, revenue and growth with NULL and NaN replaced by a fixed number."""
    df = read_table(spark, data_dir, "companies").select("company_id", "rank", "founded", "revenue_musd", "growth_pct")
    return impute_constant(df, {"founded": value, "revenue_musd": value, "growth_pct": value})


def impute_row_count_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed head counts with missing ones set to the table's row count."""
    df = cast_int_text(read_table(spark, data_dir, "companies").select("company_id", "rank", "workers"), ["workers"])
    return impute_row_count(df, ["workers"])


def impute_metro_blank_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metros blank under the strict rule (spaces-only included) set to 'Unknown'."""
    df = read_table(spark, data_dir, "companies").select("company_id", "rank", "metro")
    return impute_string(df, ["metro"], "Unknown", rule="blank")


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filled column of both cleaning jobs: cells filled and the value written."""
    companies = read_table(spark, data_dir, "companies")
    cast_c = cast_int_text(companies, ["workers"])
    comp = replace_missing(cast_c, COMPANY_FILLS, keep_pre=True)
    faculty = read_table(spark, data_dir, "faculty")
    cast_f = cast_int_text(faculty, FACULTY_YEARS)
    fac = replace_missing(
        cast_f, FACULTY_FILLS, derived={"years_experience": "start_year"}, as_of_year=AS_OF_YEAR, keep_pre=True
    )
    return fill_report(comp, "companies", {c: cast_c.schema[c].dataType for c in COMPANY_FILLS}).unionByName(
        fill_report(fac, "faculty", {c: cast_f.schema[c].dataType for c in FACULTY_FILLS})
    )


CAREER_KEEP = ("profile_id", "likely_to_change")


def impute_mean_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric survey answers as doubles, NULL and NaN replaced by the column mean of present values."""
    career = read_table(spark, data_dir, "career_profiles")
    cols = numeric_columns(career, exclude=CAREER_KEEP)
    return impute_mean(career.select("profile_id", *cols), cols)
