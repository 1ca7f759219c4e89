"""Table-wide profiling jobs over the four input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators.approx import column_quantiles, distinct_profile
from entwine.operators.ordering import with_row_index
from entwine.operators.profile import missing_rule_matrix, numeric_stats
from entwine.operators.profile import row_counts as table_row_counts
from entwine.sources.tables import read_table

INPUT_TABLES = ("faculty", "companies", "enrollees", "career_profiles")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows of each input table."""
    return _union([table_row_counts(read_table(spark, data_dir, t), t) for t in INPUT_TABLES])


def missing_profile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells of every column of every table under each of the five rules."""
    return _union([missing_rule_matrix(read_table(spark, data_dir, t), t) for t in INPUT_TABLES])


def numeric_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present-value count, maximum and mean of every numeric column of companies and career profiles."""
    return _union([numeric_stats(read_table(spark, data_dir, t), t) for t in ("companies", "career_profiles")])


def index_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry labels numbered from 0 by descending frequency, ties by code point.

    The label counts aggregate partially, so a dominant label costs one row
    per task; the numbering runs on the (small) label table.
    """
    labels = (
        read_table(spark, data_dir, "companies")
        .filter(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    indexed = with_row_index(labels, [F.col("n_rows").desc(), F.col("industry").asc()], "industry_index")
    return indexed.select("industry", "n_rows", F.col("industry_index").cast("int"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every faculty and company column."""
    return _union([distinct_profile(read_table(spark, data_dir, t), t) for t in ("faculty", "companies")])


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of every numeric column of companies and career profiles."""
    return _union([column_quantiles(read_table(spark, data_dir, t), t) for t in ("companies", "career_profiles")])
