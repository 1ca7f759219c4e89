"""CSV exchange jobs for the company list: text round trips and type discovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.columns import col
from entwine.plans.cleaning import run_clean_companies, run_clean_faculty
from entwine.sources.csv import read_csv, read_export, write_csv, write_export
from entwine.sources.tables import read_table
from entwine.storage import job_dir


def csv_read_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company list as comma-separated text and read it back with every column as text."""
    path = f"{job_dir(spark, 'companies_csv', data_dir)}/companies"
    write_csv(read_table(spark, data_dir, "companies"), path, mode="overwrite")
    return read_csv(spark, path)


def csv_semicolon_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange company ids, names and descriptions through ';'-separated text."""
    path = f"{job_dir(spark, 'company_texts_csv', data_dir)}/texts"
    write_csv(read_table(spark, data_dir, "companies").select("company_id", "name", "description"), path, sep=";", mode="overwrite")
    return read_csv(spark, path, sep=";", schema="company_id bigint, name string, description string")


def guess_types(text: DataFrame) -> DataFrame:
    """The narrowest type that holds all cells of each text column: int, bigint, double or string.

    One pass over the table. Empty cells do not count, and a column without
    others is a string; ``NaN`` is a double.
    """

    def fits(c: str) -> list[Column]:
        cell = F.when(col(c) != "", col(c))
        whole = cell.rlike(r"^[+-]?[0-9]+\z")
        number = cell.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z") | (cell == "NaN")
        return [
            F.bool_and(F.when(cell.isNotNull(), whole & cell.try_cast("int").isNotNull())),
            F.bool_and(F.when(cell.isNotNull(), whole & cell.try_cast("bigint").isNotNull())),
            F.bool_and(number),
        ]

    names = text.columns
    checks = [x.alias(f"_{i}_{j}") for i, c in enumerate(names) for j, x in enumerate(fits(c))]
    found = text.agg(*checks).first()
    kinds = ("int", "bigint", "double")
    guess = lambda i: next((kind for j, kind in enumerate(kinds) if found[f"_{i}_{j}"]), "string")
    rows = [(i + 1, c, guess(i)) for i, c in enumerate(names)]
    return text.sparkSession.createDataFrame(rows, "position int, column_name string, inferred_type string")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column types found when reading the company list back from comma-separated text."""
    path = f"{job_dir(spark, 'companies_csv_types', data_dir)}/companies"
    write_csv(read_table(spark, data_dir, "companies"), path, mode="overwrite")
    return guess_types(read_csv(spark, path))


def clean_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both lists from comma-separated exports in which missing cells are marked; returns the cleaned feed.

    Each export is parsed once and kept as a table, which profiling and cleaning then read.
    """
    folder = job_dir(spark, "csv_exports", data_dir)
    raw = {}
    for name in ("companies", "faculty"):
        table = read_table(spark, data_dir, name)
        write_export(table, f"{folder}/{name}_csv")
        read_export(spark, f"{folder}/{name}_csv", table.schema).write.mode("overwrite").parquet(f"{folder}/{name}_read")
        raw[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}_read")
    run_clean_companies(spark, data_dir, f"{folder}/companies", raw["companies"])
    return run_clean_faculty(spark, data_dir, f"{folder}/faculty", raw["faculty"]).cleaned
