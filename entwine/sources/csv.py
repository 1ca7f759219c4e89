"""Delimited text exchange: a writer and readers whose options survive a round trip.

The writer keeps leading and trailing spaces (Spark trims them by default),
quotes with ``"`` and doubles embedded quotes, and writes '' as an empty
cell so that NULL and '' both read back as NULL. Readers accept quoted
values spanning lines. Output is a folder of part files, written by the
executors in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.functions.columns import col, is_text

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "error") -> None:
    """Write ``df`` with a header line; ``mode="overwrite"`` replaces earlier output."""
    df.write.mode(mode).options(**WRITE_OPTIONS).option("sep", sep).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    infer: bool = False,
    schema: T.StructType | str | None = None,
    null_value: str = "",
) -> DataFrame:
    """Read delimited text with a header: as declared, with types guessed from values, or all text.

    Cells that equal ``null_value``, such as ``NA``, read as NULL; so do empty ones.
    """
    reader = spark.read.options(**READ_OPTIONS).option("sep", sep).option("nullValue", null_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true" if infer else "false").csv(path)


#: What an export writes in place of NULL.
MISSING = "NA"
# All cells are quoted, so any line break inside them survives; times are written in UTC to the microsecond.
EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": MISSING,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
#: A file whose cells may hold line breaks is read by one task, so files are kept small.
ROWS_PER_FILE = 500_000


def write_export(df: DataFrame, path: str) -> None:
    """Replace ``path`` by comma-separated files that keep every value of ``df``, with ``NA`` for NULL."""
    writer = df.write.mode("overwrite").options(**EXPORT_OPTIONS).option("quoteAll", "true").option("emptyValue", "")
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of an export. Cells that are empty or exactly ``NA`` are NULL, whatever they were before."""
    rows = spark.read.options(**EXPORT_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
    filled = {f.name: F.nullif(col(f.name), F.lit("")) for f in schema.fields if is_text(f.dataType)}
    return rows.withColumns(filled)
