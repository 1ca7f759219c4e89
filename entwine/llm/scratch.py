"""Intermediate tables on the shared folder, so that a lost executor costs only its own tasks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from entwine.storage import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of one step, under the session's shared folder."""
    return f"{shared_dir(spark)}/entwine/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet and read back: later readers do not repeat the work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
