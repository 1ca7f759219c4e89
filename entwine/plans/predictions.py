"""Predictions learned from the career survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators.crossfit import cross_fitted
from entwine.sources.tables import read_table

ANSWER = "likely_to_change"


def predict_career_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each survey profile is to change career, by a model that has not seen its answer."""
    survey = read_table(spark, data_dir, "career_profiles")
    features = [c for c in survey.columns if c not in ("profile_id", ANSWER)]
    scored = cross_fitted(survey, "profile_id", ANSWER, features)
    return scored.select("profile_id", ANSWER, "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))
