"""Career change predictions: quality on all rows, and independence from a row's own answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from entwine.operators.crossfit import cross_fitted
from entwine.plans import predictions


def area_under_roc(rows) -> float:
    """Share of pairs of a 1 and a 0 in which the 1 has the higher probability; half for equal ones."""
    ones = [r.probability for r in rows if r.likely_to_change]
    zeros = [r.probability for r in rows if not r.likely_to_change]
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_every_profile_is_scored_well(spark, sf01):
    rows = predictions.predict_career_change(spark, sf01).collect()
    survey = spark.read.parquet(f"{sf01}/career_profiles.parquet")
    assert {(r.profile_id, r.likely_to_change) for r in rows} == {tuple(r) for r in survey.select("profile_id", "likely_to_change").collect()}
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability >= 0.5) for r in rows)
    assert area_under_roc(rows) >= 0.85


def test_own_answer_has_no_influence(spark, sf001):
    survey = spark.read.parquet(f"{sf001}/career_profiles.parquet")
    features = ["age", "job_satisfaction", "salary", "industry_growth"]
    changed = [r.profile_id for r in survey.select("profile_id").orderBy("profile_id").limit(3).collect()]
    score = lambda df: {r.profile_id: r.probability for r in cross_fitted(df, "profile_id", "likely_to_change", features).collect()}
    before = score(survey)
    for one in changed[:2]:
        flipped = F.when(F.col("profile_id") == one, 1 - F.col("likely_to_change")).otherwise(F.col("likely_to_change"))
        after = score(survey.withColumn("likely_to_change", flipped))
        assert abs(after[one] - before[one]) < 1e-9
        assert any(abs(after[i] - before[i]) > 1e-9 for i in before)


def test_one_answer_only_and_odd_rows(spark):
    # Made-up rows: missing numbers, a missing category, a missing answer.
    rows = [(i, float("nan") if i % 5 == 0 else None if i % 7 == 0 else float(i), None if i % 3 else "a", 1) for i in range(40)]
    kind = "id bigint, x double, t string, answer int"
    found = cross_fitted(spark.createDataFrame([*rows, (99, 1.0, "b", None)], kind), "id", "answer", ["x", "t"]).collect()
    assert len(found) == 41 and all(r.probability == 1.0 for r in found)
    assert cross_fitted(spark.createDataFrame([], kind), "id", "answer", ["x", "t"]).count() == 0
    assert cross_fitted(spark.createDataFrame([(1, 1.0, "a", 1)], kind), "id", "answer", ["x", "t"]).first().probability == 0.5
