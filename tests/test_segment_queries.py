"""Job-seeker scaling and clustering jobs against reference SQL and known small cases."""

from __future__ import annotations

import pytest
from entwine.operators.scaling import fit_standard, fit_unit_variance
from entwine.plans import segments

JOBS = {
    "scale_unit_variance_enrollees": segments.scale_unit_variance_enrollees,
    "standardize_enrollees": segments.standardize_enrollees,
    "kmeans_enrollees_lloyd": segments.kmeans_enrollees_lloyd,
    "kmeans_centers_lloyd": segments.kmeans_centers_lloyd,
    "silhouette_lloyd_enrollees": segments.silhouette_lloyd_enrollees,
    "segment_sweep_lloyd": segments.segment_sweep_lloyd,
}


def test_scalers_on_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    unit = fit_unit_variance(df, ["x"])
    assert [r[0] for r in unit.transform(df, ["y"], keep=[]).collect()] == pytest.approx([1.0, 2.0, 3.0])
    std = fit_standard(df, ["x"])
    assert [r[0] for r in std.transform(df, ["z"], keep=[]).collect()] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    assert [r[0] for r in fit_unit_variance(const, ["x"]).transform(const, ["y"], keep=[]).collect()] == [0.0, 0.0, 0.0]


def test_seeded_mllib_runs_obey_their_laws(spark, sf01):
    sweep = segments.segment_sweep(spark, sf01).collect()
    assert [r.k for r in sweep] == list(range(2, 8))
    assert all(-1 <= r.silhouette <= 1 and r.wssse >= 0 and r.n_clusters <= r.k for r in sweep)
    labels = segments.kmeans_enrollees(spark, sf01)
    assert labels.count() == spark.read.parquet(f"{sf01}/enrollees.parquet").count()
    assert {r.cluster for r in labels.select("cluster").distinct().collect()} <= {0, 1, 2}
