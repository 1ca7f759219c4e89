"""Side-by-side merge and clustering of career profiles and companies."""

from __future__ import annotations

import pytest

from entwine.plans import merge
from entwine.plans.sqlfiles import read_sql
from tests.oracle import assert_same, duck

JOBS = {
    "side_by_side_merge": merge.side_by_side_merge,
    "merge_and_cluster_lloyd": merge.merge_and_cluster_lloyd,
    "silhouette_given_labels": merge.silhouette_given_labels,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, data_dir), duck(data_dir), read_sql(name))


def test_seeded_clustering_labels_exactly_the_complete_rows(spark, sf01):
    con = duck(sf01)
    lloyd = {r.position: r.clustered for r in merge.merge_and_cluster_lloyd(spark, sf01).collect()}
    seeded = merge.merge_and_cluster(spark, sf01).collect()
    assert {r.position: r.clustered for r in seeded} == lloyd
    assert {r.cluster for r in seeded if r.clustered} <= {0, 1, 2}
    assert all(r.cluster is None for r in seeded if not r.clustered)
    n = con.execute("SELECT greatest((SELECT count(*) FROM career_profiles), (SELECT count(*) FROM companies))").fetchone()[0]
    assert len(seeded) == n
    points = merge.cluster_points_career(spark, sf01).collect()
    assert len(points) == sum(lloyd.values())
    assert abs(sum(p.x for p in points) / len(points)) < 1e-9
