"""Profiling jobs against their reference SQL, and approximate jobs against exact answers."""

from __future__ import annotations

import pytest

from entwine.plans import profiling
from entwine.plans.sqlfiles import read_sql
from tests.oracle import assert_same, duck

PROFILE_JOBS = {
    "row_counts": profiling.row_counts,
    "missing_profile_rules": profiling.missing_profile_rules,
    "numeric_column_stats": profiling.numeric_column_stats,
    "index_industries": profiling.index_industries,
}


@pytest.mark.parametrize("name", sorted(PROFILE_JOBS))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_profiles_match_reference_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(PROFILE_JOBS[name](spark, data_dir), duck(data_dir), read_sql(name))


def test_distinct_estimates_within_bounds(spark, sf01):
    con = duck(sf01)
    got = {(r.table_name, r.column_name): r.n_distinct_est for r in profiling.approx_distinct_profile(spark, sf01).collect()}
    assert len(got) == 17 + 13
    for (table, column), est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {column}) FROM {table}").fetchone()[0]
        if exact <= 1000:
            assert est == exact, (table, column)
        else:
            assert abs(est - exact) <= 0.05 * exact, (table, column, est, exact)


def test_quantiles_have_rank_within_one_percent(spark, sf01):
    con = duck(sf01)
    rows = profiling.approx_column_quantiles(spark, sf01).collect()
    assert {r.q for r in rows} == {0.25, 0.5, 0.75, 0.9}
    for r in rows:
        cond = f"{r.column_name} IS NOT NULL" + (
            f" AND NOT isnan({r.column_name})" if r.column_name in ("revenue_musd", "growth_pct", "salary") else ""
        )
        n, below, upto = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {r.column_name} < ?), count(*) FILTER (WHERE {r.column_name} <= ?) "
            f"FROM {r.table_name} WHERE {cond}",
            [r.value, r.value],
        ).fetchone()
        if n == 0:
            assert r.value is None
            continue
        # ranks of the value span below+1 .. upto
        target = r.q * n
        assert below + 1 - 0.01 * n <= target <= upto + 0.01 * n, (r, n, below, upto)
