import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from feedlens.functions.stats import student_t_two_sided
from feedlens.operators import experiment_checks as checks
from feedlens.operators import experiments as ex
from feedlens.plans import experiment_jobs
from feedlens.plans.activity_log import shared_logs
from feedlens.sources import read_experiments


def welch_p(a, b):
    a, b = [np.array([v for v in side if v is not None], dtype=float) for side in (a, b)]
    if len(a) < 2 or len(b) < 2 or a.var(ddof=1) == b.var(ddof=1) == 0:
        return None
    sa, sb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    dof = (sa + sb) ** 2 / (sa**2 / (len(a) - 1) + sb**2 / (len(b) - 1))
    return float(student_t_two_sided([(a.mean() - b.mean()) / math.sqrt(sa + sb)], [dof])[0])


def same_p(got, want):
    return got is want is None or got == pytest.approx(want, rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validity_matches_sql_and_is_symmetric(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = experiment_jobs.experiment_validity_check(spark, path)
    sizes = ["experiment_id", "users_a", "users_b", "mixed_users", "pre_mean_a", "pre_mean_b"]
    assert_same(got, duck(path), checks.EXPERIMENT_VALIDITY_SIZES_SQL, sizes)
    experiments = read_experiments(spark, path)
    swapped = experiments.withColumns({"group_a": F.col("group_b"), "group_b": F.col("group_a")})
    other = {r.experiment_id: r for r in checks.experiment_validity_check(shared_logs(spark, path)[0], swapped).collect()}
    for r in got.collect():
        o = other[r.experiment_id]
        assert (r.users_a, r.users_b) == (o.users_b, o.users_a)
        n = r.users_a + r.users_b
        want = math.erfc(math.sqrt((r.users_a - r.users_b) ** 2 / n / 2)) if n else None
        assert same_p(r.split_p_value, want) and same_p(o.split_p_value, want) and same_p(r.pre_p_value, o.pre_p_value)


@pytest.mark.parametrize("folder", ["odd"])
def test_segment_effects_match_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    feed, experiments = shared_logs(spark, path)[0], read_experiments(spark, path).where("control_group IS NOT NULL")
    units = checks.unit_segments(ex.experiment_units(feed, experiments), feed, experiments)
    assert_same(units, con, checks.EXPERIMENT_SEGMENT_UNITS_SQL)
    by_segment = {}
    for u in units.collect():
        by_segment.setdefault((u.experiment_id, u.dimension, u.segment), []).append(u)
    groups = {r.experiment_id: r for r in experiments.collect()}
    rows = experiment_jobs.experiment_segment_effects(spark, path).collect()
    assert {(r.experiment_id, r.dimension, r.segment) for r in rows} == set(by_segment) and len(rows) == len(by_segment)
    pooled = lambda us: sum(u.likes for u in us) / v if (v := sum(u.views for u in us)) else None
    for r in rows:
        e, us = groups[r.experiment_id], by_segment[r.experiment_id, r.dimension, r.segment]
        a, b, c = [[u for u in us if u.exp_group == g] for g in (e.group_a, e.group_b, e.control_group)]
        assert (r.users_a, r.users_b) == (len(a), len(b))
        assert same_p(r.ctr_a, pooled(a)) and same_p(r.ctr_b, pooled(b))
        g = pooled(c)
        assert same_p(r.p_value, None if g is None else welch_p(*[[u.likes - g * u.views for u in s] for s in (a, b)]))
        assert r.p_value is None or r.p_adjusted >= r.p_value


def test_holm_with_ties_and_nulls(spark):
    families = {1: [0.01, 0.04, 0.03, 0.005, None], 2: [0.02, 0.02, 0.02], 3: [None], 4: [0.9, 0.6, 1e-9, 0.6, None, None]}
    df = spark.createDataFrame([(f, i, p) for f, ps in families.items() for i, p in enumerate(ps)], "f int, i int, p double")
    got = {(r.f, r.i): r.p_adjusted for r in checks.with_holm_adjusted(df, "p", ["f"]).collect()}
    for f, ps in families.items():
        known = sorted(p for p in ps if p is not None)
        for i, p in enumerate(ps):
            steps = [(len(known) - j) * q for j, q in enumerate(known) if p is not None and q <= p]
            assert same_p(got[f, i], min(1.0, max(steps)) if steps else None)
