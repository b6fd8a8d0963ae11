import math

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from compare import assert_same, duck
from feedlens.operators import experiments as ex
from feedlens.operators import resampling as rs
from feedlens.sources import read_experiments, read_feed


@pytest.fixture(scope="module")
def units_odd(spark, odd):
    e = read_experiments(spark, odd)
    u = ex.experiment_units(read_feed(spark, odd), e).cache()
    return u, e


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_units_and_group_ctr_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    e = read_experiments(spark, path)
    u = ex.experiment_units(read_feed(spark, path), e)
    con = duck(path)
    assert_same(u, con, ex.EXPERIMENT_UNIT_METRICS_SQL)
    assert_same(ex.group_ctr(u), con, ex.EXPERIMENT_GROUP_CTR_SQL)
    assert_same(ex.smoothed_ctr(u), con, ex.SMOOTHED_CTR_SQL)
    assert_same(ex.linearized_likes(u, e), con, ex.LINEARIZED_LIKES_SQL)


def _welch(a, b):
    a, b = np.asarray(a), np.asarray(b)
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return t, df


def _mann_whitney(a, b):
    allv = np.concatenate([a, b])
    order = np.argsort(allv, kind="mergesort")
    ranks = np.empty(len(allv))
    sv = allv[order]
    i = 0
    ties = 0.0
    while i < len(sv):
        j = i
        while j + 1 < len(sv) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        c = j - i + 1
        ties += c**3 - c
        i = j + 1
    na, nb = len(a), len(b)
    n = na + nb
    u = ranks[:na].sum() - na * (na + 1) / 2
    sigma = math.sqrt(na * nb / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(u - na * nb / 2) - 0.5) / sigma
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def _sides(units, e, col):
    rows = ex.with_side(units, e).where(F.col(col).isNotNull()).select("experiment_id", "side", col).collect()
    out = {}
    for r in rows:
        out.setdefault(r[0], {"a": [], "b": []})[r[1]].append(r[2])
    return out


def test_welch_and_mann_whitney_match_brute_force(units_odd):
    u, e = units_odd
    sides = _sides(u, e, "ctr")
    welch = {r["experiment_id"]: r for r in ex.welch_ctr_test(u, e).collect()}
    mw = {r["experiment_id"]: r for r in ex.mann_whitney_ctr_test(u, e).collect()}
    assert set(welch) == set(mw) == {r[0] for r in e.select("experiment_id").collect()}
    for k, s in sides.items():
        t, df = _welch(s["a"], s["b"])
        assert welch[k]["t_stat"] == pytest.approx(t, rel=1e-9)
        assert welch[k]["df"] == pytest.approx(df, rel=1e-9)
        uu, z, p = _mann_whitney(np.array(s["a"]), np.array(s["b"]))
        assert mw[k]["u_a"] == pytest.approx(uu)
        assert mw[k]["z"] == pytest.approx(z, rel=1e-9)
        assert mw[k]["p_value"] == pytest.approx(p, rel=1e-9)
        assert mw[k]["n_a"] == len(s["a"]) and mw[k]["n_b"] == len(s["b"])


def test_transformed_metrics_match_brute_force(units_odd):
    u, e = units_odd
    groups = {}
    for r in u.collect():
        groups.setdefault((r["experiment_id"], r["exp_group"]), []).append((r["user_id"], r["likes"], r["views"]))
    pooled = {k: sum(x[1] for x in v) / sum(x[2] for x in v) for k, v in groups.items()}

    def bucket_values(rows):
        sums = {}
        for user, likes, views in rows:
            b = xxhash.xxh64_intdigest(int(user).to_bytes(8, "little", signed=True)) % 75
            l, v = sums.get(b, (0, 0))
            sums[b] = (l + likes, v + views)
        return np.array([l / v for l, v in sums.values() if v])

    by_id = lambda df: {r["experiment_id"]: r for r in df.collect()}
    smoothed, buckets = by_id(ex.smoothed_ctr_test(u, e)), by_id(ex.bucket_mann_whitney_test(u, e))
    linear = by_id(ex.linearized_likes_test(u, e).where("metric = 'linearized_likes'"))
    card = {(r["experiment_id"], r["test"]): r for r in ex.experiment_scorecard(u, e).collect()}
    report = by_id(ex.ab_ctr_test_report(u, e))
    experiments = e.collect()
    assert set(smoothed) == set(buckets) == set(report) == {r["experiment_id"] for r in experiments}
    assert set(linear) == {r["experiment_id"] for r in experiments if r["control_group"] is not None}
    for r in experiments:
        k = r["experiment_id"]
        sides = [groups[k, r["group_a"]], groups[k, r["group_b"]]]
        t, df = _welch(*[[(l + 0.5 * pooled[k, g]) / (v + 0.5) for _, l, v in s] for s, g in zip(sides, (r["group_a"], r["group_b"]))])
        assert smoothed[k]["t_stat"] == pytest.approx(t, rel=1e-6) and smoothed[k]["df"] == pytest.approx(df, rel=1e-6)
        u_a, z, p = _mann_whitney(*map(bucket_values, sides))
        assert buckets[k]["u_a"] == pytest.approx(u_a) and buckets[k]["p_value"] == pytest.approx(p, rel=1e-9)
        assert card[k, "bucket_mann_whitney_ctr"]["statistic"] == pytest.approx(u_a)
        assert card[k, "welch_smoothed_ctr"]["statistic"] == pytest.approx(t, rel=1e-6)
        assert card[k, "bucket_mann_whitney_ctr"]["significant"] == (p <= 0.05)
        assert report[k]["p_bucket_mann_whitney"] == pytest.approx(p, rel=1e-9)
        assert report[k]["p_welch_smoothed_ctr"] == pytest.approx(smoothed[k]["p_value"])
        assert (report[k]["users_a"], report[k]["users_b"]) == tuple(map(len, sides))
        assert report[k]["ctr_b"] == pytest.approx(pooled[k, r["group_b"]])
        if r["control_group"] is not None:
            g = pooled[k, r["control_group"]]
            t, df = _welch(*[[l - g * v for _, l, v in s] for s in sides])
            assert linear[k]["t_stat"] == pytest.approx(t, rel=1e-6) and linear[k]["df"] == pytest.approx(df, rel=1e-6)
            assert card[k, "welch_linearized_likes"]["statistic"] == pytest.approx(t, rel=1e-6)


def test_worked_values(spark):
    rows = [(1, "a", float(v)) for v in [1, 2, 3, 4, 5]] + [(1, "b", float(v)) for v in [2, 4, 6, 8, 10]]
    rows += [(2, "a", float(v)) for v in [1, 2, 2, 4]] + [(2, "b", float(v)) for v in [2, 3, 5, 6]]
    rows += [(3, "a", 1.0), (3, "a", 1.0), (3, "b", 1.0), (3, "b", 1.0), (4, "a", 1.0)]
    df = spark.createDataFrame(rows, "k long, side string, value double")
    w = {r["k"]: r for r in ex.welch_test(df, ["k"]).collect()}
    assert w[1]["t_stat"] == pytest.approx(-1.897367, abs=1e-6)
    assert w[1]["df"] == pytest.approx(5.882353, abs=1e-6)
    assert w[1]["p_value"] == pytest.approx(0.107531, abs=1e-6)
    assert w[3]["t_stat"] is None and w[3]["p_value"] is None
    assert w[4]["p_value"] is None
    m = {r["k"]: r for r in ex.mann_whitney_test(df, ["k"]).collect()}
    assert m[2]["u_a"] == 3.0
    assert m[2]["z"] == pytest.approx(1.331118, abs=1e-6)
    assert m[2]["p_value"] == pytest.approx(0.183150, abs=1e-6)
    assert m[3]["p_value"] is None
    assert m[4]["u_a"] is None


def test_mann_whitney_many_bins(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(0, 1, 700), 1)
    b = np.round(rng.normal(0.1, 1, 500), 1)
    rows = [(1, "a", float(v)) for v in a] + [(1, "b", float(v)) for v in b]
    df = spark.createDataFrame(rows, "k long, side string, value double").repartition(7)
    got = ex.mann_whitney_test(df, ["k"], bins=16).collect()[0]
    uu, z, p = _mann_whitney(a, b)
    assert got["u_a"] == pytest.approx(uu)
    assert got["p_value"] == pytest.approx(p, rel=1e-9)


def test_tiny_pvalues_keep_relative_accuracy():
    from feedlens.functions.stats import student_t_two_sided

    # Reference value from the closed form for df = 2: p = 1 - |t| / sqrt(t^2 + 2).
    t = 1e6
    exact = 1 - t / math.sqrt(t * t + 2)
    exact = 2 / (math.sqrt(t * t + 2) * (math.sqrt(t * t + 2) + t))
    got = student_t_two_sided(np.array([t]), np.array([2.0]))[0]
    assert got == pytest.approx(exact, rel=1e-9)
    # df = 1 is the Cauchy distribution: p = 1 - 2 atan(|t|) / pi.
    got = student_t_two_sided(np.array([1e30]), np.array([1.0]))[0]
    assert got == pytest.approx(2 / (math.pi * 1e30), rel=1e-6)


def test_bucket_assignment_matches_xxh64(spark, odd):
    got = {r[0]: r[1] for r in ex.user_bucket_assignment(read_feed(spark, odd)).collect()}
    for uid, b in got.items():
        assert b == xxhash.xxh64_intdigest(int(uid).to_bytes(8, "little", signed=True)) % 75


def test_bucket_ctr_sums_to_group(units_odd):
    u, e = units_odd
    b = ex.bucket_ctr(u).groupBy("experiment_id", "exp_group").agg(F.sum("likes").alias("l"), F.sum("views").alias("v"))
    g = ex.group_ctr(u)
    diff = b.join(g, ["experiment_id", "exp_group"]).where((F.col("l") != F.col("likes")) | (F.col("v") != F.col("views")))
    assert diff.count() == 0


def test_linearized_sum_to_zero_on_control(units_odd):
    u, e = units_odd
    lin = ex.linearized_likes(u, e).join(e.select("experiment_id", "control_group"), "experiment_id")
    sums = lin.where(F.col("exp_group") == F.col("control_group")).groupBy("experiment_id").agg(F.sum("linearized_likes")).collect()
    assert sums and all(abs(r[1]) < 1e-6 for r in sums)


def test_histogram_and_quantiles(units_odd):
    u, e = units_odd
    h = ex.ctr_histogram(u, e)
    per = h.groupBy("experiment_id", "exp_group").agg(F.sum("users").alias("s"), F.count("*").alias("bins")).collect()
    nonnull = {(r[0], r[1]): r[2] for r in u.where("ctr is not null").groupBy("experiment_id", "exp_group").count().collect()}
    for r in per:
        assert r["bins"] == 20
        assert r["s"] == nonnull.get((r[0], r[1]), 0)
    vals = {}
    for r in u.where("ctr is not null").collect():
        vals.setdefault((r["experiment_id"], r["exp_group"]), []).append(r["ctr"])
    for r in ex.user_ctr_quantiles(u).collect():
        v = np.array(vals[(r["experiment_id"], r["exp_group"])])
        n = len(v)
        for q, name in zip(ex.QUANTILE_LEVELS, ["q05", "q25", "q50", "q75", "q95"]):
            x = r[name]
            assert x in set(v)
            assert (v < x).sum() <= q * n + 0.01 * n
            assert (v <= x).sum() >= q * n - 0.01 * n


def test_bootstrap_is_partitioning_free_and_centred(units_odd):
    u, e = units_odd
    a = {tuple(r[:3]): r[3] for r in rs.poisson_bootstrap(u, 300, seed=7).collect()}
    b = {tuple(r[:3]): r[3] for r in rs.poisson_bootstrap(u.repartition(5), 300, seed=7).collect()}
    assert a == b
    g = {(r["experiment_id"], r["exp_group"]): r["pooled_ctr"] for r in ex.group_ctr(u).collect()}
    by = {}
    for k, v in a.items():
        by.setdefault(k[:2], []).append(v)
    for k, v in by.items():
        v = np.array(v)
        assert abs(v.mean() - g[k]) <= 4 * v.std(ddof=1) / math.sqrt(len(v))


def test_bootstrap_spread_and_replicate_test(spark):
    rng = np.random.default_rng(8)
    rows = [(1, g, i, int(rng.binomial(v, 0.2 + 0.02 * g)), int(v)) for g in (0, 1) for i, v in enumerate(rng.integers(1, 30, 600))]
    u = spark.createDataFrame(rows, "experiment_id long, exp_group int, user_id long, likes long, views long")
    e = spark.createDataFrame([(1, 0, 1)], "experiment_id long, group_a int, group_b int")
    boot = rs.poisson_bootstrap(u, 2000, seed=5).toPandas()
    sides = []
    for g in (0, 1):
        likes, views = np.array([r[3:] for r in rows if r[1] == g]).T
        ctr = likes.sum() / views.sum()
        values = boot[boot["exp_group"] == g]["ctr_boot"].to_numpy()
        assert len(values) == 2000
        assert values.std(ddof=1) == pytest.approx(math.sqrt(((likes - ctr * views) ** 2).sum()) / views.sum(), rel=0.15)
        assert abs(values.mean() - ctr) <= 4 * values.std(ddof=1) / math.sqrt(2000)
        sides.append(values)
    assert abs(np.corrcoef(*sides)[0, 1]) < 0.1
    t, df = _welch(*sides)
    got = rs.bootstrap_ctr_ttest(u, e, 2000, seed=5).collect()[0]
    assert got["t_stat"] == pytest.approx(t, rel=1e-6) and got["df"] == pytest.approx(df, rel=1e-6)


def test_bootstrap_interval_contains_diff(units_odd):
    u, e = units_odd
    for r in rs.bootstrap_ctr_interval(u, e, 400, seed=3).collect():
        assert r["lower"] <= r["diff"] <= r["upper"]
        assert 0 <= r["prob_positive"] <= 1


def test_fixed_size_sample(units_odd):
    u, e = units_odd
    s1 = rs.fixed_size_user_sample(u, 40, seed=11)
    rows = s1.collect()
    keys = [(r[0], r[1], r[2]) for r in rows]
    assert len(keys) == len(set(keys))
    counts = {}
    for k in keys:
        counts[k[:2]] = counts.get(k[:2], 0) + 1
    pool = {(r[0], r[1]): r[2] for r in u.where("ctr is not null").groupBy("experiment_id", "exp_group").count().collect()}
    assert counts == {k: min(40, v) for k, v in pool.items()}
    again = {tuple(r) for r in rs.fixed_size_user_sample(u.repartition(3), 40, seed=11).collect()}
    assert again == set(tuple(r) for r in rows)
    other = {tuple(r) for r in rs.fixed_size_user_sample(u, 40, seed=12).collect()}
    assert other != again


def test_aa_trials_sampled(units_odd):
    u, e = units_odd
    pv = rs.aa_trial_pvalues(u, e, trials=300, size=30, seed=5).cache()
    rows = pv.collect()
    aa = {r[0] for r in e.where("kind = 'aa'").select("experiment_id").collect()}
    assert {r["experiment_id"] for r in rows} == aa
    assert len(rows) == 300 * len(aa)
    assert all(r["n_a"] == 30 and r["n_b"] == 30 for r in rows)
    ps = np.array([r["p_value"] for r in rows if r["p_value"] is not None])
    assert 0.0 <= (ps <= 0.05).mean() <= 0.15
    assert len(set(np.round(ps, 12))) > 100
    same = {tuple(r) for r in rs.aa_trial_pvalues(u.repartition(4), e, trials=300, size=30, seed=5).collect()}
    assert same == {tuple(r) for r in rows}
    hist = rs.pvalue_histogram(pv).collect()
    assert len(hist) == 20 * len(aa)
    assert sum(r["trials"] for r in hist) == len(ps)
    check = rs.aa_split_check(pv).collect()
    assert all(r["trials"] == 300 for r in check)


def test_distinct_draws_are_uniform_subsets():
    rng = np.random.default_rng(9)
    counts = {}
    for _ in range(30000):
        d = rs.distinct_draws(rng, 6, 2)
        assert len(set(d.tolist())) == 2
        key = tuple(sorted(d.tolist()))
        counts[key] = counts.get(key, 0) + 1
    assert len(counts) == 15
    shares = np.array(list(counts.values())) / 30000
    assert np.abs(shares - 1 / 15).max() < 0.01
    big = rs.distinct_draws(rng, 10**9, 500)
    assert len(set(big.tolist())) == 500 and big.min() >= 0 and big.max() < 10**9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_histogram_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    e = read_experiments(spark, path)
    u = ex.experiment_units(read_feed(spark, path), e)
    assert_same(ex.ctr_histogram(u, e), duck(path), ex.CTR_HISTOGRAM_SQL)
