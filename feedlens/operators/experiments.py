"""Experiment analysis: per-user units, pooled CTR, and the Welch and Mann-Whitney tests.

Users never reach the driver. Each test reduces the units to one row per experiment (or per
experiment and trial) with Spark aggregates; only the final tail probability is evaluated in a
pandas UDF on those result rows.

Tests take a long table of values with a ``side`` column ('a' or 'b') and a key (usually
experiment_id), so one job tests every experiment at once.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.hashing import xxh64_bucket
from feedlens.functions.stats import normal_pvalue, t_test_pvalue
from feedlens.functions.timecols import in_utc_days, utc_date
from feedlens.operators.common import bounded_broadcast, broadcast_if_small, distinct_rows, is_like, is_view, ratio

N_BUCKETS = 75
SMOOTHING_ALPHA = 0.5


def experiment_days(experiments: DataFrame) -> DataFrame:
    """(experiment_id, event_date, exp_group) for every day and compared group of every experiment.

    Joining the log on this small table is an equi-join on (event_date, exp_group), which Spark can
    broadcast by its measured size; no range or nested-loop join is needed.
    """
    days = experiments.select(
        "experiment_id",
        "group_a",
        "group_b",
        F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("event_date"),
    )
    return days.select(
        "experiment_id", "event_date", F.explode(F.array_distinct(F.array("group_a", "group_b"))).alias("exp_group")
    ).where(F.col("exp_group").isNotNull())


def experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per (experiment, group, user): likes, views and CTR over the experiment's inclusive UTC dates.

    Repeated log rows count once; a user may be a unit of several experiments. The log is first cut
    to the overall span of the experiments on the raw timestamp so that Parquet statistics prune.
    """
    span = experiments.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    rows = feed
    if span is not None and span["lo"] is not None:
        rows = feed.where(in_utc_days("time", span["lo"], span["hi"]))
    rows = distinct_rows(rows.where(F.col("exp_group").isNotNull())).withColumn("event_date", utc_date("time"))
    joined = rows.join(broadcast_if_small(experiment_days(experiments)), ["event_date", "exp_group"])
    return (
        joined.groupBy("experiment_id", "exp_group", "user_id")
        .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    )


def group_ctr(units: DataFrame) -> DataFrame:
    """Users, likes, views and pooled CTR (ratio of sums) per (experiment, group)."""
    return (
        units.groupBy("experiment_id", "exp_group")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .withColumn("pooled_ctr", ratio(F.col("likes"), F.col("views")))
    )


def with_side(df: DataFrame, experiments: DataFrame) -> DataFrame:
    """Tag each row of an experiment's groups as side 'a' (group_a) or 'b' (group_b)."""
    e = broadcast_if_small(experiments.select("experiment_id", "group_a", "group_b"))
    side = F.when(F.col("exp_group") == F.col("group_a"), "a").when(F.col("exp_group") == F.col("group_b"), "b")
    return df.join(e, "experiment_id").withColumn("side", side).where(F.col("side").isNotNull()).drop("group_a", "group_b")


def _side_stat(col: str, side: str, stat: str) -> Column:
    return F.max(F.when(F.col("side") == side, F.col(stat)))


def welch_test(values: DataFrame, keys: list[str], value: str = "value", frame: DataFrame | None = None) -> DataFrame:
    """Two-sided Welch t-test of side 'a' against side 'b' per key, nulls skipped.

    Returns keys, n_a, n_b, mean_a, mean_b, t_stat, df, p_value. t_stat, df and p_value are null
    when a side has under 2 values or both variances are 0. With ``frame`` (one row per key) every
    key of the frame gets a row, with zero counts where it has no values.
    """
    per_side = values.where(F.col(value).isNotNull()).groupBy(*keys, "side").agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var")
    )
    wide = per_side.groupBy(*keys).agg(
        *[_side_stat(value, s, st).alias(f"{st}_{s}") for s in ("a", "b") for st in ("n", "mean", "var")]
    )
    if frame is not None:
        wide = frame.select(*keys).join(wide, keys, "left")
    na = F.coalesce(F.col("n_a"), F.lit(0)).cast("long")
    nb = F.coalesce(F.col("n_b"), F.lit(0)).cast("long")
    wide = wide.withColumn("n_a", na).withColumn("n_b", nb)
    sa = F.col("var_a") / F.col("n_a")
    sb = F.col("var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sa + sb))
    dof = F.when(ok, (sa + sb) * (sa + sb) / (sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1)))
    out = wide.withColumn("t_stat", t).withColumn("df", dof)
    out = out.withColumn("p_value", t_test_pvalue(F.col("t_stat"), F.col("df")))
    return out.select(*keys, "n_a", "n_b", "mean_a", "mean_b", "t_stat", "df", "p_value")


def mann_whitney_test(
    values: DataFrame, keys: list[str], value: str = "value", frame: DataFrame | None = None, bins: int = 256
) -> DataFrame:
    """Two-sided Mann-Whitney test of side 'a' against 'b' per key, with midranks for ties.

    Ranks are computed without putting a whole experiment in one task: values collapse to distinct
    (value, count_a, count_b) rows; approximate quantiles cut each key's values into ``bins`` ranges;
    each range is ranked by its own window and shifted by the counts of the ranges below it (a
    window over at most ``bins`` rows). Ties always fall in one range, so the ranks are exact.

    Returns keys, n_a, n_b, u_a, z, p_value with the normal approximation and continuity
    correction; u_a, z and p_value are null when a side is empty or sigma is 0.
    """
    v = values.where(F.col(value).isNotNull())
    counts = v.groupBy(*keys, F.col(value).alias("v")).agg(
        F.count_if(F.col("side") == "a").cast("double").alias("ca"),
        F.count_if(F.col("side") == "b").cast("double").alias("cb"),
    )
    levels = [i / bins for i in range(1, bins)]
    edges = counts.groupBy(*keys).agg(F.percentile_approx("v", levels, 10 * bins).alias("edges"))
    counts = counts.join(bounded_broadcast(edges), keys).withColumn("bin", F.size(F.filter("edges", lambda e: e < F.col("v")))).drop("edges")
    counts = counts.withColumn("c", F.col("ca") + F.col("cb"))
    below = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.groupBy(*keys, "bin")
        .agg(F.sum("c").alias("bin_n"))
        .withColumn("offset", F.coalesce(F.sum("bin_n").over(below), F.lit(0.0)))
        .drop("bin_n")
    )
    within = Window.partitionBy(*keys, "bin").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.join(bounded_broadcast(offsets), [*keys, "bin"]).withColumn(
        "less", F.col("offset") + F.coalesce(F.sum("c").over(within), F.lit(0.0))
    )
    ranked = ranked.withColumn("midrank", F.col("less") + (F.col("c") + 1.0) / 2.0)
    per_key = ranked.groupBy(*keys).agg(
        F.sum("ca").alias("n_a"),
        F.sum("cb").alias("n_b"),
        F.sum(F.col("ca") * F.col("midrank")).alias("r_a"),
        F.sum(F.col("c") * F.col("c") * F.col("c") - F.col("c")).alias("ties"),
    )
    if frame is not None:
        per_key = frame.select(*keys).join(per_key, keys, "left")
    na = F.coalesce(F.col("n_a"), F.lit(0.0))
    nb = F.coalesce(F.col("n_b"), F.lit(0.0))
    big_n = na + nb
    u_a = F.col("r_a") - na * (na + 1.0) / 2.0
    sigma2 = na * nb / 12.0 * (big_n + 1.0 - F.col("ties") / (big_n * (big_n - 1.0)))
    ok = (na > 0) & (nb > 0)
    out = per_key.select(
        *keys,
        na.cast("long").alias("n_a"),
        nb.cast("long").alias("n_b"),
        F.when(ok, u_a).alias("u_a"),
        F.when(ok & (big_n > 1), sigma2).alias("sigma2"),
    )
    z = F.when(F.col("sigma2") > 0, (F.abs(F.col("u_a") - F.col("n_a") * F.col("n_b") / 2.0) - 0.5) / F.sqrt("sigma2"))
    out = out.withColumn("z", z).withColumn("u_a", F.when(F.col("z").isNotNull(), F.col("u_a")))
    return out.withColumn("p_value", normal_pvalue(F.col("z"))).select(*keys, "n_a", "n_b", "u_a", "z", "p_value")


def ctr_values(units: DataFrame, experiments: DataFrame, value: str = "ctr") -> DataFrame:
    return with_side(units, experiments).select("experiment_id", "side", F.col(value).alias("value"))


def welch_ctr_test(units: DataFrame, experiments: DataFrame) -> DataFrame:
    return welch_test(ctr_values(units, experiments), ["experiment_id"], frame=experiments)


def mann_whitney_ctr_test(units: DataFrame, experiments: DataFrame) -> DataFrame:
    return mann_whitney_test(ctr_values(units, experiments), ["experiment_id"], frame=experiments)


def user_buckets(users: DataFrame, buckets: int = N_BUCKETS) -> DataFrame:
    """Attach ``bucket``: unsigned XXH64 (seed 0) of the user id's int64 bytes, modulo ``buckets``."""
    return users.withColumn("bucket", xxh64_bucket(F.col("user_id"), buckets))


def user_bucket_assignment(feed: DataFrame, buckets: int = N_BUCKETS) -> DataFrame:
    return user_buckets(feed.select("user_id").distinct(), buckets)


def bucket_ctr(units: DataFrame, buckets: int = N_BUCKETS) -> DataFrame:
    """Pooled CTR per (experiment, group, user-hash bucket): millions of users become 75 values."""
    return (
        user_buckets(units, buckets)
        .groupBy("experiment_id", "exp_group", "bucket")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .withColumn("bucket_ctr", ratio(F.col("likes"), F.col("views")))
    )


def bucket_mann_whitney_test(units: DataFrame, experiments: DataFrame, buckets: int = N_BUCKETS) -> DataFrame:
    values = ctr_values(bucket_ctr(units, buckets), experiments, "bucket_ctr")
    return mann_whitney_test(values, ["experiment_id"], frame=experiments)


def smoothed_ctr(units: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """(likes + alpha*g) / (views + alpha), g the pooled CTR of the unit's own group."""
    g = group_ctr(units).select("experiment_id", "exp_group", F.col("pooled_ctr").alias("g"))
    out = units.join(bounded_broadcast(g), ["experiment_id", "exp_group"], "left")
    return out.select(
        "experiment_id",
        "exp_group",
        "user_id",
        "likes",
        "views",
        F.when(F.col("g").isNotNull(), (F.col("likes") + alpha * F.col("g")) / (F.col("views") + alpha)).alias("smoothed_ctr"),
    )


def smoothed_ctr_test(units: DataFrame, experiments: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    values = ctr_values(smoothed_ctr(units, alpha), experiments, "smoothed_ctr")
    return welch_test(values, ["experiment_id"], frame=experiments)


def linearized_likes(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """likes - g_c * views, g_c the pooled CTR of the experiment's control group.

    Only experiments with a control group. Linearized likes sum to 0 over the control group, and a
    test on them has the sensitivity of a ratio metric with a per-user variance.
    """
    control = (
        group_ctr(units)
        .join(experiments.where(F.col("control_group").isNotNull()).select("experiment_id", "control_group"), "experiment_id")
        .where(F.col("exp_group") == F.col("control_group"))
        .select("experiment_id", F.col("pooled_ctr").alias("g_c"))
    )
    scoped = units.join(experiments.where(F.col("control_group").isNotNull()).select("experiment_id"), "experiment_id", "left_semi")
    out = scoped.join(bounded_broadcast(control), "experiment_id", "left")
    return out.select(
        "experiment_id",
        "exp_group",
        "user_id",
        "likes",
        "views",
        (F.col("likes") - F.col("g_c") * F.col("views")).alias("linearized_likes"),
    )


def linearized_likes_test(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch on linearized likes next to Welch on raw CTR, per experiment with a control group."""
    with_control = experiments.where(F.col("control_group").isNotNull())
    lin = ctr_values(linearized_likes(units, with_control), with_control, "linearized_likes").withColumn(
        "metric", F.lit("linearized_likes")
    )
    raw = ctr_values(units.join(with_control.select("experiment_id"), "experiment_id", "left_semi"), with_control).withColumn(
        "metric", F.lit("ctr")
    )
    frame = with_control.select("experiment_id", F.explode(F.array(F.lit("linearized_likes"), F.lit("ctr"))).alias("metric"))
    res = welch_test(lin.unionByName(raw), ["experiment_id", "metric"], frame=frame)
    return res.select("experiment_id", "metric", "n_a", "n_b", "t_stat", "df", "p_value")


def ctr_histogram(units: DataFrame, experiments: DataFrame, bins: int = 20) -> DataFrame:
    """Per-user CTR counts of both groups on ``bins`` shared equal-width bins per experiment.

    Bin edges come from each experiment's min and max non-null CTR; the maximum falls in the last
    bin, and an experiment whose values are all equal puts them in bin 0. Empty bins are present
    with 0 users.
    """
    vals = with_side(units, experiments).where(F.col("ctr").isNotNull())
    rng = vals.groupBy("experiment_id").agg(F.min("ctr").alias("lo"), F.max("ctr").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw = F.floor(F.try_divide(F.col("ctr") - F.col("lo"), F.col("w"))).cast("int")
    edge_lo = F.col("lo") + F.col("i") * F.col("w")
    edge_hi = F.col("lo") + (F.col("i") + 1) * F.col("w")
    binned = vals.join(bounded_broadcast(rng), "experiment_id").withColumn("w", width).withColumn("i", F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    binned = binned.withColumn("i", F.when(F.col("ctr") < edge_lo, F.col("i") - 1).when(F.col("ctr") >= edge_hi, F.col("i") + 1).otherwise(F.col("i")))
    binned = binned.withColumn(
        "bin", F.when(F.col("w") == 0, F.lit(0)).otherwise(F.least(F.greatest(F.col("i"), F.lit(0)), F.lit(bins - 1)))
    )
    counts = binned.groupBy("experiment_id", "exp_group", "bin").agg(F.count(F.lit(1)).alias("users"))
    grid = (
        rng.join(experiments.select("experiment_id", "group_a", "group_b"), "experiment_id")
        .select(
            "experiment_id",
            "lo",
            "hi",
            F.explode(F.array_distinct(F.array("group_a", "group_b"))).alias("exp_group"),
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        .withColumn("w", width)
    )
    out = grid.join(counts, ["experiment_id", "exp_group", "bin"], "left")
    return out.select(
        "experiment_id",
        "exp_group",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
    )


QUANTILE_LEVELS = [0.05, 0.25, 0.5, 0.75, 0.95]


def user_ctr_quantiles(units: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate per-group quantiles of per-user CTR (Greenwald-Khanna sketches, merged map-side).

    Each returned value is one of the data values, with rank error at most n / ``accuracy``.
    """
    q = F.percentile_approx("ctr", QUANTILE_LEVELS, accuracy)
    agg = units.where(F.col("ctr").isNotNull()).groupBy("experiment_id", "exp_group").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    names = ["q05", "q25", "q50", "q75", "q95"]
    return agg.select("experiment_id", "exp_group", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def ab_ctr_test_report(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per experiment: group sizes, pooled CTRs and the p-values of four tests."""
    g = group_ctr(units)
    side = with_side(g, experiments)
    sizes = side.groupBy("experiment_id").agg(
        F.max(F.when(F.col("side") == "a", F.col("users"))).alias("users_a"),
        F.max(F.when(F.col("side") == "b", F.col("users"))).alias("users_b"),
        F.max(F.when(F.col("side") == "a", F.col("pooled_ctr"))).alias("ctr_a"),
        F.max(F.when(F.col("side") == "b", F.col("pooled_ctr"))).alias("ctr_b"),
    )
    welch = welch_ctr_test(units, experiments).select("experiment_id", F.col("p_value").alias("p_welch_ctr"))
    mw = mann_whitney_ctr_test(units, experiments).select("experiment_id", F.col("p_value").alias("p_mann_whitney_ctr"))
    bmw = bucket_mann_whitney_test(units, experiments).select("experiment_id", F.col("p_value").alias("p_bucket_mann_whitney"))
    sm = smoothed_ctr_test(units, experiments).select("experiment_id", F.col("p_value").alias("p_welch_smoothed_ctr"))
    out = experiments.select("experiment_id").join(sizes, "experiment_id", "left")
    for part in (welch, mw, bmw, sm):
        out = out.join(part, "experiment_id", "left")
    return out.select(
        "experiment_id",
        F.coalesce("users_a", F.lit(0)).cast("long").alias("users_a"),
        F.coalesce("users_b", F.lit(0)).cast("long").alias("users_b"),
        "ctr_a",
        "ctr_b",
        "p_welch_ctr",
        "p_mann_whitney_ctr",
        "p_bucket_mann_whitney",
        "p_welch_smoothed_ctr",
    )


def experiment_scorecard(units: DataFrame, experiments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Every deterministic test of every experiment in one long table with a significance flag."""
    parts = [
        welch_ctr_test(units, experiments).select("experiment_id", F.lit("welch_ctr").alias("test"), F.col("t_stat").alias("statistic"), "p_value"),
        mann_whitney_ctr_test(units, experiments).select("experiment_id", F.lit("mann_whitney_ctr").alias("test"), F.col("u_a").alias("statistic"), "p_value"),
        bucket_mann_whitney_test(units, experiments).select(
            "experiment_id", F.lit("bucket_mann_whitney_ctr").alias("test"), F.col("u_a").alias("statistic"), "p_value"
        ),
        smoothed_ctr_test(units, experiments).select("experiment_id", F.lit("welch_smoothed_ctr").alias("test"), F.col("t_stat").alias("statistic"), "p_value"),
        linearized_likes_test(units, experiments)
        .where(F.col("metric") == "linearized_likes")
        .select("experiment_id", F.lit("welch_linearized_likes").alias("test"), F.col("t_stat").alias("statistic"), "p_value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") <= alpha))


_UTC_DATE = "CAST(timezone('UTC', f.time) AS DATE)"

EXPERIMENT_UNIT_METRICS_SQL = f"""
SELECT e.experiment_id, f.exp_group, f.user_id,
       count(*) FILTER (WHERE f.action = 'like') AS likes,
       count(*) FILTER (WHERE f.action = 'view') AS views,
       CASE WHEN count(*) FILTER (WHERE f.action = 'view') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE f.action = 'like') / count(*) FILTER (WHERE f.action = 'view') END AS ctr
FROM (SELECT DISTINCT * FROM feed_actions) f
JOIN experiments e
  ON {_UTC_DATE} BETWEEN e.start_date AND e.end_date AND f.exp_group IN (e.group_a, e.group_b)
GROUP BY 1, 2, 3
"""

EXPERIMENT_GROUP_CTR_SQL = f"""
SELECT experiment_id, exp_group, count(*) AS users, sum(likes) AS likes, sum(views) AS views,
       CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes) / sum(views) END AS pooled_ctr
FROM ({EXPERIMENT_UNIT_METRICS_SQL}) GROUP BY 1, 2
"""

SMOOTHED_CTR_SQL = f"""
WITH u AS ({EXPERIMENT_UNIT_METRICS_SQL}), g AS ({EXPERIMENT_GROUP_CTR_SQL})
SELECT u.experiment_id, u.exp_group, u.user_id, u.likes, u.views,
       (u.likes + 0.5 * g.pooled_ctr) / (u.views + 0.5) AS smoothed_ctr
FROM u JOIN g USING (experiment_id, exp_group)
"""

LINEARIZED_LIKES_SQL = f"""
WITH u AS ({EXPERIMENT_UNIT_METRICS_SQL}), g AS ({EXPERIMENT_GROUP_CTR_SQL})
SELECT u.experiment_id, u.exp_group, u.user_id, u.likes, u.views,
       u.likes - c.pooled_ctr * u.views AS linearized_likes
FROM u JOIN experiments e USING (experiment_id)
LEFT JOIN g c ON c.experiment_id = e.experiment_id AND c.exp_group = e.control_group
WHERE e.control_group IS NOT NULL
"""

CTR_HISTOGRAM_SQL = f"""
WITH u AS ({EXPERIMENT_UNIT_METRICS_SQL}),
v AS (SELECT u.experiment_id, u.exp_group, u.ctr FROM u JOIN experiments e USING (experiment_id)
      WHERE u.ctr IS NOT NULL AND u.exp_group IN (e.group_a, e.group_b)),
r AS (SELECT experiment_id, min(ctr) AS lo, max(ctr) AS hi, (max(ctr) - min(ctr)) / 20 AS w FROM v GROUP BY 1),
b0 AS (SELECT v.*, r.lo, r.w, least(greatest(CAST(floor((v.ctr - r.lo) / nullif(r.w, 0)) AS INTEGER), 0), 19) AS i
       FROM v JOIN r USING (experiment_id)),
b AS (SELECT experiment_id, exp_group,
             CASE WHEN w = 0 THEN 0 ELSE least(greatest(
               CASE WHEN ctr < lo + i * w THEN i - 1 WHEN ctr >= lo + (i + 1) * w THEN i + 1 ELSE i END, 0), 19) END AS bin
      FROM b0),
c AS (SELECT experiment_id, exp_group, bin, count(*) AS users FROM b GROUP BY ALL),
grid AS (SELECT r.experiment_id, g.exp_group, CAST(k.bin AS INTEGER) AS bin, r.lo, r.w
         FROM r JOIN experiments e USING (experiment_id)
         CROSS JOIN (SELECT unnest([e.group_a, e.group_b]) AS exp_group) g
         CROSS JOIN (SELECT unnest(range(0, 20)) AS bin) k)
SELECT DISTINCT grid.experiment_id, grid.exp_group, grid.bin, lo + bin * w AS bin_low, lo + (bin + 1) * w AS bin_high,
       coalesce(c.users, 0) AS users
FROM grid LEFT JOIN c USING (experiment_id, exp_group, bin)
"""
