"""Resampling: Poisson bootstrap of pooled CTR, fixed-size samples and repeated A/A subsamples.

Every draw is seeded by what it is drawn for (experiment, group, and the trial, user or pair of
likes and views), so the same seed gives the same result under any partitioning, and no random state
lives in a task.

* The Poisson bootstrap draws once per distinct (likes, views) pair of a group, for all units that
  share it; only partial sums per (experiment, group, replicate) cross the shuffle.
* A fixed-size sample of m from n units draws m distinct indices into a seeded random numbering
  of the group's units, then fetches those units with an equi-join. Work per trial is m rows,
  whatever the size of the group, and the numbering never puts a whole group in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.hashing import uniform
from feedlens.functions.stats import t_test_pvalue
from feedlens.operators.common import bounded_broadcast
from feedlens.operators.experiments import group_ctr, welch_test, with_side

DEFAULT_SEED = 20250301


_REPLICATE_SUMS = "experiment_id long, exp_group int, replicate int, wl long, wv long"


def _replicate_sums(replicates: int, seed: int):
    """mapInPandas body: weighted likes and views of every replicate, summed per batch and group."""

    def run(batches):
        for pdf in batches:
            for (exp, grp), rows in pdf.groupby(["experiment_id", "exp_group"]):
                wl, wv = np.zeros(replicates, dtype=np.int64), np.zeros(replicates, dtype=np.int64)
                for likes, views, n in rows[["likes", "views", "n"]].itertuples(index=False):
                    rng = np.random.default_rng([seed, int(exp) & 0xFFFFFFFF, int(grp) & 0xFFFFFFFF, int(likes), int(views)])
                    w = rng.poisson(n, replicates)
                    wl += w * likes
                    wv += w * views
                yield pd.DataFrame({"experiment_id": exp, "exp_group": grp, "replicate": np.arange(1, replicates + 1), "wl": wl, "wv": wv})

    return run


def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replicates of each group's pooled CTR with independent Poisson(1) weights per unit.

    Units of a group with equal likes and views are interchangeable, and the weights of n of them
    add up to a Poisson(n) draw. One draw per distinct pair gives the same distribution, so the work
    follows the number of distinct pairs, not of users.
    """
    pairs = units.groupBy("experiment_id", "exp_group", "likes", "views").agg(F.count(F.lit(1)).alias("n"))
    sums = pairs.mapInPandas(_replicate_sums(int(replicates), seed), _REPLICATE_SUMS)
    agg = sums.groupBy("experiment_id", "exp_group", "replicate").agg(F.sum("wl").alias("wl"), F.sum("wv").alias("wv"))
    return agg.select(
        "experiment_id",
        "exp_group",
        "replicate",
        F.try_divide(F.col("wl").cast("double"), F.col("wv").cast("double")).alias("ctr_boot"),
    )


def bootstrap_ctr_interval(units: DataFrame, experiments: DataFrame, replicates: int = 2000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Percentile interval of ctr_b - ctr_a over replicates, next to the exact difference."""
    boot = with_side(poisson_bootstrap(units, replicates, seed), experiments)
    per_rep = boot.groupBy("experiment_id", "replicate").agg(
        (F.max(F.when(F.col("side") == "b", F.col("ctr_boot"))) - F.max(F.when(F.col("side") == "a", F.col("ctr_boot")))).alias("d")
    )
    stats = per_rep.where(F.col("d").isNotNull()).groupBy("experiment_id").agg(
        F.percentile("d", [0.025, 0.975]).alias("q"), F.avg((F.col("d") > 0).cast("double")).alias("prob_positive")
    )
    g = with_side(group_ctr(units), experiments).groupBy("experiment_id").agg(
        F.max(F.when(F.col("side") == "a", F.col("pooled_ctr"))).alias("ctr_a"),
        F.max(F.when(F.col("side") == "b", F.col("pooled_ctr"))).alias("ctr_b"),
        F.count(F.lit(1)).alias("sides"),
    )
    out = g.where(F.col("sides") == 2).join(stats, "experiment_id", "left")
    return out.select(
        "experiment_id",
        (F.col("ctr_b") - F.col("ctr_a")).alias("diff"),
        F.col("q")[0].alias("lower"),
        F.col("q")[1].alias("upper"),
        "prob_positive",
    )


def bootstrap_ctr_ttest(units: DataFrame, experiments: DataFrame, replicates: int = 2000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Welch test between the two groups' replicate distributions.

    Kept for comparison with older analyses; its p-value shrinks as replicates grow, so the
    percentile interval is the result to report.
    """
    boot = with_side(poisson_bootstrap(units, replicates, seed), experiments)
    return welch_test(boot.withColumnRenamed("ctr_boot", "value"), ["experiment_id"])


_DRAW_OUT = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("idx", T.LongType()),
    ]
)

TRIALS_PER_TASK_ROW = 100
UNITS_PER_BIN = 50_000


def dense_index(pool: DataFrame, seed: int) -> DataFrame:
    """Number each group's units 0..n-1 in a seeded random order, without one task per group.

    Units are spread over hash bins of about ``UNITS_PER_BIN`` units; each bin is numbered by its
    own window and shifted by the sizes of the bins before it (a window over the few bin totals).
    """
    keyed = pool.withColumn("u", uniform(seed, "experiment_id", "exp_group", "user_id"))
    sizes = keyed.groupBy("experiment_id", "exp_group").agg(F.count(F.lit(1)).alias("n"))
    bins = F.greatest(F.lit(1), F.ceil(F.col("n") / UNITS_PER_BIN)).cast("long")
    keyed = keyed.join(bounded_broadcast(sizes), ["experiment_id", "exp_group"]).withColumn("bin", F.floor(F.col("u") * bins).cast("long"))
    group = ["experiment_id", "exp_group"]
    before = Window.partitionBy(*group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*group, "bin")
        .agg(F.count(F.lit(1)).alias("bin_n"))
        .withColumn("offset", F.coalesce(F.sum("bin_n").over(before), F.lit(0)))
        .drop("bin_n")
    )
    within = Window.partitionBy(*group, "bin").orderBy("u", "user_id")
    return (
        keyed.join(bounded_broadcast(offsets), [*group, "bin"])
        .withColumn("idx", F.col("offset") + F.row_number().over(within) - 1)
        .select(*group, "n", "idx", "user_id", "value")
    )


def distinct_draws(rng: np.random.Generator, n: int, m: int) -> np.ndarray:
    """m distinct integers from [0, n), uniformly without replacement, in O(m log m).

    Sequential draws that skip repeats give a uniform sample without replacement; they are made
    in vectorised rounds. When m is over half of n a partial permutation is cheaper.
    """
    if 2 * m >= n:
        return rng.permutation(n)[:m]
    out = np.empty(0, dtype=np.int64)
    while len(out) < m:
        cat = np.concatenate([out, rng.integers(0, n, size=2 * (m - len(out)) + 16)])
        _, first = np.unique(cat, return_index=True)
        out = cat[np.sort(first)]
    return out[:m]


def _draw_batches(size: int, trials: int, seed: int):
    """mapInPandas body: for each (group, block of trials), ``size`` distinct indices per trial."""

    def run(batches):
        for pdf in batches:
            for exp, grp, n, block in pdf[["experiment_id", "exp_group", "n", "block"]].itertuples(index=False):
                first = int(block) * TRIALS_PER_TASK_ROW + 1
                last = min(trials, first + TRIALS_PER_TASK_ROW - 1)
                ts = np.arange(first, last + 1)
                idx = np.empty((len(ts), size), dtype=np.int64)
                for i, t in enumerate(ts):
                    rng = np.random.default_rng([seed, int(exp) & 0xFFFFFFFF, int(grp) & 0xFFFFFFFF, int(t)])
                    idx[i] = distinct_draws(rng, int(n), size)
                yield pd.DataFrame(
                    {
                        "experiment_id": np.full(idx.size, exp, dtype=np.int64),
                        "exp_group": np.full(idx.size, grp, dtype=np.int32),
                        "trial": np.repeat(ts, size).astype(np.int32),
                        "idx": idx.ravel(),
                    }
                )

    return run


def repeated_samples(pool: DataFrame, size: int, trials: int, seed: int) -> DataFrame:
    """For each (experiment_id, exp_group) larger than ``size`` and each trial 1..trials, ``size``
    distinct units drawn uniformly without replacement from ``pool``
    (experiment_id, exp_group, user_id, value).

    Units get a dense random index (``dense_index``); each trial draws ``size`` distinct indices
    with NumPy seeded by (seed, experiment, group, trial), and an equi-join on the index fetches
    the drawn units. Work is ``trials * size`` rows per group whatever the group's size, and the
    draw of a trial never depends on partitioning. Returns
    (experiment_id, exp_group, trial, user_id, value). Groups of at most ``size`` units are whole
    in every trial and are handled by ``whole_groups`` instead of being copied per trial.
    """
    indexed = dense_index(pool, seed).where(F.col("n") > size)
    sizes = pool.groupBy("experiment_id", "exp_group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size)
    blocks = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit((trials - 1) // TRIALS_PER_TASK_ROW))).alias("block"))
    blocks = blocks.repartition(max(1, min(1000, (trials // TRIALS_PER_TASK_ROW) * 4)))
    draws = blocks.mapInPandas(_draw_batches(size, trials, seed), _DRAW_OUT)
    # Spark sizes the draws by their tiny input and would broadcast them, but they hold
    # trials * size rows per group: both sides are shuffled on the index and the units side,
    # one row per unit, is the hash-table side.
    joined = draws.join(indexed.drop("n").hint("shuffle_hash"), ["experiment_id", "exp_group", "idx"])
    return joined.select("experiment_id", "exp_group", "trial", "user_id", "value")


def whole_groups(pool: DataFrame, size: int) -> DataFrame:
    sizes = pool.groupBy("experiment_id", "exp_group").agg(F.count(F.lit(1)).alias("n"))
    return pool.join(bounded_broadcast(sizes.where(F.col("n") <= size)), ["experiment_id", "exp_group"]).drop("n")


def ctr_pool(units: DataFrame) -> DataFrame:
    return units.where(F.col("ctr").isNotNull()).select("experiment_id", "exp_group", "user_id", F.col("ctr").alias("value"))


def fixed_size_user_sample(units: DataFrame, n: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, k) units per (experiment, group) drawn uniformly without replacement."""
    pool = ctr_pool(units)
    drawn = repeated_samples(pool, n, 1, seed)
    whole = whole_groups(pool, n)
    cols = ["experiment_id", "exp_group", "user_id", "value"]
    return drawn.select(*cols).unionByName(whole.select(*cols)).withColumnRenamed("value", "ctr")


def aa_trial_pvalues(units: DataFrame, experiments: DataFrame, trials: int = 10000, size: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    """Welch p-value of CTR between min(size, n_g)-unit subsamples of both groups, per trial."""
    aa = experiments.where(F.col("kind") == "aa")
    pool = ctr_pool(units.join(aa.select("experiment_id"), "experiment_id", "left_semi"))
    sampled = repeated_samples(pool, size, trials, seed)
    stats_sampled = sampled.groupBy("experiment_id", "exp_group", "trial").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var")
    )
    stats_whole = (
        whole_groups(pool, size)
        .groupBy("experiment_id", "exp_group")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(int(trials)))).alias("trial"))
    )
    stats = with_side(stats_sampled.unionByName(stats_whole), aa)
    wide = stats.groupBy("experiment_id", "trial").agg(
        *[F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{c}_{s}") for s in ("a", "b") for c in ("n", "mean", "var")]
    )
    frame = aa.select("experiment_id", F.explode(F.sequence(F.lit(1), F.lit(int(trials)))).alias("trial"))
    wide = frame.join(wide, ["experiment_id", "trial"], "left")
    na = F.coalesce(F.col("n_a"), F.lit(0)).cast("long")
    nb = F.coalesce(F.col("n_b"), F.lit(0)).cast("long")
    wide = wide.withColumn("n_a", na).withColumn("n_b", nb)
    sa, sb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sa + sb))
    dof = F.when(ok, (sa + sb) * (sa + sb) / (sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1)))
    return wide.select(
        "experiment_id", F.col("trial").cast("int").alias("trial"), "n_a", "n_b", t_test_pvalue(t, dof).alias("p_value")
    )


def aa_split_check(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Share of A/A trials rejecting at ``alpha`` (null p-values do not reject) and mean p."""
    return pvalues.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.max("n_a").alias("sample_a"),
        F.max("n_b").alias("sample_b"),
        (F.count_if(F.col("p_value") <= alpha) / F.count(F.lit(1))).alias("false_positive_rate"),
        F.avg("p_value").alias("mean_p"),
    )


def pvalue_histogram(pvalues: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of non-null p-values on ``bins`` equal bins of [0, 1]; p = 1 falls in the last bin."""
    b = F.least(F.floor(F.col("p_value") * bins).cast("int"), F.lit(bins - 1))
    counts = pvalues.where(F.col("p_value").isNotNull()).groupBy("experiment_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("trials")
    )
    grid = pvalues.select("experiment_id").distinct().select(
        "experiment_id", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    out = grid.join(counts, ["experiment_id", "bin"], "left")
    return out.select(
        "experiment_id",
        "bin",
        (F.col("bin") / bins).cast("double").alias("bin_low"),
        ((F.col("bin") + 1) / bins).cast("double").alias("bin_high"),
        F.coalesce("trials", F.lit(0)).cast("long").alias("trials"),
    )
